from __future__ import annotations

import re
from itertools import combinations

import pytest

from hitmill.llm import decontamination
from hitmill.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from hitmill.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    mutate_text,
    with_doc_ids,
    generate_text,
    query_corpus,
)
from tests.support import make_dataframe, sort_rows, rows

BENCHMARK_ITEMS = [
    (0, generate_text(13, "a")),
    (1, generate_text(40, "b")),
    (2, generate_text(8, "c")),
    (3, generate_text(6, "d")),
    (4, None),
    (5, ""),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_dataframe(spark, items, "item_id bigint, text string")


def reference_overlaps(documents: list[tuple], items: list[tuple]) -> list[tuple]:
    overlaps = []
    for doc_id, text in documents:
        words = re.findall(r"[^\W_]+", text.lower())
        for item_id, item_text in items:
            item_words, overlap_positions = (item_text or "").split(), set()
            for shift in range(-len(item_words), len(words)):
                matches = [
                    i
                    for i, word in enumerate(item_words, shift)
                    if i >= 0 and words[i : i + 1] == [word]
                ]
                for start in matches:
                    window_matches = [i for i in matches if start <= i < start + 13]
                    overlap_positions.update(
                        window_matches
                        if len(window_matches) >= min(11, len(item_words))
                        else []
                    )
            if overlap_positions:
                overlaps.append(
                    (
                        doc_id,
                        item_id,
                        min(overlap_positions),
                        max(overlap_positions),
                        len(overlap_positions),
                    )
                )
    return sort_rows(overlaps)


def replace_words(text: str, positions: tuple[int, ...]) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize("sieve_words", [decontamination.SIEVE_WORDS, 1])
def test_overlaps_match_brute_force_even_with_saturated_prefilter(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(decontamination, "SIEVE_WORDS", sieve_words)
    two_edit_texts = [
        replace_words(BENCHMARK_ITEMS[0][1], positions)
        for positions in combinations(range(13), 2)
    ]
    other_texts = [
        *(
            f"{generate_text(i, i)} {mutate_text(BENCHMARK_ITEMS[1][1], i, i)} {generate_text(5, -i)}"
            for i in range(20)
        ),
        *(
            f"{generate_text(9, item_id)} {text.upper().replace(' ', ', ')}"
            for item_id, text in BENCHMARK_ITEMS[:4]
        ),
        replace_words(BENCHMARK_ITEMS[0][1], (2, 6, 10)),
        replace_words(BENCHMARK_ITEMS[2][1], (5,)),
        " ".join(BENCHMARK_ITEMS[1][1].split()[9:20]),
        " ".join(BENCHMARK_ITEMS[1][1].split()[9:19]),
    ]
    documents = with_doc_ids(two_edit_texts + other_texts)
    items = [*BENCHMARK_ITEMS, (6, BENCHMARK_ITEMS[1][1])]
    actual = rows(
        find_overlaps(corpus(spark, documents), benchmark(spark, items + items))
    )
    assert actual == reference_overlaps(documents, items)
    assert set(range(len(two_edit_texts))) <= {doc_id for doc_id, *_ in actual}


def test_items_shorter_than_masks_require_full_match(spark):
    items = [
        (length, " ".join(f"q{length}w{i}" for i in range(length)))
        for length in range(1, 7)
    ]
    contaminated_docs = [
        (length, f"{generate_text(length - 1, length)} {text}")
        for length, text in items
    ]
    clean_docs = [
        (10 + length, replace_words(text, (length - 1,))) for length, text in items
    ]
    actual = rows(
        find_overlaps(
            corpus(spark, contaminated_docs + clean_docs), benchmark(spark, items)
        )
    )
    assert actual == [
        (length, length, length - 1, 2 * length - 2, length) for length, _ in items
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("111111",))


def test_edge_case_rows(spark):
    contaminated_docs = [
        (1, f"{EDGE_CASE_ROWS[6][1]} {BENCHMARK_ITEMS[0][1]}"),
        (None, BENCHMARK_ITEMS[0][1]),
        (2, generate_text(20, "e")),
        (2, generate_text(20, "e")),
    ]
    docs_df = corpus(spark, contaminated_docs + EDGE_CASE_ROWS)
    items_df = benchmark(spark, [*BENCHMARK_ITEMS, (None, generate_text(20, "e"))])
    expected_flagged = [
        (1, True, [0], 150_000, 150_012),
        (None, True, [0], 0, 12),
        *[(2, True, [], 0, 19)] * 2,
    ]
    expected_clean = [(doc_id, False, [], None, None) for doc_id, _ in EDGE_CASE_ROWS]
    assert rows(flag_contaminated(docs_df, items_df)) == sort_rows(
        expected_flagged + expected_clean
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)


def test_empty_tables(spark):
    assert rows(flag_contaminated(corpus(spark, []), benchmark(spark))) == []
    flagged_df = flag_contaminated(
        corpus(spark, BENCHMARK_ITEMS[:1]), benchmark(spark, [])
    )
    assert rows(flagged_df, "doc_id", "contaminated") == [(0, False)]


def test_query_flags_all_verbatim_matches_and_few_other_documents(spark, sample_dir):
    verbatim_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    expected = set(query_corpus(verbatim_match_sql, sample_dir))
    actual = set(
        rows(
            benchmark_contamination(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    )
    assert expected and expected <= actual and len(actual) <= 1.3 * len(expected)
