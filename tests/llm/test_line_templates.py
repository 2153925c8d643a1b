from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from hitmill.llm import line_templates
from hitmill.llm.line_templates import (
    deduplicate_lines,
    drop_boilerplate,
    find_recurring_templates,
)
from hitmill.llm.queries import boilerplate_removal
from hitmill.session import scoped_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    mutate_text,
    with_doc_ids,
    generate_text,
    query_corpus,
)
from tests.support import sort_rows, rows

NAMES = "Ann Bob Cy Dee Eve Flo Gus".split()


def reference_deduplicate(
    documents: list[tuple], keep_first: bool = False
) -> list[tuple]:
    def to_template(line: str) -> tuple:
        return tuple(
            b"<*>" if re.search(rb"\d", token) else token
            for token in line.encode().split()
        )

    def count_literals(tokens: tuple) -> int:
        return len(tokens) - tokens.count(b"<*>")

    def is_similar(left: tuple, right: tuple) -> bool:
        num_matches = sum(a == b != b"<*>" for a, b in zip(left, right))
        max_literals = max(count_literals(left), count_literals(right))
        return 5 * num_matches >= 3 * max_literals and num_matches >= min(
            5, max_literals - 1
        )

    leaves = defaultdict(lambda: defaultdict(set))
    for document in documents:
        for tokens in filter(None, map(to_template, (document[1] or "").split("\n"))):
            leaves[len(tokens), tokens[:2]][tokens].add(document)

    def should_drop(doc_id: int | None, tokens: tuple) -> bool:
        leaf = leaves[len(tokens), tokens[:2]]
        matching_docs = {
            document
            for candidate in leaf
            if is_similar(tokens, candidate)
            for document in leaf[candidate]
        }
        first_id = min(
            (match_id for match_id, _ in matching_docs if match_id is not None),
            default=None,
        )
        return len(matching_docs) >= (
            2 if count_literals(tokens) >= 10 else 5
        ) and not (keep_first and doc_id == first_id)

    results = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        dropped_lines = [
            i for i, line in enumerate(lines) if should_drop(doc_id, to_template(line))
        ]
        clean_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_lines
        )
        results.append((doc_id, None if text is None else clean_text, dropped_lines))
    return sort_rows(results)


def make_templated_pages() -> list[tuple]:
    return with_doc_ids(
        "\n".join(
            [
                f"Page {i} of {10 + i}",
                generate_text(30, i),
                "",
                f"Posted by {name} in the section {NAMES[i - 3]} at {i}:05, reply to {NAMES[i - 1]} below",
                "Accept  all cookies\r" if i % 2 else " Accept all cookies",
                *(["Only four pages have this"] * 3 if i < 4 else []),
            ]
        )
        for i, name in enumerate(NAMES)
    )


def test_variable_fields_become_wildcards(spark):
    assert rows(find_recurring_templates(corpus(spark, make_templated_pages()))) == [
        ("Accept all cookies", 7),
        ("Page <*> of <*>", 7),
        ("Posted by <*> in the section <*> at <*> reply to <*> below", 7),
    ]


def test_removes_boilerplate_and_keeps_prose_in_same_leaf(spark):
    prose_doc = (
        20,
        "Posted by mistake, this letter took a whole year to find its reader",
    )
    documents = [
        *make_templated_pages(),
        prose_doc,
        (None, "Page 1 of 2\nmore"),
        *[(21, "Repeated row")] * 6,
        *EDGE_CASE_ROWS,
    ]
    result = rows(deduplicate_lines(corpus(spark, documents)))
    assert result == reference_deduplicate(documents)
    assert (6, generate_text(30, 6) + "\n", [0, 3, 4]) in result
    assert all(
        (*row, []) in result
        for row in [prose_doc, (21, "Repeated row"), *EDGE_CASE_ROWS]
    )


def test_keep_first_preserves_first_document_and_drops_emptied_documents(spark):
    docs_df = corpus(
        spark,
        [
            *((i, "All there is\n") for i in range(5)),
            (5, "All there is\nand more"),
            (6, None),
        ],
    )
    clean_df = drop_boilerplate(docs_df, keep_first=True)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == [
        (0, "All there is\n"),
        (5, "and more"),
        (6, None),
    ]
    assert set(rows(clean_df, "key", "row")) == {("key", "row")}


@pytest.mark.parametrize("changes", [1, 9])
def test_many_near_duplicate_lines_deduplicate_to_one(spark, changes):
    docs_df = corpus(
        spark,
        with_doc_ids(
            f"Once more {mutate_text(generate_text(47, 'copied'), changes, i)}"
            for i in range(1000)
        ),
    )
    assert rows(drop_boilerplate(docs_df, keep_first=True), "doc_id") == [(0,)]


@pytest.mark.parametrize("keep_first", [False, True])
def test_leaf_spanning_many_tiles_and_batches_matches_brute_force(
    spark, monkeypatch, keep_first
):
    monkeypatch.setattr(line_templates, "TILE_LINES", 8)
    rng = random.Random(0)
    lines = [
        " ".join(["So", "it", *rng.choices("abcdefg1", k=rng.choice((2, 3, 6, 11)))])
        for _ in range(600)
    ]
    documents = [
        (i // 2 if i % 9 else None, "\n".join(rng.choices(lines, k=3)))
        for i in range(200)
    ]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        result = rows(
            deduplicate_lines(corpus(spark, documents), keep_first=keep_first)
        )
    assert result == reference_deduplicate(documents, keep_first)


def test_two_documents_suffice_to_drop_a_long_line(spark):
    documents = with_doc_ids(
        f"{generate_text(30, i)}\n{generate_text(10, 'long')}\n{generate_text(9, 'short')}"
        for i in range(2)
    )
    assert rows(
        deduplicate_lines(corpus(spark, documents)), "doc_id", "dropped_lines"
    ) == [(0, [1]), (1, [1])]


def test_short_line_allows_one_wildcard_after_leading_tokens(spark):
    documents = with_doc_ids(
        f"Posted by {name}\nThanks {name}\nIt is {name} or {name}" for name in NAMES
    )
    assert rows(find_recurring_templates(corpus(spark, documents))) == [
        ("Posted by <*>", 7)
    ]


def test_empty_corpus(spark):
    assert rows(deduplicate_lines(corpus(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_deduplicate(
        query_corpus("SELECT doc_id, text FROM documents", sample_dir)
    )
    assert (
        rows(boilerplate_removal(spark, sample_dir), "doc_id", "text", "dropped_lines")
        == expected
    )
