from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from hitmill.llm.burrows_wheeler import RunLengthBWT, suffix_array
from hitmill.llm.queries import repeated_passages
from hitmill.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    mutate_text,
    with_doc_ids,
    generate_text,
    query_corpus,
)
from tests.support import data_dir, sort_rows, rows


def reference_remove_repeats(documents: list[tuple], min_length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        hash(data[i : i + min_length])
        for _, data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for doc_id, data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[hash(data[i : i + min_length])] > 1:
                repeat_mask[i : i + min_length] = b"\x01" * min_length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", repeat_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return sort_rows(results)


def reference_shared_window_flags(documents: list[tuple], width: int) -> list[bool]:
    tokenized_docs = [(text or "").encode().split() for _, text in documents]
    windows = [
        {b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)}
        for words in tokenized_docs
    ]
    doc_frequency = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        any(doc_frequency[window] > 1 for window in doc_windows)
        for doc_windows in windows
    ]


@pytest.mark.parametrize("seed", range(20))
def test_interval_expansion_computes_capped_lcp_array(seed):
    rng = random.Random(seed)
    symbols = [*rng.choices([1, 2, 3][: 1 + seed % 3], k=rng.randrange(1, 200)), 0]
    suffix_order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols)).tolist() == suffix_order
    expected = [
        min(6, len(commonprefix([symbols[a:], symbols[b:]])))
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert (
        RunLengthBWT(np.array(symbols)[np.array(suffix_order) - 1])
        .common_prefixes(6)
        .tolist()
        == expected
    )


def test_edge_case_rows_and_injected_repeats(spark):
    shared = generate_text(200, "shared")
    base = generate_text(900, "base")
    texts = [
        f"A{shared[:400]}B",
        f"C{shared[:400]}D",
        f"E{shared[500:899]}F",
        f"G{shared[500:899]}H",
        base,
        mutate_text(base, 5, 1),
        generate_text(80, "own") + " | " + generate_text(80, "own"),
        "é" + generate_text(80, "cut") + "é",
        "©" + generate_text(80, "cut") + "è",
        "y" * 400,
        "z" * 401,
    ]
    documents = with_doc_ids(texts) + EDGE_CASE_ROWS
    result = rows(remove_repeats(corpus(spark, documents)))
    assert result == reference_remove_repeats(documents, 400)
    deduplicated = {doc_id: data for doc_id, _, _, data in result}
    assert (
        deduplicated[0],
        len(deduplicated[2]),
        len(deduplicated[9]),
        deduplicated[10],
        deduplicated[9001],
    ) == (b"AB", 401, 400, b"", b"")


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(120, "whole")[:600]
    documents = with_doc_ids([text[:300], text[301:], f"{text[:300]}\n{text[301:]}"])
    result_df = remove_repeats(
        corpus(spark, documents).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert rows(result_df, "spans") == [([],)] * 3


def test_refining_skewed_anchors_does_not_change_result(spark):
    rng = random.Random(3)
    frequent_substrings = [generate_text(20, "hot")[:length] for length in (30, 38, 70)]
    texts = [
        generate_text(4, i)
        + rng.choice(frequent_substrings)
        + "".join(rng.choices("ab", k=50))
        for i in range(300)
    ]
    documents = with_doc_ids([*texts, *("a" * length for length in range(35, 90))])
    assert rows(
        remove_repeats(corpus(spark, documents), 40, anchor_bytes=300)
    ) == reference_remove_repeats(documents, 40)


def test_empty_corpus(spark):
    assert rows(remove_repeats(corpus(spark, []))) == []


def test_query_matches_brute_force(spark):
    corpus_dir = data_dir("sf0.001")
    documents = query_corpus("SELECT doc_id, text FROM documents", corpus_dir)
    shares_passage_by_id = {
        doc_id: shares_passage
        for (doc_id, _), shares_passage in zip(
            documents, reference_shared_window_flags(documents, 51)
        )
    }
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            shares_passage_by_id[doc_id],
        )
        for doc_id, size, spans, deduplicated in reference_remove_repeats(
            documents, 400
        )
    ]
    assert rows(repeated_passages(spark, corpus_dir)) == sort_rows(expected)


def test_query_flags_shared_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    over_limit = generate_text(51, "over")
    at_limit = generate_text(50, "exactly")
    self_repeat = generate_text(51, "own")
    texts = [
        f"A {over_limit} B",
        f"C {over_limit} D",
        f"E {at_limit} F",
        f"G {at_limit} H",
        f"{self_repeat} I {self_repeat}",
        generate_text(300, "alone"),
    ]
    corpus(spark, with_doc_ids(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = rows(
        repeated_passages(spark, str(tmp_path)), "doc_id", "n_removed", "shares_passage"
    )
    assert result == [(doc_id, 0, doc_id < 2) for doc_id in range(len(texts))]


def test_shared_passage_flags_match_brute_force_on_edge_case_rows_without_affecting_removal(
    spark,
):
    words = generate_text(60, "spaced").split()
    texts = [
        " ".join(words),
        "\t\n".join(words[9:]),
        " ".join(words[:30]),
        " ".join(words[30:]),
    ]
    texts += [mutate_text(generate_text(150, "base"), 5, seed) for seed in range(40)]
    documents = with_doc_ids(texts) + EDGE_CASE_ROWS
    result_df = remove_repeats(
        corpus(spark, documents).coalesce(1).sortWithinPartitions("doc_id"),
        passage_words=51,
    )
    docs_with_flags = zip(documents, reference_shared_window_flags(documents, 51))
    expected = [
        (doc_id, len((text or "").encode()), shares_passage)
        for (doc_id, text), shares_passage in docs_with_flags
    ]
    assert rows(result_df, "doc_id", "n_bytes", "shares_passage") == sort_rows(expected)
    assert rows(result_df.drop("shares_passage")) == reference_remove_repeats(
        documents, 400
    )


def test_documents_without_words_share_no_passage(spark):
    result_df = remove_repeats(
        corpus(spark, with_doc_ids([None, "", " ", " "])), passage_words=1
    )
    assert rows(result_df, "shares_passage") == [(False,)] * 4
