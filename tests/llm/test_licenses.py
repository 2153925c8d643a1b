from __future__ import annotations

import re
from itertools import pairwise

from hitmill.llm.license_notices import STANDARD_NOTICES
from hitmill.llm.licenses import find_matching_blocks, scan_licenses
from hitmill.llm.queries import document_licenses
from hitmill.llm.queries_sql import LICENSE_PHRASE_POSITIONS
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    mutate_text,
    with_doc_ids,
    generate_text,
    query_corpus,
)
from tests.support import assert_rows, sort_rows, rows


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_blocks(documents: list[tuple]) -> list[tuple]:
    matches = []
    for doc_id, text in documents:
        bigrams = list(pairwise(tokenize(text)))
        for start in range(0, len(bigrams), 64):
            for notice_index, notice in enumerate(STANDARD_NOTICES):
                notice_bigrams = set(pairwise(tokenize(notice.text)))
                overlap = len(notice_bigrams.intersection(bigrams[start : start + 128]))
                if 5 * overlap >= 4 * len(notice_bigrams):
                    matches.append(
                        (
                            doc_id,
                            start,
                            notice_index,
                            notice.label,
                            overlap / len(notice_bigrams),
                        )
                    )
    return matches


def test_filters_retain_all_matching_blocks(spark):
    documents = with_doc_ids(
        f"{generate_text(17 * i % 150, i)} {mutate_text(notice.text, num_edits, i)} {generate_text(70, -i)}"
        for i, notice in enumerate(STANDARD_NOTICES)
        for num_edits in range(4)
    )
    expected = reference_blocks(documents)
    assert any(containment < 1 for *_, containment in expected)
    assert_rows(rows(find_matching_blocks(corpus(spark, documents))), expected)


def test_assigns_labels_from_phrases_and_notices(spark):
    lgpl_notice = next(
        notice.text for notice in STANDARD_NOTICES if notice.label == "lgpl"
    )
    texts = [
        "The MIT-License; see mit\nLICENSE, or CC_BY.",
        "summit license, mit licenses, mit license",
        lgpl_notice.replace(" ", "\n# "),
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        f"{generate_text(100_000, 1)} GNU General Public License",
    ]
    assert rows(scan_licenses(corpus(spark, with_doc_ids(texts)))) == [
        (0, 9, 3, 1, 7, "cc-by,mit", "cc-by,mit", 0.0),
        (1, 5, 0, None, None, "", "", 0.0),
        (2, 30, 0, None, None, "", "lgpl", 1.0),
        (3, 10, 1, 2, 2, "cc-by", "all-rights-reserved,cc-by,cc-by-nc", 1.0),
        (4, 100_004, 1, 100_000, 100_000, "gpl", "gpl", 0.0),
    ]


def test_edge_case_rows(spark):
    duplicate_rows = [(None, "Released under the MIT License")] * 2
    expected = [
        (doc_id, len(tokenize(text)), 0, None, None, "", "", 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected += [(None, 5, 1, 3, 3, "mit", "mit", 1.0)] * 2
    assert rows(
        scan_licenses(corpus(spark, EDGE_CASE_ROWS + duplicate_rows))
    ) == sort_rows(expected)


def test_empty_corpus(spark):
    assert rows(scan_licenses(corpus(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    result = rows(document_licenses(spark, sample_dir))
    assert sort_rows(row[:6] for row in result) == query_corpus(
        LICENSE_PHRASE_POSITIONS, sample_dir
    )
    assert all(
        set(phrase_labels.split(",")) - {""} <= set(labels.split(","))
        for *_, phrase_labels, labels, _ in result
    )
