from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hitmill.llm.boosting import GradientBooster, fit_isotonic
from hitmill.llm.corpus import sample_labelled_docs
from hitmill.llm.quality_model import fit_quality_model, score_quality
from hitmill.llm.quality_rules import fit_label_model, classify_by_rules
from hitmill.llm.queries import quality_by_rules, quality_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    with_doc_ids,
    generate_text,
    query_corpus,
)
from tests.support import make_dataframe, sort_rows, rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LABEL_SCHEMA = "doc_id bigint, label int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_mixed_quality_corpus() -> list[tuple]:
    """Build prose documents, corrupting every fifth one with symbols."""
    return with_doc_ids(
        generate_text(80, i).replace(" ", " " if i % 5 else "### ") for i in range(100)
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    documents = [
        *with_doc_ids(
            [
                "a b c d e f a b c d e",
                "a\n \na\n \na \na\r\na",
                "a b c",
                "d e a b c",
                "d e",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    classified_df = classify_by_rules(corpus(spark, documents).coalesce(1))
    assert rows(classified_df, *COUNT_COLUMNS) == sort_rows(
        reference_counts(*row) for row in documents
    )
    assert all(
        0 <= probability <= 1 for (probability,) in rows(classified_df, "probability")
    )


def test_expectation_maximisation_recovers_rule_accuracies(spark):
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(
        make_dataframe(
            spark, [(row,) for row in votes.tolist()], "votes array<tinyint>"
        ),
        5,
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_single_negative_vote_does_not_reject_document(spark):
    classified_df = classify_by_rules(
        corpus(
            spark, [*make_mixed_quality_corpus(), (101, generate_text(80, 101).upper())]
        )
    )
    assert rows(classified_df.filter(~col("accepted")), "doc_id") == sort_rows(
        (i,) for i in range(0, 100, 5)
    )
    assert rows(classified_df.filter("doc_id = 101"), "votes")[0][0].count(-1) == 1


def test_rules_query_matches_reference_counts_and_unseen_labels(spark, sample_dir):
    result = rows(quality_by_rules(spark, sample_dir))
    documents = query_corpus("SELECT doc_id, text FROM documents", sample_dir)
    assert sort_rows(row[:6] for row in result) == sort_rows(
        reference_counts(*row) for row in documents
    )
    assert all(
        row[6] == (row[1] < 10 or 5 * row[5] > row[1]) and not (row[6] and row[7])
        for row in result
    )
    true_labels = dict(query_corpus("SELECT doc_id, quality FROM labels", sample_dir))
    assert (
        np.mean(
            [
                row[7] == true_labels[row[0]]
                for row in result
                if row[0] in true_labels and not row[6]
            ]
        )
        >= 0.98
    )


def test_trees_learn_interaction_and_flat_traversal_matches_recursive():
    features = np.random.default_rng(2).random((3000, 4))
    labels = ((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)).astype(int)
    forest = GradientBooster(feature_share=1).fit(features[:2000], labels[:2000])
    assert (
        np.mean((forest.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.96
    )

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaf[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + (
                1
                if row[forest.feature[tree, node]] <= forest.threshold[tree, node]
                else 2
            ),
        )

    expected_margins = [
        forest.base + sum(traverse(row, tree) for tree in range(60))
        for row in features[:20]
    ]
    assert forest.margins(features[:20]) == pytest.approx(expected_margins)


def test_isotonic_calibration_pools_violators_and_ties():
    calibration = fit_isotonic(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert calibration(np.array([0, 1, 2, 3, 5, 9])).tolist() == [0, 0, 0.25, 0.5, 1, 1]


def test_training_sample_is_bounded_and_deduplicated_by_doc_id(spark):
    labels_df = make_dataframe(
        spark,
        [*((i, i % 2) for i in range(90)), (0, 1), (95, None), (None, 1), (500, 1)],
        LABEL_SCHEMA,
    )
    docs_df = corpus(spark, make_mixed_quality_corpus() * 2 + EDGE_CASE_ROWS)
    assert rows(sample_labelled_docs(docs_df, labels_df, 1000), "doc_id") == sort_rows(
        (i,) for i in range(90)
    )
    assert sample_labelled_docs(docs_df, labels_df, 10).count() == 10


def test_classifier_scores_edge_case_rows_using_only_text(spark):
    forest = fit_quality_model(
        corpus(spark, make_mixed_quality_corpus()),
        make_dataframe(spark, [(i, min(i % 5, 1)) for i in range(60)], LABEL_SCHEMA),
    )
    result = rows(
        score_quality(
            corpus(spark, make_mixed_quality_corpus() + EDGE_CASE_ROWS), forest
        )
    )
    scores = dict(result)
    assert len(result) == 100 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in result
    )
    assert (
        all((scores[i] > 0.5) == bool(i % 5) for i in range(60, 100))
        and scores[9001] == scores[9002]
    )


def test_empty_tables(spark):
    forest = fit_quality_model(
        corpus(spark, []), make_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert rows(score_quality(corpus(spark, [(1, "text")]), forest)) == [(1, 0.5)]
    assert (
        rows(score_quality(corpus(spark, []), forest))
        == rows(classify_by_rules(corpus(spark, [])))
        == []
    )


def test_classifier_query_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(query_corpus("SELECT doc_id, quality FROM labels", sample_dir))
    held_out = rows(
        quality_scores(spark, sample_dir).filter("held_out"), "doc_id", "predicted"
    )
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, predicted in held_out
                if doc_id in true_labels
            ]
        )
        >= 0.97
    )
