from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from hitmill.llm.queries import toxicity_scores
from hitmill.llm.toxicity import (
    _count_terms,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    with_doc_ids,
    generate_text,
    query_corpus,
)
from tests.support import make_dataframe, sort_rows, rows

LABEL_SCHEMA = "doc_id bigint, label int"


def generate_comment(phrase: str, seed: object) -> str:
    """Surround a phrase with synthetic text. The insults in these tests are invented words."""
    return f"{generate_text(20, seed)} {phrase} {generate_text(20, (seed,))}"


@pytest.fixture(scope="module")
def model(spark):
    phrases = [
        "you snarbit",
        "you snarbit",
        "you grolfish thing",
        "a snarbit",
        "you",
        *["calm"] * 7,
    ]
    documents = with_doc_ids(generate_comment(phrases[i % 12], i) for i in range(720))
    labels_df = make_dataframe(
        spark,
        [(i, int(i % 12 < 3)) for i in range(720)]
        + [(9001, 0), (9002, None), (9009, 0)],
        LABEL_SCHEMA,
    )
    return fit_toxicity_model(corpus(spark, documents + EDGE_CASE_ROWS), labels_df)


@pytest.mark.parametrize(
    "words", ["you snarbit", "YOU, SN4RB!T", "you $naaaarbit", "you grolfishness"]
)
def test_detects_obfuscated_and_suffixed_insults(model, words):
    assert model.probabilities(pa.array([generate_comment(words, "new")]))[0] > 0.7


def test_untargeted_terms_score_low(model):
    texts = pa.array(
        [
            f"{generate_text(40, 1)} you",
            f"snarbit {generate_text(40, 2)}",
            generate_comment("you", 3),
        ]
    )
    assert model.probabilities(texts).max() < 0.3


@pytest.mark.parametrize(("uses", "hundredths"), [(1, 100), (2, 200), (5000, 200)])
def test_term_count_is_capped_at_two_per_document(uses, hundredths):
    counts = _count_terms(
        pa.record_batch({"text": ["zub " * uses], "label": [1], "fold": [0]})
    )
    assert counts["toxic_0"].tolist() == [hundredths]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = corpus(
        spark, [(None, generate_comment("you snarbit", 1)), *EDGE_CASE_ROWS]
    )
    scores = rows(score_toxicity(docs_df, model))
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)


def test_empty_tables(spark):
    empty_model = fit_toxicity_model(
        corpus(spark, []), make_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert rows(
        score_toxicity(corpus(spark, [(1, "text"), (2, None)]), empty_model)
    ) == [(1, 0.0), (2, 0.0)]
    assert rows(score_toxicity(corpus(spark, []), empty_model)) == []


def test_query_meets_f1_threshold_on_held_out_documents(spark, sample_dir):
    labels = dict(query_corpus("SELECT doc_id, toxic FROM labels", sample_dir))
    result = rows(toxicity_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in result
    )
    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in result if row[1] and row[0] in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.8
