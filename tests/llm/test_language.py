from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from hitmill.llm.language import ProfileEncoder, identify_languages, fit_language_model
from hitmill.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_words,
    generate_text,
    query_corpus,
)
from tests.support import make_dataframe, sort_rows, rows

EXAMPLE_SCHEMA = "text string, lang string"


def generate_cyrillic_text(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed, "жи ны ка ст ол ер"))


def test_binding_multiplies_rotated_letter_vectors():
    a, b, c = ProfileEncoder(256, gram=1).bind(np.array([[97], [98], [0x6F22]]))
    assert np.array_equal(
        ProfileEncoder(256).bind(np.array([[97, 98, 0x6F22]]))[0],
        np.roll(a, 2) * np.roll(b, 1) * c,
    )
    assert abs(a @ b) < 64


def test_profile_sums_ngram_vectors_per_document():
    encoder = ProfileEncoder(256)
    code_points = np.array([0, 0, *map(ord, "abab"), 0, ord("é"), 0, 0])
    expected = encoder.bind(
        np.lib.stride_tricks.sliding_window_view(code_points, 3)
    ).sum(axis=0)
    profiles = encoder.bundle(pa.array(["xy", "ABab-É", None, "z"]), np.arange(4))
    assert np.array_equal(profiles[1], expected) and not profiles[2].any()


def test_edge_case_rows_tie_breaking_and_full_text_scoring(spark):
    examples = [
        (generate_text(500, 1), "b"),
        (generate_text(500, 1), "a"),
        (generate_cyrillic_text(500, 1), "c"),
    ]
    examples += [("12", "d"), (None, "e"), ("x", None)]
    model = fit_language_model(make_dataframe(spark, examples, EXAMPLE_SCHEMA))
    assert model.languages == ("a", "b", "c")
    result = rows(
        identify_languages(
            corpus(
                spark,
                [
                    (
                        1,
                        f"{generate_text(3000, 2)} {generate_cyrillic_text(30_000, 2)}",
                    ),
                    *EDGE_CASE_ROWS,
                ],
            ),
            model,
        )
    )
    assert len(result) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for *_, score in result
    )
    assert {(1, "c"), (9007, "a"), (None, "a")} <= {row[:2] for row in result}
    undetermined = [(doc_id, "und", 0.0) for doc_id in (9001, 9002, 9003, 9005, None)]
    assert [row for row in result if row[1] == "und"] == sort_rows(undetermined)


def test_empty_tables(spark):
    model = fit_language_model(make_dataframe(spark, [], EXAMPLE_SCHEMA))
    assert rows(identify_languages(corpus(spark, [(1, "text")]), model)) == [
        (1, "und", 0.0)
    ]
    assert rows(identify_languages(corpus(spark, []), model)) == []


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    true_languages = dict(
        query_corpus("SELECT doc_id, lang FROM documents", sample_dir)
    )
    result = rows(document_languages(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in result
    )
    assert len(result) == len(true_languages)
    assert (
        np.mean(
            [
                language == true_languages[doc_id]
                for doc_id, held_out, language, _ in result
                if held_out
            ]
        )
        >= 0.98
    )
