from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from hitmill.llm.corpus import stored
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, mutate_text, generate_text
from tests.support import make_dataframe, rows

LEAKED_TEXT = generate_text(30, "benchmark item")
ORIGINAL_TEXT = generate_text(200, "original")
CLEAN_DOC_IDS = set(range(200)) - set(range(0, 200, 4))


def documents() -> list[tuple]:
    """Build texts (every fourth has a fake toxic word), duplicates, a benchmark leak, and a boilerplate-only page."""
    texts = [
        f"{generate_text(40, i)} {'snarbit' * (i % 4 == 0)}\nPage {i} of 200"
        for i in range(200)
    ]
    injected_texts = [
        ORIGINAL_TEXT,
        mutate_text(ORIGINAL_TEXT, 2, 0),
        ORIGINAL_TEXT,
        f"{generate_text(40, 'leak')} {mutate_text(LEAKED_TEXT, 2, 0)}",
        "Page 7 of 9",
    ]
    # These copies have different line breaks, so they share no line with the original or with each other.
    injected_texts += [
        ORIGINAL_TEXT.replace(" ", "\n", 1),
        mutate_text(ORIGINAL_TEXT, 2, 0).replace(" ", "\n", 2),
    ]
    return [
        *enumerate(texts + injected_texts),
        *((i, generate_text(60, "much copied")) for i in range(300, 308)),
        *EDGE_CASE_ROWS,
    ]


def write_tables(
    spark, corpus_dir: str, docs: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    corpus(spark, docs).withColumn("n_chars", length("text")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_dataframe(spark, items, "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    labels = [*((i, int(i % 4 == 0)) for i in range(160)), (None, 1), (9001, None)]
    corpus_dir = write_tables(
        spark, str(tmp_path), documents(), labels, [(0, LEAKED_TEXT), (None, None)]
    )
    docs_df, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids[name], docs_df = {
            doc_id
            for (doc_id,) in rows(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        }, output_df
    assert removed_ids == {
        "toxicity": set(range(200)) - CLEAN_DOC_IDS,
        "line_dedup": {201, 202, 204, *range(301, 308)},
        "near_duplicates": {205, 206, 9009},
        "decontamination": {203},
    }
    without_footers = {
        (i, f"{generate_text(40, i)} ", len(generate_text(40, i)) + 1)
        for i in CLEAN_DOC_IDS - {1}
    }
    assert rows(docs_df.filter("text LIKE '%Page%'"), "doc_id") == [(1,)]
    assert without_footers < set(rows(docs_df, "doc_id", "text", "n_chars"))
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert rows(pieces_df.filter("piece = 0"), "doc_id") == rows(docs_df, "doc_id")


def test_many_near_duplicates_deduplicate_to_one_document_without_fragments(spark):
    # Mutations also affect leading words and line feeds, which moves a line to another leaf of the template tree.
    text = "\n".join(generate_text(50, f"line {i}") for i in range(6))
    docs_df = corpus(
        spark, [(0, text), *((i, mutate_text(text, 2, i)) for i in range(1, 1000))]
    )
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs_df = stored(stage(spark, docs_df, ""))
    assert rows(docs_df, "doc_id", "text") == [(0, text)]


@pytest.mark.parametrize("docs", [[], [(None, None)]])
def test_pipeline_handles_empty_or_all_null_input(spark, tmp_path, docs):
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, str(tmp_path), docs, [], [])
    )
    assert rows(packed_df, "doc_id", "length", "offset") == [(None, 1, 0)] * len(docs)
