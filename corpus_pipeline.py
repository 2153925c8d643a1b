"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input schema, including extra columns.
Null or empty text is scored by the first stage, passes the other filters, and is packed as a single EOS token.
IDs may be null, repeated rows are treated as duplicates, and empty input produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hitmill.llm.corpus import keeping_last_step, keyed, stored
from hitmill.llm.decontamination import drop_contaminated
from hitmill.llm.jaccard import SimilarityConfig, drop_near_duplicates
from hitmill.llm.line_templates import drop_boilerplate
from hitmill.llm.queries import (
    SCORE_THRESHOLD,
    build_packing_plan,
    read_table,
    train_toxicity_model,
)
from hitmill.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop all documents scored as toxic. No-op without toxic labels."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir), SCORE_THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, drop documents that lose all their words, and update ``n_chars``.

    Each template is kept in its first document so that heavily duplicated text is not removed entirely.
    Near duplicates are detected before line removal and dropped if they lose a line, because the next stage
    would no longer detect the remaining text as a duplicate.
    """
    with keeping_last_step(spark):
        original_keys = stored(
            keyed(
                remove_near_duplicates(spark, docs.select("doc_id", "text"), sf_dir)
            ).select("key")
        )
    cleaned_df = drop_boilerplate(docs, keep_first=True, originals=original_keys)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates. Documents with no words are always kept."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. No-op if the benchmark is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with keeping_last_step(spark):
            docs = stored(stage(spark, docs, sf_dir))
    return docs
