"""Queries that run each corpus operator with its production settings on the tables in a folder.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``,
``toxic``) and ``benchmark`` (``item_id``, ``text``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from hitmill.llm.corpus import in_fold
from hitmill.llm.decontamination import flag_contaminated
from hitmill.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from hitmill.llm.language import identify_languages, fit_language_model
from hitmill.llm.licenses import scan_licenses
from hitmill.llm.line_templates import deduplicate_lines
from hitmill.llm.packing import pack_pieces
from hitmill.llm.quality_model import fit_quality_model, score_quality
from hitmill.llm.quality_rules import classify_by_rules
from hitmill.llm.repeats import remove_repeats
from hitmill.llm.tokens import tokenize_and_split
from hitmill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

SCORE_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _read_training_labels(
    spark: SparkSession, folder: str, label_column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_column).alias("label"))
    )


def _scores_to_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``folder``, with a 25% holdout."""
    return fit_toxicity_model(
        docs, _read_training_labels(spark, folder, "toxic", in_fold(2, 4))
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document shares 11 of 13 consecutive words with a benchmark item, and with which."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents, or two for lines of ten or more words."""
    cleaned = deduplicate_lines(read_table(spark, folder, "documents"))
    return cleaned.withColumn("n_dropped_lines", size("dropped_lines").cast("bigint"))


def quality_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which documents to keep. Very short or highly repetitive documents fail regardless of the rules' votes."""
    fails_base_checks = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return classify_by_rules(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        fails_base_checks.alias("base_failed"),
        (~fails_base_checks & col("accepted")).alias("kept"),
        "probability",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Split all documents into pieces and pack them into sequences of up to 2,048 tokens."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is good quality, using a model trained with a 20% holdout."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs, _read_training_labels(spark, folder, "quality", held_out)
    )
    return _scores_to_predictions(score_quality(docs, model), held_out)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking pairs whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(words=4, threshold=0.85),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 400 bytes, and checksum the remaining text.

    ``shares_passage`` indicates whether it shares more than 50 consecutive words with another document,
    even if they span fewer than 400 bytes.
    """
    return remove_repeats(
        read_table(spark, folder, "documents"), min_length=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "shares_passage",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licenses in each document by matching license phrases and notices."""
    return scan_licenses(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, using a model trained with a 25% holdout."""
    docs = read_table(spark, folder, "documents")
    return _scores_to_predictions(
        score_toxicity(docs, train_toxicity_model(spark, docs, folder)), in_fold(2, 4)
    )
