"""Quality classification using histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, log1p

from hitmill.llm.boosting import GradientBooster, TreeEnsemble
from hitmill.llm.corpus import documents, sample_labelled_docs, stored
from hitmill.llm.text_statistics import text_ratios, compute_text_statistics


def _features() -> list[Column]:
    return [*text_ratios().values(), log1p("n_words"), log1p("n_lines")]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    booster: GradientBooster = GradientBooster(),
) -> TreeEnsemble:
    """Fit a tree ensemble to ``labels`` (``doc_id``, ``label`` 0 or 1) on at most ``max_training_rows`` documents.

    Sampling and feature extraction run in Spark, so the text is never collected to the driver. Null labels
    are ignored, and duplicate ids count once. If there are no labels, the model scores every text as 0.5.
    """
    features = _features()
    sample = compute_text_statistics(
        sample_labelled_docs(docs, labels, max_training_rows), "doc_id", "label"
    )
    table = (
        sample.select("doc_id", "label", array(*features).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(features))
    )
    return booster.fit(feature_matrix, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 based only on its text.

    Null text is scored as empty text, whose statistics are all 0. Ids may be null or duplicated, other
    columns are ignored, and no shuffle is required.
    """
    n_features = len(_features())

    @arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(features.flatten().to_numpy().reshape(-1, n_features))
        )

    # Materialize the statistics, which are small, so a task does not need a second Python worker for scoring.
    text_stats = stored(compute_text_statistics(documents(docs), "doc_id"))
    return text_stats.select(
        "doc_id", predict_probability(array(*_features())).alias("score")
    )
