"""Fit logistic regression models that can be serialized to executors from any session."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from hitmill.session import make_work_folder_path


def fit_without_summary(
    estimator: LogisticRegression, training: DataFrame
) -> LogisticRegressionModel:
    """Fit a model, then save and reload it to drop its training summary.

    A binary classification summary references the session, which is not serializable once it has
    observed a query (for example, when publishing to a topic).
    """
    path = make_work_folder_path(training.sparkSession, "model")
    estimator.fit(training).save(path)
    return LogisticRegressionModel.load(path)
