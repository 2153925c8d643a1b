"""Quality filtering by weak supervision: labeling rules vote, and a label model weights their votes.

No labels are needed. Expectation-maximisation (Dawid and Skene, 1979) uses the agreement between rules
to estimate each rule's accuracy on good and bad documents. A document is classified by its posterior
probability of being good, so one rule's negative vote can be outweighed by the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, when

from hitmill.llm.corpus import documents, stored
from hitmill.llm.text_statistics import text_ratios, compute_text_statistics

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_PATTERNS = 3**13

# Label model priors and their weight, expressed as a pseudo-count of documents.
_PRIOR_GOOD = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes good or bad when a ``text_ratios`` metric is at or beyond the corresponding threshold.

    Higher values are better if ``good > bad``; otherwise lower values are better. The rule abstains
    between the thresholds and on texts with fewer than ``min_words`` words.
    """

    measure: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self, value: Column) -> Column:
        sign = 1 if self.good > self.bad else -1
        return (
            when(col("n_words") < self.min_words, ABSTAIN)
            .when(sign * value >= sign * self.good, GOOD)
            .when(sign * value <= sign * self.bad, BAD)
            .otherwise(ABSTAIN)
        )


STANDARD_RULES = (
    LabelingRule("symbols", good=0.05, bad=0.1),
    LabelingRule("letters", good=0.85, bad=0.75),
    LabelingRule("letter_starts", good=0.9, bad=0.8),
    LabelingRule("letter_ends", good=0.65, bad=0.5, min_words=10),
    LabelingRule("word_length", good=10, bad=15),
    LabelingRule("short_words", good=0.15, bad=0.08, min_words=20),
    LabelingRule("capitals", good=0.15, bad=0.3),
    LabelingRule("exclamations", good=0.05, bad=0.2),
    LabelingRule("vocabulary", good=0.8, bad=0.7, min_words=10),
    LabelingRule("top_word", good=0.15, bad=0.3, min_words=20),
    LabelingRule("stutters", good=0.1, bad=0.25, min_words=10),
    LabelingRule("repeated_words", good=0.1, bad=0.2, min_words=10),
    LabelingRule("repeated_lines", good=0.1, bad=0.3, min_words=20),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the log-likelihood ratios of each rule's good and bad votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def fit_label_model(
    doc_votes: DataFrame, n_rules: int, max_iterations: int = 200
) -> LabelModel:
    """Estimate the rules' accuracies from the ``votes`` of all documents.

    Documents with identical votes are equivalent to the model, so they are aggregated in Spark and EM
    only iterates over the distinct vote patterns. Raises ``ValueError`` if there are more than
    ``MAX_PATTERNS`` patterns, which cannot happen with 13 or fewer rules.
    """
    patterns = stored(doc_votes.groupBy("votes").count())
    if patterns.count() > MAX_PATTERNS:
        raise ValueError("the rules vote in too many different ways; use fewer of them")
    table = patterns.orderBy("votes").toArrow()
    counts = table["count"].to_numpy()
    votes = (
        table["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(counts), n_rules)
    )
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    has_vote = votes != ABSTAIN

    model = LabelModel(
        _PRIOR_GOOD,
        np.full(n_rules, _PRIOR_ACCURACY_ON_GOOD),
        np.full(n_rules, _PRIOR_ACCURACY_ON_BAD),
    )
    posterior = np.full(len(counts), np.inf)
    for _ in range(max_iterations):
        prior, good_weights, bad_weights = model.log_odds()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
        )
        if np.allclose(posterior, previous, rtol=0, atol=1e-7):
            break
        n_good = counts * posterior
        n_bad = counts * (1 - posterior)
        sensitivity = np.maximum(
            _smoothed_rate(
                n_good @ voted_good, n_good @ has_vote, _PRIOR_ACCURACY_ON_GOOD
            ),
            0.5,
        )
        specificity = _smoothed_rate(
            n_bad @ voted_bad, n_bad @ has_vote, _PRIOR_ACCURACY_ON_BAD
        )
        # Constrain every rule to be no worse than chance to prevent label switching.
        model = LabelModel(
            _smoothed_rate(n_good.sum(), counts.sum(), _PRIOR_GOOD),
            sensitivity,
            np.maximum(specificity, 1 - sensitivity),
        )
    return model


def classify_by_rules(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = STANDARD_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify document quality by combining the rules' votes with a label model.

    Returns each row's ``doc_id``, ``compute_text_statistics`` columns, per-rule ``votes``, ``probability``
    and ``accepted``. A document is accepted if its probability is at least ``threshold``. All rules abstain
    on null or empty text, so its probability is the estimated fraction of good documents in the corpus.
    Duplicate rows are counted separately, ids may be null, and other columns are ignored. The text is
    read once and never shuffled.
    """
    ratios = text_ratios()
    votes = array(*(rule.vote(ratios[rule.measure]) for rule in rules)).cast(
        "array<tinyint>"
    )
    doc_votes = stored(
        compute_text_statistics(documents(docs), "doc_id").withColumn("votes", votes)
    )
    scored = doc_votes.withColumn(
        "probability", fit_label_model(doc_votes, len(rules)).posterior(col("votes"))
    )
    return scored.withColumn("accepted", col("probability") >= threshold)
