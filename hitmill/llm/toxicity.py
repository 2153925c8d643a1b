"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Features are lexicon densities, proximity of lexicon words to second-person pronouns, and rates of
uppercase letters, punctuation and obfuscation. The lexicon is learned from the labelled documents,
so it covers the languages in the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from hitmill.llm.arrays import (
    iter_chunks,
    hash_spans,
    concat_code_points,
    look_up,
    map_characters,
    factorize,
    segment_ids,
    pack_segments,
    concat_ranges,
    run_bounds,
    true_spans,
    unpack_segments,
    window_hashes,
)
from hitmill.llm.boosting import (
    GradientBooster,
    Calibration,
    TreeEnsemble,
    fit_isotonic,
)
from hitmill.llm.corpus import (
    documents,
    sample_labelled_docs,
    map_chunks,
    text_or_empty,
    stored,
)

FOLDS = 5
STEM_LENGTHS = (4, 6)
MAX_TERM_FREQUENCY = 2
# Minimum term weight for each lexicon density feature.
WEIGHT_LEVELS = (3, 4.5, 7, 12, 25, 50, 100)
PROXIMITY_WORDS = 5
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur du dich dir dein deine tu toi vous ton votre tú usted ustedes vosotros"
# Leetspeak characters and the letters they replace; an asterisk can mask any letter.
LEETSPEAK_MAP = dict(zip("013457@$!*", "oieastasi*"))

_OTHER, _SMALL, _CAPITAL, _LOOKALIKE, _EXCLAMATION, _QUESTION, _PUNCTUATION = _KINDS = (
    range(7)
)
_NUM_FEATURES = len(WEIGHT_LEVELS) + 13
_CLEAN, _TOXIC = (
    [f"{class_name}_{fold}" for fold in range(FOLDS)]
    for class_name in ("clean", "toxic")
)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL
    if character in "!?":
        return _EXCLAMATION if character == "!" else _QUESTION
    if character in LEETSPEAK_MAP:
        return _LOOKALIKE
    return _OTHER if character.isalnum() or character.isspace() else _PUNCTUATION


def _normalize_character(character: str) -> int:
    return ord(LEETSPEAK_MAP.get(character, character.lower()[0])) & 0xFFFF


class _NormalizedWords:
    """A batch of texts tokenized into lowercase, deobfuscated words, e.g. "ID1OOOT" becomes "idiot"."""

    def __init__(self, texts: pa.Array):
        characters, bounds = concat_code_points(texts)
        kinds = map_characters(characters, _classify_character, np.uint8)
        normalized = map_characters(characters, _normalize_character, np.uint16)
        self.kind_counts = [
            np.add.reduceat(kinds == kind, bounds[:-1], dtype=np.int32)
            for kind in _KINDS
        ]

        in_word = (kinds == _SMALL) | (kinds == _CAPITAL)
        starts, ends = true_spans((kinds == _LOOKALIKE) | (kinds == _EXCLAMATION))
        is_obfuscated = in_word[ends] & (
            in_word[starts - 1]
            | ((ends - starts == 1) & (normalized[starts] != ord("*")))
        )
        triple_starts = np.flatnonzero(
            in_word[2:]
            & (characters[2:] == characters[1:-1])
            & (normalized[2:] == normalized[:-2])
        )
        self.disguises = np.diff(np.searchsorted(starts[is_obfuscated], bounds))
        self.stretches = np.diff(np.searchsorted(triple_starts, bounds))
        in_word[
            concat_ranges(starts[is_obfuscated], (ends - starts)[is_obfuscated])
        ] = True

        repeat_idx = np.union1d(triple_starts + 1, triple_starts + 2)
        self._letters = np.delete(normalized, repeat_idx).view(np.uint8)
        self._starts, self._ends = true_spans(np.delete(in_word, repeat_idx))
        self.bounds = np.searchsorted(
            self._starts, bounds - np.searchsorted(repeat_idx, bounds)
        )
        self.text = segment_ids(self.bounds)
        self.hashes = hash_spans(self._letters, 2 * self._starts, 2 * self._ends).view(
            np.int64
        )

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index, and the word and stem hashes of each vocabulary entry."""
        word_ids, unique_idx = factorize(self.hashes)
        word_hashes = self.hashes[unique_idx]
        starts = self._starts[unique_idx]
        ends = self._ends[unique_idx]
        terms = [word_hashes]
        for length in STEM_LENGTHS:
            stem_hashes = ~hash_spans(
                self._letters, 2 * starts, 2 * np.minimum(starts + length, ends)
            ).view(np.int64)
            terms.append(np.where(ends - starts >= length, stem_hashes, word_hashes))
        return word_ids, np.column_stack(terms)


def _distance_to_nearest(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    targets = np.concatenate(([-np.inf], targets, [np.inf]))
    next_idx = np.searchsorted(targets, positions)
    return np.minimum(positions - targets[next_idx - 1], targets[next_idx] - positions)


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms and their weights: one column per held-out fold, plus a final column fitted on all folds."""

    terms: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array, held_out_fold: np.ndarray) -> np.ndarray:
        """Return a dense feature matrix with one row per text."""
        words = _NormalizedWords(texts)
        n_texts = len(texts)
        word_ids, terms = words.terms()
        lexicon_idx = look_up(
            terms.ravel(), self.terms, np.arange(len(self.terms)), -1
        ).reshape(terms.shape)
        hits = np.flatnonzero((lexicon_idx >= 0).any(axis=1)[word_ids])
        text_ids = words.text[hits]
        weights = np.vstack((self.weights, np.zeros(FOLDS + 1)))
        hit_weights = weights[
            lexicon_idx[word_ids[hits]], held_out_fold[text_ids, None]
        ].max(axis=1)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, values, n_texts)

        def max_per_text(values: np.ndarray) -> np.ndarray:
            maxima = np.zeros(n_texts)
            np.maximum.at(maxima, text_ids, values)
            return maxima

        pronoun_idx = np.flatnonzero(
            np.isin(
                words.hashes,
                _NormalizedWords(pa.array([SECOND_PERSON_PRONOUNS])).hashes,
            )
        )
        # Offset word positions per text so that proximity matches cannot cross text boundaries.
        distance = _distance_to_nearest(
            hits + PROXIMITY_WORDS * text_ids,
            pronoun_idx + PROXIMITY_WORDS * words.text[pronoun_idx],
        )
        proximity_scores = np.where(
            (distance > 0) & (distance <= PROXIMITY_WORDS),
            hit_weights / np.maximum(distance, 1),
            0,
        )
        max_weights = max_per_text(hit_weights)
        kind_counts = words.kind_counts
        n_words = np.maximum(np.diff(words.bounds), 1)
        return np.column_stack(
            [
                *(
                    sum_per_text(hit_weights >= level) / n_words
                    for level in WEIGHT_LEVELS
                ),
                max_weights,
                sum_per_text(hit_weights**2) / n_words,
                sum_per_text(hit_weights**4) / n_words,
                sum_per_text(hit_weights * (hit_weights == max_weights[text_ids]))
                / n_words,
                np.bincount(words.text[pronoun_idx], minlength=n_texts) / n_words,
                sum_per_text(proximity_scores > 0) / n_words,
                max_per_text(proximity_scores),
                kind_counts[_CAPITAL]
                / np.maximum(kind_counts[_CAPITAL] + kind_counts[_SMALL], 1),
                kind_counts[_EXCLAMATION] / n_words,
                kind_counts[_QUESTION] / n_words,
                kind_counts[_PUNCTUATION] / n_words,
                words.disguises / n_words,
                words.stretches / n_words,
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    forest: TreeEnsemble
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.forest.margins(
                self.lexicon.features(texts, np.full(len(texts), FOLDS))
            )
        )


def _with_minhash(chunk: pa.RecordBatch) -> dict:
    """Add the MinHash of each text's five-word shingles, which most of its near-duplicates share."""
    words = _NormalizedWords(chunk["text"])
    shingle_hashes = window_hashes(words.hashes.view(np.uint64), 5).view(np.int64)
    in_same_text = words.text[: len(shingle_hashes)] == words.text[4:]
    minhashes = np.where(
        np.diff(words.bounds) < 5, chunk["doc_id"].to_numpy(), np.iinfo(np.int64).max
    )
    np.minimum.at(minhashes, words.text[4:][in_same_text], shingle_hashes[in_same_text])
    return {"family": minhashes, "label": chunk["label"], "text": chunk["text"]}


def _count_terms(chunk: pa.RecordBatch) -> dict:
    """Return weighted term counts, scaled by 100, for each fold's clean texts and then its toxic texts.

    A term repeated within a text is less likely to be noise, which matters for small training sets.
    Counts are capped at ``MAX_TERM_FREQUENCY`` per text so that one repetitive text cannot inflate a term's weight.
    Long texts contain many words by chance, so a term is down-weighted where it makes up under 1% of the words.
    """
    words = _NormalizedWords(chunk["text"])
    n_texts = len(chunk)
    word_ids, terms = words.terms()
    unique_terms, term_ids = np.unique(terms, return_inverse=True)
    is_distinct_term = (terms != terms[:, :1]) | (np.arange(terms.shape[1]) == 0)
    term_text_keys = np.sort(
        (term_ids[word_ids] * n_texts + words.text[:, None])[is_distinct_term[word_ids]]
    )
    key_bounds = run_bounds(term_text_keys)
    term_ids, text_ids = np.divmod(term_text_keys[key_bounds[:-1]], n_texts)
    occurrence_weights = np.minimum(
        100, 100 * 100 * np.diff(key_bounds) // np.diff(words.bounds)[text_ids]
    )
    scaled_counts = occurrence_weights * np.minimum(
        np.diff(key_bounds), MAX_TERM_FREQUENCY
    )
    label_fold_idx = chunk["label"].to_numpy() * FOLDS + chunk["fold"].to_numpy()
    counts = np.zeros((len(_CLEAN + _TOXIC), len(unique_terms)), np.int32)
    np.add.at(
        counts.reshape(-1),
        label_fold_idx[text_ids] * len(unique_terms) + term_ids,
        scaled_counts.astype(np.int32),
    )
    return {"term": unique_terms, **dict(zip(_CLEAN + _TOXIC, counts))}


def _term_weight(toxic: Column, clean: Column, toxic_prior: float) -> Column:
    """Return a term's toxicity log-likelihood ratio, or 0 unless it occurs mostly in toxic texts."""
    precision = (toxic + 0.01 * toxic_prior) / (toxic + clean + 0.01)
    log_ratio = toxic * log(precision / toxic_prior) + clean * log(
        (1 - precision) / (1 - toxic_prior)
    )
    return when(
        (precision > (1 + toxic_prior) / 2) & (log_ratio >= WEIGHT_LEVELS[0]), log_ratio
    ).otherwise(0.0)


def _fit_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    toxic_prior = sample.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    schema = ", ".join(["term bigint", *(f"{name} int" for name in _CLEAN + _TOXIC)])
    counts = map_chunks(sample, _count_terms, schema, size=1 << 21)
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _CLEAN + _TOXIC)
    )

    def sum_excluding_fold(fold: int, columns: list[str]) -> Column:
        return sum(col(name) for name in columns[:fold] + columns[fold + 1 :]) / 100

    weights = [
        _term_weight(
            sum_excluding_fold(fold, _TOXIC),
            sum_excluding_fold(fold, _CLEAN),
            toxic_prior,
        )
        for fold in range(FOLDS + 1)
    ]
    weighted_terms = totals.select("term", array(*weights).alias("weights")).filter(
        array_max("weights") > 0
    )
    table = (
        weighted_terms.orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weight_matrix = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(-1, FOLDS + 1)
    )
    return Lexicon(table["term"].to_numpy(), weight_matrix)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_terms: int = 20_000,
    booster: GradientBooster = GradientBooster(),
) -> ToxicityModel:
    """Fit the model to ``labels`` (``doc_id``, ``label`` 0 or 1), on at most ``max_training_rows`` documents.

    Exact duplicates and most near-duplicates are removed; otherwise every word in them would look toxic.
    The trees are trained on out-of-fold lexicon features and the calibration on out-of-fold tree
    margins, so neither stage overestimates how well the previous one generalizes to unseen texts.
    Null labels are ignored. If there are no toxic examples, every text scores 0.
    """
    sample = sample_labelled_docs(docs, labels, max_training_rows)
    sample = stored(
        map_chunks(sample, _with_minhash, "family bigint, label int, text string")
        .groupBy("family", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("family"), lit(FOLDS)))
    )
    lexicon = _fit_lexicon(sample, max_terms)

    def extract_features(chunk: pa.RecordBatch) -> dict:
        features = lexicon.features(chunk["text"], chunk["fold"].to_numpy())
        packed = pack_segments(
            features.ravel(), _NUM_FEATURES * np.arange(len(chunk) + 1)
        )
        return {
            "family": chunk["family"],
            "label": chunk["label"],
            "fold": chunk["fold"],
            "features": packed,
        }

    table = map_chunks(
        sample,
        extract_features,
        "family bigint, label int, fold bigint, features binary",
    ).toArrow()
    table = table.sort_by([("family", "ascending"), ("label", "ascending")])
    features = unpack_segments(table["features"], np.float64)[0].reshape(
        -1, _NUM_FEATURES
    )
    targets = table["label"].to_numpy()
    margins = np.zeros(len(table))
    for fold in range(FOLDS):
        is_held_out = table["fold"].to_numpy() == fold
        margins[is_held_out] = booster.fit(
            features[~is_held_out], targets[~is_held_out]
        ).margins(features[is_held_out])
    return ToxicityModel(
        lexicon, booster.fit(features, targets), fit_isotonic(margins, targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, a toxicity probability that depends only on the text.

    Null text is scored as an empty string, whose features are all 0. IDs may be null or duplicated,
    other columns are ignored, and no shuffle is required.
    """
    return documents(docs).select("doc_id", _toxicity_probability(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    return docs.filter(_toxicity_probability(model) < threshold)


def _toxicity_probability(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(model.probabilities(chunk["text"]) for chunk in chunks)]
            )
        )

    return predict_proba(text_or_empty())
