"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random vector of +1 and -1. An n-gram is encoded by *binding* its letters: their vectors
are rotated by position and multiplied elementwise. A text is encoded by *bundling* (summing) its n-grams.
A language's prototype is the bundle of all its texts, and each document is assigned the language with the
highest cosine similarity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from hitmill.llm.arrays import (
    iter_chunks,
    concat_code_points,
    map_characters,
    mix64,
    factorize,
    segment_ids,
    window_hashes,
)
from hitmill.llm.corpus import (
    MAX_BROADCAST_BYTES,
    documents,
    map_chunks,
    text_or_empty,
    stored,
)

UNDETERMINED = "und"
_WORD_SEPARATOR = 0
_NGRAM_BATCH_SIZE = 1024


def _normalize_letter(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _WORD_SEPARATOR


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as profile vectors, ignoring case and treating non-letters as word separators."""

    dimensions: int = 2048
    gram: int = 3

    def _rotated_letters(self, letters: np.ndarray) -> list[np.ndarray]:
        """Return bit-packed letter vectors rotated for each n-gram position. A set bit represents -1.

        Vectors are derived by hashing the code point, so they are consistent across tasks for any script.
        """
        seeds = letters.astype(np.uint64)[:, None] << 32 | np.arange(
            1, self.dimensions // 64 + 2, dtype=np.uint64
        )
        bits = np.unpackbits(
            mix64(mix64(seeds)).view(np.uint8), axis=1, count=self.dimensions
        )
        return [
            np.packbits(np.roll(bits, self.gram - 1 - pos, axis=1), axis=1)
            for pos in range(self.gram)
        ]

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each n-gram, given as a row of code points, as a vector."""
        letters, letter_idx = np.unique(ngrams, return_inverse=True)
        rotated = self._rotated_letters(letters)
        product = np.bitwise_xor.reduce(
            [rotated[pos][letter_idx[:, pos]] for pos in range(self.gram)]
        )
        return (
            1 - 2 * np.unpackbits(product, axis=1, count=self.dimensions).view(np.int8)
        ).astype(np.float32)

    def bundle(self, texts: pa.Array, text_profile_ids: np.ndarray) -> np.ndarray:
        """Return profiles indexed from 0, each the sum of the n-gram vectors of the texts assigned to it."""
        characters, bounds = concat_code_points(texts)
        # Pad each text with separators so that n-grams cannot cross text boundaries.
        padding = self.gram - 1
        letters = np.insert(
            map_characters(characters, _normalize_letter, np.uint32),
            np.repeat(bounds, padding),
            _WORD_SEPARATOR,
        )
        profile_ids = text_profile_ids[
            segment_ids(bounds + padding * np.arange(len(bounds)))
        ]
        ngram_ids, ngram_starts = factorize(window_hashes(letters, self.gram))
        ngrams = letters[ngram_starts[:, None] + np.arange(self.gram)]

        n_profiles = text_profile_ids.max() + 1
        profiles = np.zeros((n_profiles, self.dimensions))
        keys = np.sort(ngram_ids * n_profiles + profile_ids)
        for i in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            batch = ngrams[i : i + _NGRAM_BATCH_SIZE]
            lo, hi = np.searchsorted(
                keys, [i * n_profiles, (i + len(batch)) * n_profiles]
            )
            counts = np.bincount(
                keys[lo:hi] - i * n_profiles, minlength=len(batch) * n_profiles
            ).reshape(-1, n_profiles)
            counts[(batch == _WORD_SEPARATOR).all(axis=1)] = 0
            profiles += counts.T.astype(np.float32) @ self.bind(batch)
        return profiles


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and an L2-normalized prototype vector for each."""

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit_language_model(
    examples: DataFrame, encoder: ProfileEncoder = ProfileEncoder()
) -> LanguageModel:
    """Fit one prototype per language from the ``text`` and ``lang`` columns.

    Bundling is a sum, so each task emits one partial profile per language, regardless of input size.
    Rows with a null language or no letters are ignored; duplicate rows count each time. The prototypes
    are broadcast, so a ``lang`` column with thousands of distinct values raises ``ValueError``.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for chunk in iter_chunks(batches):
            languages = chunk["lang"].dictionary_encode()
            profiles = encoder.bundle(
                chunk["text"], languages.indices.to_numpy().astype(np.int64)
            )
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                sums[language] += profile
        for language, profile in sums.items():
            if profile.any():
                yield pa.RecordBatch.from_pydict(
                    {"lang": [language], "profile": [profile]}
                )

    labelled_texts = examples.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    totals = stored(
        labelled_texts.mapInArrow(
            aggregate_partition, "lang string, profile array<double>"
        )
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    if 8 * totals.count() > MAX_BROADCAST_BYTES:
        raise ValueError(
            "the prototypes of so many languages are too large to broadcast; use fewer dimensions"
        )
    table = totals.toArrow().sort_by(
        [("lang", "ascending"), ("dimension", "ascending")]
    )
    languages = tuple(table["lang"].unique().to_pylist())
    return LanguageModel(
        encoder,
        languages,
        _l2_normalize(table["value"].to_numpy().reshape(-1, encoder.dimensions)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the cosine similarity to the predicted language's prototype, floored at 0. Ties go to the
    first language in sort order. Texts that are null, empty or have no letters get ``und`` with score 0,
    as do all texts if the model has no languages. Ids may be null or duplicated, other columns are ignored,
    and no shuffle is needed.
    """

    def predict_chunk(chunk: pa.RecordBatch) -> dict:
        profiles = model.encoder.bundle(chunk["text"], np.arange(len(chunk)))
        similarities = _l2_normalize(profiles) @ model.prototypes.T
        undetermined_score = np.where(profiles.any(axis=1), -np.inf, np.inf)
        best_idx = np.column_stack((similarities, undetermined_score)).argmax(axis=1)
        return {
            "doc_id": chunk["doc_id"],
            "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(best_idx),
            "score": similarities.max(axis=1, initial=0).round(9),
        }

    return map_chunks(
        documents(docs), predict_chunk, "doc_id bigint, lang_pred string, score double"
    )
