"""Find documents that share a long word sequence with another document, regardless of its length in bytes.

Each window of words gets an *anchor* (a minimizer: the minimum hash of its shorter n-grams), and consecutive
windows with the same anchor form a *passage*. Most documents that share a window also share the first window
of a passage, so a first pass compares only those. Identical windows have the same anchor, so for the remaining
documents it is enough to compare all windows of their anchors that occur more than once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    struct,
    substring,
)

from hitmill.llm.arrays import (
    hash_spans,
    concat_bytes,
    run_bounds,
    window_hashes,
    window_minima,
    word_spans,
)
from hitmill.llm.corpus import (
    KEY_TYPE,
    broadcast_if_small,
    keeping_last_step,
    map_chunks,
    stored,
)

_HASH_BATCH_SIZE = 1 << 17


def _split_passages(
    texts: DataFrame, min_words: int, anchor_candidates: int
) -> DataFrame:
    """Return each passage's byte range, ``anchor`` and first ``window`` hash (null if already emitted for its text)."""

    def split_chunk(chunk: pa.RecordBatch) -> dict:
        data, bounds = concat_bytes(chunk["text"])
        starts, ends = word_spans(data)
        word_hashes = hash_spans(data, starts, ends)
        word_bounds = np.searchsorted(starts, bounds)
        anchors = window_minima(
            window_hashes(word_hashes, min_words - anchor_candidates + 1),
            anchor_candidates,
        )
        windows_end = np.maximum(word_bounds[1:] - min_words + 1, word_bounds[:-1])
        splits = np.unique(
            np.concatenate((run_bounds(anchors), word_bounds, windows_end))
        )
        text_idx = np.searchsorted(word_bounds, splits[:-1], side="right") - 1
        is_valid = splits[:-1] < windows_end[text_idx]
        text_idx = text_idx[is_valid]
        first_word = splits[:-1][is_valid]
        last_word = splits[1:][is_valid] + min_words - 2
        first_windows = window_hashes(word_hashes, min_words)[first_word].view(np.int64)
        is_duplicate = np.ones(len(first_windows), bool)
        is_duplicate[np.unique(first_windows + text_idx, return_index=True)[1]] = False
        return {
            "key": chunk["key"].take(text_idx),
            "offset": (starts[first_word] - bounds[text_idx]).astype(np.int32),
            "length": (ends[last_word] - starts[first_word]).astype(np.int32),
            "anchor": anchors[first_word].view(np.int64),
            "window": pa.array(first_windows, mask=is_duplicate),
        }

    schema = f"key {KEY_TYPE}, offset int, length int, anchor bigint, window bigint"
    return map_chunks(texts, split_chunk, schema, _HASH_BATCH_SIZE)


def _find_keys_sharing_windows(windows: DataFrame) -> DataFrame:
    """Return the distinct keys of rows whose ``window`` also appears in another row."""
    shared_windows = stored(
        windows.groupBy("window").count().filter(col("count") > 1).select("window")
    )
    return stored(
        windows.join(broadcast_if_small(shared_windows, 32), "window")
        .select("key")
        .distinct()
    )


def find_keys_sharing_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each distinct ``key`` whose binary ``text`` shares ``min_words`` consecutive words with another row.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization.
    """
    with keeping_last_step(texts.sparkSession):
        locations = stored(
            _split_passages(texts, min_words, min_words - min_words // 3)
        )
        matched_keys = _find_keys_sharing_windows(locations)
        unresolved_anchors = stored(
            locations.join(
                broadcast_if_small(matched_keys.withColumn("settled", lit(True)), 96),
                "key",
                "left",
            )
            .groupBy("anchor")
            .agg(count("*").alias("passages"), count("settled").alias("settled"))
            .filter(col("passages") > greatest("settled", lit(1)))
            .select("anchor")
        )
        candidate_locations = stored(
            locations.join(broadcast_if_small(unresolved_anchors, 32), "anchor")
            .groupBy("key")
            .agg(collect_set(struct("offset", "length")).alias("places"))
        )
        exploded = texts.join(candidate_locations, "key").select(
            "key", "text", inline("places")
        )
        passages = exploded.select(
            "key", substring("text", col("offset") + 1, col("length")).alias("text")
        )
        # With one anchor candidate, every window starts a passage.
        windows = stored(
            _split_passages(passages, min_words, 1).select("key", "window").distinct()
        )
        return stored(
            matched_keys.union(_find_keys_sharing_windows(windows)).distinct()
        )
