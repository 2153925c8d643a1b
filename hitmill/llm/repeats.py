"""Exact substring deduplication: remove every long byte sequence that occurs more than once in the corpus.

The corpus is too large to index in one task. Instead, each window of the minimum length gets an *anchor*
(a minimizer: the minimum hash of its shorter substrings), and consecutive windows with the same anchor form
a *passage*. Identical windows have the same anchor, so suffix arrays over each anchor's passages find all repeats.
A skewed anchor with too many distinct passages is split by recomputing anchors over longer substrings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from hitmill.llm.arrays import (
    concat_bytes,
    concat_ranges,
    run_bounds,
    window_hashes,
    window_minima,
)
from hitmill.llm.burrows_wheeler import find_repeated_spans
from hitmill.llm.corpus import (
    KEY_TYPE,
    broadcast_if_small,
    digest,
    keeping_last_step,
    keyed,
    map_chunks,
    hint_shuffle_join,
    stored,
)
from hitmill.llm.shared_passages import find_keys_sharing_passages

_WINDOWS_PER_PASSAGE = 1024
_HASH_BATCH_SIZE = 1 << 17
_SHARD_BYTES = 1 << 18
_REDUCED_ANCHOR_CANDIDATES = 17


def _split_passages(
    texts: DataFrame, min_length: int, anchor_candidates: int
) -> DataFrame:
    """Locate the passages of each ``text``, picking each window's anchor from ``anchor_candidates`` substrings."""

    def split_chunk(chunk: pa.RecordBatch) -> dict:
        data, bounds = concat_bytes(chunk["text"])
        hashes = window_hashes(data, min_length - anchor_candidates + 1)
        anchors = window_minima(hashes, anchor_candidates)
        windows_end = np.maximum(bounds[1:] - min_length, bounds[:-1])
        splits = np.unique(np.concatenate((run_bounds(anchors), bounds, windows_end)))
        text_idx = np.searchsorted(bounds, splits[:-1], side="right") - 1
        # Periodic text has the same anchor throughout, so long runs are split as well.
        counts = np.where(
            splits[:-1] < windows_end[text_idx],
            -(-np.diff(splits) // _WINDOWS_PER_PASSAGE),
            0,
        )
        starts = np.repeat(splits[:-1], counts) + _WINDOWS_PER_PASSAGE * concat_ranges(
            np.zeros_like(counts), counts
        )
        window_counts = np.minimum(
            np.repeat(splits[1:], counts) - starts, _WINDOWS_PER_PASSAGE
        )
        text_idx = np.repeat(text_idx, counts)
        anchor = anchors[starts]
        low_hashes = np.sort(hashes[hashes <= anchor.max(initial=0)])
        return {
            "key": chunk["key"].take(text_idx),
            "start": chunk["start"].take(text_idx),
            "offset": (starts - bounds[text_idx]).astype(np.int32),
            "length": (window_counts + min_length - 1).astype(np.int32),
            "anchor": anchor.view(np.int64),
            # A passage can contain an internal repeat only if its anchor occurs more than once in the chunk.
            "twice": np.searchsorted(low_hashes, anchor, side="right")
            - np.searchsorted(low_hashes, anchor)
            > 1,
        }

    schema = f"key {KEY_TYPE}, start int, offset int, length int, anchor bigint, twice boolean"
    return map_chunks(texts, split_chunk, schema, _HASH_BATCH_SIZE)


def _find_candidate_passages(
    texts: DataFrame, min_length: int, anchor_candidates: int
) -> DataFrame:
    """Extract only the passages with a repeated anchor. Each text begins at offset ``start`` of document ``key``."""
    locations = stored(_split_passages(texts, min_length, anchor_candidates))
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum(1 + col("twice").cast("int")).alias("occurrences")
    )
    candidate_locations = stored(
        locations.join(stored(anchor_counts.filter(col("occurrences") > 1)), "anchor")
        .groupBy("key", "start")
        .agg(
            sort_array(collect_set(struct("offset", "length", "anchor"))).alias(
                "places"
            )
        )
    )
    exploded = texts.join(candidate_locations, ["key", "start"]).select(
        "key", "start", "text", inline("places")
    )
    passage = substring("text", col("offset") + 1, col("length"))
    return stored(
        exploded.select(
            "key",
            (col("start") + col("offset")).alias("start"),
            "anchor",
            passage.alias("text"),
            digest(passage).alias("passage"),
        )
    )


def _find_shard_spans(shard: list[dict], min_length: int) -> pa.RecordBatch:
    passage_idx, begin, end = find_repeated_spans(
        [row["text"] for row in shard], min_length
    )
    passage = pa.array([row["passage"] for row in shard]).take(passage_idx)
    return pa.record_batch(
        {
            "passage": passage,
            "begin": begin.astype(np.int32),
            "end": end.astype(np.int32),
        }
    )


def _find_passage_repeats(distinct_passages: DataFrame, min_length: int) -> DataFrame:
    """Return the repeated spans (``begin``, ``end``) of each distinct ``passage``."""

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, shard_bytes = [], 0
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("anchor"),
        ):
            rows = list(rows)
            # An anchor needs no index if every one of its passages has an exact duplicate.
            if any(row["copies"] == 1 for row in rows):
                shard += rows
                shard_bytes += sum(len(row["text"]) for row in rows)
            if shard_bytes >= _SHARD_BYTES:
                yield _find_shard_spans(shard, min_length)
                shard, shard_bytes = [], 0
        if shard:
            yield _find_shard_spans(shard, min_length)

    by_anchor = distinct_passages.repartition("anchor").sortWithinPartitions("anchor")
    duplicate_spans = distinct_passages.filter(col("copies") > 1).select(
        "passage", lit(0), length("text")
    )
    return by_anchor.mapInArrow(
        index_shards, "passage binary, begin int, end int"
    ).union(duplicate_spans)


def _find_repeats(texts: DataFrame, min_length: int, anchor_bytes: int) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of each repeated span. Spans may overlap."""
    passage_dfs, resolved_dfs = [], []
    anchor_candidates = min_length - min_length // 3
    while True:
        passages = _find_candidate_passages(texts, min_length, anchor_candidates)
        passage_dfs.append(passages)
        distinct_passages = stored(
            passages.groupBy("anchor", "passage", "text").agg(
                count("*").alias("copies")
            )
        )
        anchor_sizes = distinct_passages.groupBy("anchor").agg(
            F.sum(length("text")).alias("size")
        )
        # With one candidate, the anchor covers the whole window, so its passages can differ only in length.
        if (
            anchor_candidates == 1
            or (
                skewed := stored(anchor_sizes.filter(col("size") > anchor_bytes))
            ).isEmpty()
        ):
            resolved_dfs.append(distinct_passages)
            break
        skewed = broadcast_if_small(skewed, 32)
        resolved_dfs.append(
            stored(distinct_passages.join(skewed, "anchor", "left_anti"))
        )
        texts = stored(passages.join(skewed, "anchor").select("key", "start", "text"))
        anchor_candidates = -(-anchor_candidates // _REDUCED_ANCHOR_CANDIDATES)

    passage_spans = stored(
        _find_passage_repeats(reduce(DataFrame.unionByName, resolved_dfs), min_length)
    )
    occurrences = reduce(DataFrame.unionByName, passage_dfs).join(
        passage_spans, "passage"
    )
    start = col("start").cast("bigint")
    return occurrences.select(
        "key", (start + col("begin")).alias("start"), (start + col("end")).alias("end")
    )


def _bytes_outside_spans(text: Column) -> Column:
    """Return the bytes of ``text`` outside the spans given by the ``start`` and ``end`` array columns."""
    parts = zip_with(
        array_prepend(col("end").cast("array<int>"), 0),
        array_append(col("start").cast("array<int>"), length(text)),
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    anchor_bytes: int = 1 << 20,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    For each input row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based ``start``,
    exclusive ``end``) and the remaining bytes in ``kept``. A span boundary may split a multibyte character.
    All occurrences are removed, including overlapping ones and those within a single document, and a match
    never crosses document boundaries. Null text is treated as empty, identical rows count as duplicates,
    IDs may be null, and other columns are ignored.
    ``anchor_bytes`` limits the bytes an index holds per anchor and does not affect the result.

    A passage of many short words can be shorter than ``min_length``. Setting ``passage_words`` appends a
    ``shares_passage`` column that flags documents sharing that many consecutive words with another document.
    This option does not remove any text.
    """
    if min_length < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("the minimum length must be positive")
    texts = keyed(docs).withColumn("text", col("text").cast("binary"))
    spans = collect_set(struct("start", "end"))
    starts, ends = col("starts"), col("ends")
    with keeping_last_step(docs.sparkSession):
        # Merge intervals: with starts and ends sorted separately, a start past the previous end marks a gap.
        merged_spans = stored(
            _find_repeats(texts.withColumn("start", lit(0)), min_length, anchor_bytes)
            .groupBy("key")
            .agg(
                sort_array(spans["start"]).alias("starts"),
                sort_array(spans["end"]).alias("ends"),
            )
            .select(
                "key",
                F.filter(
                    starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
                ).alias("start"),
                F.filter(
                    ends,
                    lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1)),
                ).alias("end"),
            )
        )

    extra_columns = []
    if passage_words:
        sharing_keys = find_keys_sharing_passages(texts, passage_words).withColumn(
            "shares", lit(True)
        )
        texts = texts.join(hint_shuffle_join(sharing_keys), "key", "left")
        extra_columns.append(col("shares").isNotNull().alias("shares_passage"))

    return (
        texts.join(hint_shuffle_join(merged_spans), "key", "left")
        .withColumns({bound: coalesce(bound, array()) for bound in ("start", "end")})
        .select(
            "key.doc_id",
            length("text").cast("bigint").alias("n_bytes"),
            arrays_zip("start", "end").alias("spans"),
            # Every reference to a binary column copies it. Passing it as a function argument copies it only once.
            transform(array("text"), _bytes_outside_spans)[0].alias("kept"),
            *extra_columns,
        )
    )
