"""Word shingles of each distinct text, ordered by document frequency.

There are about as many shingles as words, too many for one row each, so they are shuffled as packed arrays.
Each batch of texts (``lot``) is hash-partitioned by shingle for counting, and the counts of shared shingles
are joined back to the batch.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
    zeroifnull,
)

from hitmill.llm.arrays import (
    hash_spans,
    concat_bytes,
    look_up,
    mix64,
    factorize,
    offsets,
    segment_ids,
    pack_segments,
    concat_ranges,
    run_bounds,
    unpack_segments,
    window_hashes,
    word_spans,
)
from hitmill.llm.corpus import digest, documents, map_chunks, stored

_LOT_BITS = 22
_TEXT_BYTES_PER_BUCKET = 1 << 23
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_COUNT_TYPE = np.uint16
_TOKEN_COUNTS_SCHEMA = "bucket bigint, lot bigint, tokens binary, counts binary"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    data, bounds = concat_bytes(texts)
    starts, ends = word_spans(data)
    word_offsets = np.searchsorted(starts, bounds)
    # Pad so that a text with at least one but fewer than `width` words still yields one shingle.
    word_hashes = np.insert(
        hash_spans(_LOWER_CASE[data], starts, ends),
        np.repeat(word_offsets[1:], width - 1),
        0,
    )
    counts = np.maximum(
        np.diff(word_offsets) - width + 1, np.minimum(np.diff(word_offsets), 1)
    )
    shingles = mix64(
        window_hashes(word_hashes, width)[
            concat_ranges(
                word_offsets[:-1] + (width - 1) * np.arange(len(texts)), counts
            )
        ]
    )
    bounds = offsets(counts)
    for start, end in pairwise(bounds):
        shingles[start:end].sort()
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[bounds] = True
    return shingles[is_distinct[:-1]], offsets(is_distinct[:-1])[bounds]


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct ``text``, with its ``digest``, minimum ``doc_id``, ``node`` ID and ``lot``.

    The ``lot`` column identifies a batch of at most 4 MB of text.
    """
    texts = documents(docs).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    texts = texts.withColumn("n_bytes", octet_length("text")).sortWithinPartitions(
        "n_bytes"
    )
    size_bits = ceil(log2(greatest("n_bytes", lit(256))))
    texts_per_batch = F.pow(2, greatest(_LOT_BITS - size_bits, lit(0))).cast("bigint")
    batch_id = xxhash64(size_bits, col("node") - col("node") % texts_per_batch)
    texts_with_ids = texts.withColumn("node", monotonically_increasing_id())
    return stored(
        texts_with_ids.withColumns({"digest": digest("text"), "lot": batch_id})
    )


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, np.iinfo(_COUNT_TYPE).max).astype(_COUNT_TYPE)


def _merge_token_counts(tallies: pa.Table) -> pa.Table:
    """Replace one bucket's per-batch counts with corpus totals, dropping tokens that occur in only one text."""
    tokens, bounds = unpack_segments(tallies["tokens"], np.uint32)
    token_codes, _ = factorize(tokens)
    totals = _clip_counts(
        np.bincount(token_codes, unpack_segments(tallies["counts"], _COUNT_TYPE)[0])
    )[token_codes]
    shared_indices = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(shared_indices, bounds)
    packed_columns = {
        "tokens": pack_segments(tokens[shared_indices], bounds),
        "counts": pack_segments(totals[shared_indices], bounds),
    }
    return pa.table(
        {"bucket": tallies["bucket"], "lot": tallies["lot"], **packed_columns}
    ).filter(np.diff(bounds) > 0)


def build_prefix_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each ``node``'s shingle set ``size``, mean shingle ``rarity`` and tokens for prefix filtering.

    Two similar sets must share at least one of their rarest tokens. ``prefix`` holds those tokens,
    excluding any unique to the text, and is empty for most texts. When it is non-empty, ``shingles``
    holds the shingles that also occur in other texts, which ``shared`` counts. A token is the leading
    bits of a shingle's hash, so collisions can add false candidates but never cause false negatives.
    """
    total_bytes = texts.agg(zeroifnull(F.sum("n_bytes"))).first()[0]
    unused_bits = 32 - (total_bytes // _TEXT_BYTES_PER_BUCKET).bit_length()

    def count_batch_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = np.sort(build_shingle_sets(batch["text"], width)[0] >> unused_bits)
        token_bounds = run_bounds(tokens)
        tokens = tokens[token_bounds[:-1]]
        bucket_bounds = run_bounds(tokens >> 32)
        return pa.record_batch(
            {
                "bucket": (tokens[bucket_bounds[:-1]] >> 32).view(np.int64),
                "lot": np.full(len(bucket_bounds) - 1, batch["lot"][0].as_py()),
                "tokens": pack_segments(tokens.astype(np.uint32), bucket_bounds),
                "counts": pack_segments(
                    _clip_counts(np.diff(token_bounds)), bucket_bounds
                ),
            }
        )

    def count_chunk_tokens(chunk: pa.RecordBatch) -> dict:
        batch_ranges = pairwise(run_bounds(chunk["lot"].to_numpy()))
        chunk_counts = pa.concat_batches(
            [
                count_batch_tokens(chunk.slice(start, end - start))
                for start, end in batch_ranges
            ]
        )
        return dict(zip(chunk_counts.column_names, chunk_counts.columns))

    def compute_prefixes(batch: pa.Table, token_counts: pa.Table) -> pa.Table:
        shared_tokens, bounds = unpack_segments(token_counts["tokens"], np.uint32)
        shared_tokens = (
            token_counts["bucket"].to_numpy()[segment_ids(bounds)].astype(np.uint64)
            << 32
            | shared_tokens
        )
        shingles, bounds = build_shingle_sets(batch["text"], width)
        doc_freqs = look_up(
            shingles >> unused_bits,
            shared_tokens,
            unpack_segments(token_counts["counts"], _COUNT_TYPE)[0],
            1,
        )
        sizes = np.diff(bounds)
        n_shared = np.diff(offsets(doc_freqs > 1)[bounds])
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.clip(n_shared - min_overlap + 1, 0, n_shared)
        text_indices = segment_ids(bounds)
        keep_mask = (doc_freqs > 1) & (prefix_lengths > 0)[text_indices]
        shingles = shingles[keep_mask]
        bounds = offsets(np.where(prefix_lengths > 0, n_shared, 0))
        frequency_order = np.lexsort((doc_freqs[keep_mask], text_indices[keep_mask]))
        prefix_tokens = (
            shingles[frequency_order[concat_ranges(bounds[:-1], prefix_lengths)]]
            >> unused_bits
        ).view(np.int64)
        return pa.table(
            {
                "node": batch["node"],
                "size": sizes,
                "shared": n_shared,
                "rarity": np.bincount(text_indices, 1 / doc_freqs, len(batch))
                / np.maximum(sizes, 1),
                "prefix": pa.ListArray.from_arrays(
                    offsets(prefix_lengths).astype(np.int32), prefix_tokens
                ),
                "shingles": pack_segments(shingles, bounds),
            }
        )

    partial_counts = map_chunks(
        texts.select("lot", "text"),
        count_chunk_tokens,
        _TOKEN_COUNTS_SCHEMA,
        1 << _LOT_BITS,
    )
    corpus_counts = stored(
        partial_counts.groupBy("bucket").applyInArrow(
            _merge_token_counts, _TOKEN_COUNTS_SCHEMA
        )
    )
    cogrouped_batches = (
        texts.select("lot", "node", "text")
        .groupBy("lot")
        .cogroup(corpus_counts.groupBy("lot"))
    )
    schema = "node bigint, size bigint, shared bigint, rarity double, prefix array<bigint>, shingles binary"
    return stored(cogrouped_batches.applyInArrow(compute_prefixes, schema))
