"""Vectorized NumPy helpers for processing batches of text within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` bytes of ``text`` to limit intermediate array sizes."""
    for batch in filter(len, batches):
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for start, end in pairwise(run_bounds(ends // chunk_bytes)):
            yield batch.slice(start, end - start)


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in first-seen order. Return each element's code and one element index per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    example_indices = np.empty(len(encoded.dictionary), np.int64)
    example_indices[codes] = np.arange(len(codes))
    return codes, example_indices


def look_up(
    keys: np.ndarray, table_keys: np.ndarray, table_values: np.ndarray, default: float
) -> np.ndarray:
    """Return the lookup table value for each key, or ``default`` if it is not in ``table_keys``."""
    indices = pc.index_in(pa.array(keys), value_set=pa.array(table_keys)).fill_null(
        len(table_keys)
    )
    return np.append(table_values, default)[indices.to_numpy()]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by a line feed. Return the bytes and the text boundary offsets."""
    parts = to_utf8_bytes(texts)
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), offsets(
        [len(part) + 1 for part in parts]
    )


def concat_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts like ``concat_bytes``, but as code points. Invalid UTF-8 is decoded as U+FFFD."""
    parts = [part.decode(errors="replace") for part in to_utf8_bytes(texts)]
    code_points = np.frombuffer("\n".join([*parts, ""]).encode("utf-32-le"), "<u4")
    return code_points, offsets([len(part) + 1 for part in parts])


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply a function to every character, calling it once per distinct character."""
    unique_codes = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(unique_codes.max(initial=0) + 1, dtype)
    lookup_table[unique_codes] = [func(chr(code)) for code in unique_codes]
    return lookup_table.take(code_points)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    return true_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    block_counts = (ends - starts + 7) >> 3
    block_offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
    blocks = sliding_uint64(data)[np.repeat(starts, block_counts) + block_offsets]
    bounds = offsets(block_counts)
    blocks[bounds[1:] - 1] &= _LOW_BYTE_MASKS[((ends - starts - 1) & 7) + 1]
    block_hashes = mix64(
        mix64(blocks) + block_offsets.view(np.uint64) * _GOLDEN_RATIO_64
    )
    return (
        np.add.reduceat(block_hashes, bounds[:-1])
        + (ends - starts).view(np.uint64) * _GOLDEN_RATIO_64
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    # Use a different multiplier at each step; otherwise windows with swapped parts could collide.
    combined = left * np.uint64(int(_MIX_MULTIPLIERS[0]) * (2 * covered + 1) % 2**64)
    combined ^= combined >> 29
    combined += right
    combined *= _MIX_MULTIPLIERS[1]
    return combined


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeatedly doubling the hashed span."""
    if values.dtype == np.uint8 and width > 8:
        return _sliding_reduce(
            sliding_uint64(values)[:-7].copy(), width, _combine_hashes, covered=8
        )
    return _sliding_reduce(values.astype(np.uint64, copy=False), width, _combine_hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _sliding_reduce(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def pack_segments(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each array segment into one binary value, which Spark transfers much faster than a row per element."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_segments(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Restore the values and segment bounds from the output of ``pack_segments``."""
    parts = column.to_pylist()
    values = np.frombuffer(b"".join(parts), dtype)
    return values, offsets([len(part) // values.itemsize for part in parts])
