"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from hitmill.llm.arrays import (
    hash_spans,
    concat_bytes,
    factorize,
    offsets,
    segment_ids,
    pack_segments,
    concat_ranges,
    to_utf8_bytes,
    word_spans,
)
from hitmill.llm.corpus import documents, map_chunks

TOKEN_TYPE = np.dtype("<u4")
_CHUNK_BYTES = 1 << 21
_WORDS_PER_CALL = 500
_PROBE_TEXT = b" One  two,\tit's\n\n3 four. "


class TextEncoder:
    """A caching tokenizer wrapper that produces the same token IDs as the underlying tokenizer.

    If the tokenizer discards whitespace, text can be encoded word by word. Each distinct word is then encoded
    once and cached by its 64-bit hash, which is several times faster. The whole cache is cleared once it
    holds more than ``memory`` words.
    """

    def __init__(self, definition: str, memory: int = 2_000_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._memory = memory
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        encoded_text, *encoded_words = self._ids([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self._by_word = np.array_equal(encoded_text, np.concatenate(encoded_words))
        if self._by_word:
            # Words never contain a newline, so a newline token can delimit each word's token IDs.
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array with per-text bounds."""
        if not self._by_word:
            encoded_texts = self._ids(to_utf8_bytes(texts))
            return np.concatenate(encoded_texts), offsets(
                [len(ids) for ids in encoded_texts]
            )
        if len(self._hashes) > self._memory:
            self._forget()
        data, bounds = concat_bytes(texts)
        starts, ends = word_spans(data)
        hashes = hash_spans(data, starts, ends)
        codes, unique_idx = factorize(hashes)
        # Sort words by hash so that lookups make a single sequential pass over the cache.
        order = np.argsort(hashes[unique_idx])
        unique_idx = unique_idx[order]
        self._learn(
            hashes[unique_idx], data.tobytes(), starts[unique_idx], ends[unique_idx]
        )
        cache_idx = np.empty_like(order)
        cache_idx[order] = np.searchsorted(self._hashes, hashes[unique_idx])
        pool_starts = self._first[cache_idx][codes]
        token_counts = self._count[cache_idx][codes]
        return (
            self._pool[concat_ranges(pool_starts, token_counts)],
            offsets(token_counts)[np.searchsorted(starts, bounds)],
        )

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_TYPE) for encoding in encodings]

    def _forget(self) -> None:
        """Reset the cache, which maps sorted word hashes to slices of a token ID pool."""
        self._hashes, self._pool = np.empty(0, np.uint64), np.empty(0, TOKEN_TYPE)
        self._first = self._count = np.empty(0, np.int32)

    def _learn(
        self, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        insert_idx = np.searchsorted(self._hashes, hashes)
        is_new = insert_idx == np.searchsorted(self._hashes, hashes, side="right")
        words = (
            data[start:end]
            for start, end in zip(starts[is_new].tolist(), ends[is_new].tolist())
        )
        encoded = [
            self._ids([b"\n".join([*batch, b""])])[0]
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        pool_offset, self._pool = len(self._pool), np.concatenate(
            [self._pool, *encoded]
        )
        delimiter_idx = np.flatnonzero(
            self._pool[pool_offset:] == self._tokenizer.token_to_id("\n")
        )
        token_counts = np.diff(delimiter_idx, prepend=-1) - 1
        self._hashes = np.insert(self._hashes, insert_idx[is_new], hashes[is_new])
        self._first = np.insert(
            self._first, insert_idx[is_new], pool_offset + delimiter_idx - token_counts
        )
        self._count = np.insert(self._count, insert_idx[is_new], token_counts)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``max_length``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32).
    Null or empty text produces one piece containing only ``eos_id``. Duplicate rows are processed separately,
    document IDs may be null, and other columns are ignored. The tokenizer file is read only on the driver.
    """
    # Each worker caches the broadcast value, so an encoder stored in it is reused across that worker's tasks.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = TextEncoder(
                worker_state.value["definition"]
            )
        ids, bounds = worker_state.value["encoder"].encode(chunk["text"])
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // max_length)
        doc_idx = segment_ids(offsets(piece_counts))
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(max_length, token_counts[doc_idx] - piece_idx * max_length)
        return {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": lengths,
            "ids": pack_segments(np.insert(ids, bounds[1:], eos_id), offsets(lengths)),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_chunks(documents(docs), tokenize_chunk, schema, _CHUNK_BYTES)
