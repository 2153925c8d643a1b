"""Per-document word, line, character and repetition counts, and the ratios derived from them."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p

from hitmill.llm.arrays import (
    hash_spans,
    concat_bytes,
    mix64,
    factorize,
    run_bounds,
    true_spans,
    window_hashes,
    word_spans,
)
from hitmill.llm.corpus import map_chunks

REPEAT_WINDOW = 5

# Characters are counted by their leading byte. All non-ASCII characters are treated as letters.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_COUNTS = {
    "word_chars": bytes(set(range(0x80)) - set(string.whitespace.encode()))
    + _UTF8_LEAD_BYTES,
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".?",
    "n_commas": b",;:",
    "n_exclamations": b"!",
}
_WORD_COUNTS = (
    "n_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
    "n_short_words",
    "n_letter_starts",
    "n_letter_ends",
)
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


def _count_hashes_per_text(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize hashes per text, returning each element's code and each code's text index and count."""
    codes, unique_idx = factorize(hashes ^ mix64(text_idx.astype(np.uint64)))
    return codes, text_idx[unique_idx], np.bincount(codes)


def _in_repeated_window(word_hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    windows = window_hashes(word_hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(text_idx[: len(windows)] == text_idx[REPEAT_WINDOW - 1 :])
    codes, _, counts = _count_hashes_per_text(windows[starts], text_idx[starts])
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[starts[counts[codes] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = concat_bytes(texts)
    starts, ends = word_spans(data)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds))
    )
    word_hashes = hash_spans(data, starts, ends)
    starts_with_letter = _IS_LETTER[data[starts]]
    ends_with_letter = _IS_LETTER[data[ends - 1]]

    line_starts, line_ends = true_spans(data != 0x0A)
    first_word = np.searchsorted(starts, line_starts)
    has_words = first_word < np.searchsorted(starts, line_ends)
    line_text_idx = text_idx[first_word[has_words]]
    _, distinct_line_text_idx, _ = _count_hashes_per_text(
        hash_spans(data, line_starts[has_words], line_ends[has_words]), line_text_idx
    )

    _, distinct_word_text_idx, word_counts = _count_hashes_per_text(
        word_hashes, text_idx
    )
    vocab_starts = run_bounds(distinct_word_text_idx)[:-1]
    top_word_counts = np.zeros(len(texts), np.int64)
    top_word_counts[distinct_word_text_idx[vocab_starts]] = np.maximum.reduceat(
        word_counts, vocab_starts
    )

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    histograms = np.array(
        [np.bincount(data[start:end], minlength=256) for start, end in pairwise(bounds)]
    )
    return {
        **{
            name: histograms[:, list(lead_bytes)].sum(axis=1)
            for name, lead_bytes in _CHARACTER_COUNTS.items()
        },
        "n_words": count_per_text(text_idx),
        "n_lines": count_per_text(line_text_idx),
        "n_dup_lines": count_per_text(line_text_idx)
        - count_per_text(distinct_line_text_idx),
        "n_repeat_words": count_per_text(
            text_idx[_in_repeated_window(word_hashes, text_idx)]
        ),
        "n_distinct_words": count_per_text(distinct_word_text_idx),
        "n_top_word": top_word_counts,
        "n_stutters": count_per_text(
            text_idx[1:][
                (word_hashes[1:] == word_hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
            ]
        ),
        "n_short_words": count_per_text(
            text_idx[starts_with_letter & ends_with_letter & (ends - starts <= 3)]
        ),
        "n_letter_starts": count_per_text(text_idx[starts_with_letter]),
        "n_letter_ends": count_per_text(text_idx[ends_with_letter]),
    }


def compute_text_statistics(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` and the counts for each ``text``. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and lines without words are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line, ``n_repeat_words`` counts words in a 5-gram that repeats within the text, and
    ``n_stutters`` counts words equal to the previous word. Words and lines are compared by 64-bit hash.
    """
    df = df.select(*passthrough_columns, "text")
    columns = [
        *df.dtypes[:-1],
        *((name, "bigint") for name in (*_WORD_COUNTS, *_CHARACTER_COUNTS)),
    ]
    return map_chunks(
        df,
        lambda chunk: {name: chunk[name] for name in passthrough_columns}
        | _count(chunk["text"]),
        ", ".join(f"{name} {dtype}" for name, dtype in columns),
    )


def text_ratios() -> dict[str, Column]:
    """Return length-independent ratios of the text statistics. A ratio is 0 when its denominator is 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "word_length": ratio("word_chars", "n_words"),
        "line_length": ratio("n_words", "n_lines"),
        "letters": ratio("n_letters", "word_chars"),
        "digits": ratio("n_digits", "word_chars"),
        "capitals": ratio("n_capitals", "n_letters"),
        "symbols": ratio("n_symbols", "n_words"),
        "stops": ratio("n_stops", "n_words"),
        "commas": ratio("n_commas", "n_words"),
        "exclamations": ratio("n_exclamations", "n_words"),
        "repeated_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "top_word": ratio("n_top_word", "n_words"),
        "stutters": ratio("n_stutters", "n_words"),
        "short_words": ratio("n_short_words", "n_words"),
        "letter_starts": ratio("n_letter_starts", "n_words"),
        "letter_ends": ratio("n_letter_ends", "n_words"),
        # Vocabulary size grows as a power of text length (Heaps' law); this estimates the exponent.
        "vocabulary": log1p("n_distinct_words") / log1p(greatest("n_words", lit(1))),
    }
