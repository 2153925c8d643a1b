from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from hitmill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)
from hitmill.llm.queries import TOKENIZER_FILE, packed_sequences
from hitmill.llm.tokens import TextEncoder, tokenize_and_split
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    with_doc_ids,
    generate_text,
    query_corpus,
)
from tests.support import make_dataframe, sort_rows, rows


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(documents: list[tuple], tokenizer_file: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece := token_ids[start : start + 2048]),
                    piece.tobytes(),
                )
            )
    return sort_rows(pieces)


def sequence_fills(placements: list[tuple], capacity: int) -> list[int]:
    """Return each sequence's token count from ``(length, sequence_id, offset)`` rows, asserting no gaps or overflow."""
    token_counts = defaultdict(int)
    for length, sequence_id, offset in sorted(
        placements, key=lambda placement: placement[2]
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


def test_swaps_use_fewer_bins_than_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert len(initial_bins) == 3
    assert [
        sum(lengths[item] for item in items)
        for items in improve_by_swaps(initial_bins, lengths, 10)
    ] == [10, 10]


def test_swaps_find_eligible_bin_after_many_ineligible_bins():
    lengths = [6, 12] * 8 + [6] * 10
    initial_bins = [[i, i + 1] for i in range(0, 16, 2)] + [[i] for i in range(16, 26)]
    improved_bins = improve_by_swaps(initial_bins, lengths, 20)
    assert (
        sorted(sum(lengths[item] for item in items) for items in improved_bins)
        == [6] + [18] * 11
    )


@pytest.mark.parametrize("seed", range(10))
def test_swaps_preserve_items_and_never_decrease_sum_of_squared_loads(seed):
    lengths = random.Random(seed).choices(range(1 + 2 * seed, 60), k=300)
    initial_bins = best_fit_decreasing(lengths, 100)
    improved_bins = improve_by_swaps(initial_bins, lengths, 100)
    loads_before, loads_after = (
        np.array([sum(lengths[item] for item in items) for items in bins])
        for bins in (initial_bins, improved_bins)
    )
    assert sorted(item for items in improved_bins for item in items) == list(range(300))
    assert (
        loads_after.max() <= 100
        and len(loads_after) <= len(loads_before)
        and loads_after @ loads_after >= loads_before @ loads_before
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer_on_edge_case_rows(spark, name):
    tokenizer_file = tokenizer_path(name)
    assert rows(
        tokenize_and_split(corpus(spark, EDGE_CASE_ROWS), tokenizer_file)
    ) == reference_pieces(EDGE_CASE_ROWS, tokenizer_file)


def test_word_cache_eviction_does_not_change_token_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = TextEncoder(tokenizer.to_str(), memory=100)
    for text in (generate_text(70, i) for i in range(8)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packs_many_groups_with_ties_and_duplicate_rows(spark):
    lengths = [*random.Random(1).choices(range(1, 101), k=2000), *[25] * 1000]
    schema = "id int, length int, item string, row string"
    pieces_df = make_dataframe(
        spark, [(None, length, "a", "b") for length in lengths], schema
    )
    packed_df = pack_pieces(pieces_df, capacity=100, group_size=400)
    assert rows(packed_df, *pieces_df.columns) == rows(pieces_df)
    assert (
        len(sequence_fills(rows(packed_df, "length", "sequence_id", "offset"), 100))
        <= 1.01 * sum(lengths) / 100
    )


def test_assembled_sequences_preserve_document_token_ids(spark):
    pieces_df = tokenize_and_split(
        corpus(spark, with_doc_ids(generate_text(i, i) for i in range(30))),
        tokenizer_path(),
        64,
    )
    actual = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, starts in rows(
            assemble_sequences(pack_pieces(pieces_df, 64))
        )
        for doc_id, start, end in zip(doc_ids, starts, [*starts[1:], 64])
    ]
    assert sort_rows(actual) == rows(pieces_df, "doc_id", "ids")


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(PySparkException, match="a length must be 1 to 10"):
        pack_pieces(make_dataframe(spark, [(11,)], "length int"), capacity=10)


def test_empty_corpus(spark):
    assert (
        rows(pack_pieces(tokenize_and_split(corpus(spark, []), tokenizer_path()))) == []
    )


def test_query_packs_all_pieces_with_near_optimal_sequence_count(spark, sample_dir):
    pieces = reference_pieces(
        query_corpus("SELECT doc_id, text FROM documents", sample_dir), tokenizer_path()
    )
    packed = rows(packed_sequences(spark, sample_dir))
    assert sort_rows(row[:5] for row in packed) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    token_counts = sequence_fills([(row[3], *row[5:]) for row in packed], 2048)
    assert len(token_counts) <= -(-sum(token_counts) // 2048) + 1
