"""Sequence packing for document pieces using best-fit decreasing followed by swap-based local search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hitmill.llm.arrays import offsets, segment_ids
from hitmill.llm.corpus import hint_shuffle_join, stored

_GROUPS_PER_BUCKET = 64


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of item indices, placing each item, longest first, in the bin where it leaves the least space."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        length = lengths[item]
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space = capacity
            bins.append(best_bin := [])
        best_bin.append(item)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << free_space - length
    return bins


class _SwapSearch:
    """Local search that swaps items between underfull bins while the sum of squared bin fills increases.

    Each step removes up to two items from a bin and adds one or two: a move, a one-for-one swap or a
    two-for-one swap. The objective shifts load towards fuller bins, which can leave other bins empty.
    """

    def __init__(self, bins: list[list[int]], lengths: Sequence[int], capacity: int):
        self.bins = bins
        self.lengths = lengths
        self.capacity = capacity
        self.fill = [sum(lengths[item] for item in items) for items in bins]
        self.bundles: list[dict[int, tuple[int, ...]]] = [{} for _ in bins]
        # Index of swap candidates in underfull bins: total length -> (bin fill, item count) -> bin -> items.
        # Candidates are grouped by fill and item count because those alone determine their eligibility.
        self.offers: list[dict[tuple[int, int], dict[int, tuple[int, ...]]]] = [
            {} for _ in range(capacity + 1)
        ]
        for bin_id in range(len(bins)):
            self._make_offers(bin_id)

    def _withdraw_offers(self, bin_id: int) -> None:
        for size, bundle in self.bundles[bin_id].items():
            candidates = self.offers[size]
            group_key = (self.fill[bin_id], len(bundle))
            del candidates[group_key][bin_id]
            if not candidates[group_key]:
                del candidates[group_key]

    def _make_offers(self, bin_id: int) -> None:
        items = self.bins[bin_id] if self.fill[bin_id] < self.capacity else []
        # Items of equal length are interchangeable, so the first and last of each length suffice.
        candidates = {
            item
            for order in (items, items[::-1])
            for item in {self.lengths[i]: i for i in order}.values()
        }
        self.bundles[bin_id] = {
            self.lengths[a] + self.lengths[b]: (a, b)
            for a, b in combinations(sorted(candidates), 2)
        }
        self.bundles[bin_id] |= {self.lengths[item]: (item,) for item in items}
        for size, bundle in self.bundles[bin_id].items():
            self.offers[size].setdefault((self.fill[bin_id], len(bundle)), {})[
                bin_id
            ] = bundle

    def _exchanges(
        self, target: int
    ) -> Iterator[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
        """Yield swaps that improve the packing by increasing the target bin's fill, largest gain first."""
        fill = self.fill[target]
        target_bundles = [(0, ()), *self.bundles[target].items()]
        for gain in range(self.capacity - fill, 0, -1):
            for size, outgoing in target_bundles:
                for (source_fill, n_incoming), sources in self.offers[
                    size + gain
                ].items():
                    if source_fill < fill + gain and len(outgoing) + n_incoming <= 3:
                        for source, incoming in sources.items():
                            if source != target:
                                yield gain, source, outgoing, incoming

    def _improve(self, target: int) -> bool:
        swap = next(self._exchanges(target), None) if self.fill[target] else None
        if swap:
            gain, source, outgoing, incoming = swap
            for bin_id, delta, removed, added in (
                (target, gain, outgoing, incoming),
                (source, -gain, incoming, outgoing),
            ):
                self._withdraw_offers(bin_id)
                self.bins[bin_id] = [
                    item for item in self.bins[bin_id] if item not in removed
                ] + list(added)
                self.fill[bin_id] += delta
                self._make_offers(bin_id)
        return bool(swap)

    def run(self) -> list[list[int]]:
        while True:
            fullest_first = sorted(
                range(len(self.bins)), key=lambda bin_id: -self.fill[bin_id]
            )
            if not sum(
                self._improve(bin_id)
                for bin_id in fullest_first
                if self.fill[bin_id] < self.capacity
            ):
                return [items for items in self.bins if items]


def improve_by_swaps(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Repack items to a local maximum of the sum of squared bin fills, without increasing the number of bins."""
    return _SwapSearch(list(bins), lengths, capacity).run()


def _pack_in_groups(items: DataFrame, capacity: int, group_size: int) -> DataFrame:
    """Partition (``item``, ``length``) rows into groups of about ``group_size`` and pack each independently."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        lengths = group["length"].to_pylist()
        bins = improve_by_swaps(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        order = np.concatenate(bins)
        bounds = offsets([len(members) for members in bins])
        item_ids = group["item"].to_numpy()[order]
        item_lengths = np.array(lengths)[order]
        bin_ids = segment_ids(bounds)
        item_offsets = offsets(item_lengths)
        return pa.table(
            {
                "item": item_ids,
                "length": item_lengths,
                "sequence_id": item_ids[bounds[bin_ids]],
                "offset": item_offsets[:-1] - item_offsets[bounds[bin_ids]],
                "fill": np.diff(item_offsets[bounds])[bin_ids],
            }
        )

    n_groups = max(1, -(-items.count() // group_size))
    n_buckets = -(-n_groups // _GROUPS_PER_BUCKET)
    groups_per_bucket = -(-n_groups // n_buckets)
    bucket = pmod(xxhash64("item"), lit(n_buckets))
    # Sort each hash bucket by length and assign items round-robin, so its groups get the same length distribution.
    rank = row_number().over(Window.partitionBy("deck").orderBy("length", "item"))
    assigned = items.select("item", "length", bucket.alias("deck")).withColumn(
        "group", col("deck") * groups_per_bucket + rank % groups_per_bucket
    )
    schema = (
        "item bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"
    )
    return stored(
        assigned.repartition(n_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_size: int = 8192
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, failing unless ``length`` is between 1 and ``capacity``.

    Every row is assigned exactly once, including duplicates and ties, and pieces are contiguous from
    offset 0. Existing ``sequence_id`` and ``offset`` columns are replaced; all others pass through.
    Rows are packed in groups of bounded size that follow the length distribution of the corpus.
    Sequences that are less than 98% full after the first pass are pooled and repacked once.
    The search only processes lengths, not full rows.
    """
    length = col("length").cast("bigint")
    valid_length = when(length.between(1, capacity), length).otherwise(
        raise_error(f"a length must be 1 to {capacity}")
    )
    row = struct("*").alias("row")
    pieces = pieces.drop("sequence_id", "offset")
    items = stored(
        pieces.select(
            monotonically_increasing_id().alias("item"),
            valid_length.alias("length"),
            row,
        )
    )

    first_pass = _pack_in_groups(
        items.filter(col("length") < capacity), capacity, group_size
    )
    is_underfull = 100 * col("fill") < 98 * capacity
    assignments = first_pass.filter(~is_underfull).unionByName(
        _pack_in_groups(first_pass.filter(is_underfull), capacity, group_size)
    )
    return items.join(
        hint_shuffle_join(assignments.drop("length")), "item", "left"
    ).select(
        "row.*",
        coalesce("sequence_id", "item").alias("sequence_id"),
        zeroifnull("offset").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training sequence per ``sequence_id``, with concatenated ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
