"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A mask selects a subset of consecutive words. The selected words are hashed at every position in both
datasets, the datasets are joined on that hash, and each candidate match is verified by comparing the
surrounding words. Implemented entirely with native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from hitmill.llm.corpus import (
    to_keyed_rows,
    broadcast_if_small,
    keyed,
    hint_shuffle_join,
    text_or_empty,
    stored,
)

SIEVE_WORDS = 1 << 20


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration. Texts overlap where ``window`` aligned words have at most ``substitutions`` mismatches.

    Positions beyond the end of either text count as substitutions. To rule out false negatives, validation
    requires that every possible set of substitution positions is avoided by at least one mask placement.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "the window must have at most 32 words, and more than the substitutions"
            )
        if any(
            mask.strip("0") != mask or set(mask) - {"0"} != {"1"} for mask in self.masks
        ):
            raise ValueError("a mask is made of 1 and 0, and begins and ends with 1")
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask finds an overlap with substitutions at {mismatches}"
                )

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed hit from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_seeds(
    texts: DataFrame,
    id_col: str,
    seeds: SpacedSeeds,
    masks: Sequence[str],
    padding: int,
) -> DataFrame:
    """Emit one row per word position and mask, with the ``seed`` hash and surrounding word hashes as ``context``."""
    left_pad, right_pad = (
        array_repeat(lit(padding).cast("bigint"), n)
        for n in (seeds.reach, seeds.window)
    )
    padded = concat(
        left_pad, transform(_tokenize(), lambda word: xxhash64(word)), right_pad
    )
    hashes = col("hashes")
    position = col("position")
    seed_hashes = [
        xxhash64(
            lit(int(mask, 2)),
            *(
                hashes[position + seeds.reach + i]
                for i, bit in enumerate(mask)
                if bit == "1"
            ),
        )
        for mask in masks
    ]
    return (
        texts.select(id_col, padded.alias("hashes"))
        .withColumn("words", size(hashes) - seeds.reach - seeds.window)
        .withColumn(
            "position", explode(sequence(lit(0), greatest(col("words") - 1, lit(0))))
        )
        .withColumn("seed", explode(array(*seed_hashes)))
        .withColumn(
            "context", F.slice(hashes, position + 1, seeds.reach + seeds.window)
        )
        .drop("hashes")
    )


def _verified_match_mask(
    match_mask: Column, needed: Column, seeds: SpacedSeeds
) -> Column:
    """Keep the bits of ``match_mask`` that fall in a window with at least ``needed`` matching words."""
    verified = lit(0).cast("bigint")
    for shift in range(seeds.reach + 1):
        window_matches = match_mask.bitwiseAND(
            lit((1 << seeds.window) - 1 << shift).cast("bigint")
        )
        verified = verified.bitwiseOR(
            when(bit_count(window_matches) >= needed, window_matches).otherwise(0)
        )
    return verified


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Keep the rows of ``probe_df`` whose ``seed`` may be in ``build_df``, using a blocked Bloom filter.

    Each seed sets three bits in one 64-bit word. The filter has a fixed size, so it can always be
    broadcast; a very large benchmark only raises the false positive rate.
    """
    word_idx = pmod(shiftright("seed", 18), lit(SIEVE_WORDS)).alias("word")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = build_df.groupBy(word_idx).agg(bit_or(bits).alias("set_bits"))
    joined = probe_df.withColumn("word", word_idx).join(broadcast(bloom_filter), "word")
    return joined.filter(bits.bitwiseAND(col("set_bits")) == bits).select(
        *probe_df.columns
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    width = seeds.reach + seeds.window
    # Items shorter than the minimum overlap must match in full.
    needed = least("words", lit(seeds.window - seeds.substitutions))
    # Items that are also shorter than every mask use the hash of all their words as the seed.
    is_short = col("words") < seeds.window - seeds.reach
    short_lengths = (
        benchmark.select(size(_tokenize()).alias("words"))
        .distinct()
        .filter(is_short)
        .collect()
    )
    contiguous_masks = sorted("1" * length for (length,) in short_lengths if length)
    # Use a different padding value on each side so that padding never counts as a match.
    items = _explode_seeds(benchmark, "item_id", seeds, seeds.masks, padding=0).filter(
        ~is_short
    )
    for mask in contiguous_masks:
        covers_item = (col("words") == len(mask)) & (col("position") == 0)
        items = items.union(
            _explode_seeds(benchmark, "item_id", seeds, [mask], padding=0).filter(
                covers_item
            )
        )
    items = stored(
        items.select(
            "item_id", "seed", col("context").alias("wanted"), needed.alias("needed")
        )
    )
    # Deduplicate passages shared by many items, such as prompts, so that each is compared only once.
    passage_key = xxhash64("wanted", "needed").alias("passage")
    passages = stored(items.drop("item_id").distinct())

    doc_seeds = _explode_seeds(
        keyed(docs), "key", seeds, [*seeds.masks, *contiguous_masks], padding=1
    )
    candidates = _apply_bloom_filter(doc_seeds, passages).join(passages, "seed")
    match_mask = sum(
        (col("context")[i] == col("wanted")[i]).cast("bigint") * (1 << i)
        for i in range(width)
    )
    compared = stored(
        candidates.select(
            "key", "position", "needed", passage_key, match_mask.alias("agreement")
        )
    )
    match_offsets = F.filter(
        sequence(lit(0), lit(width - 1)), lambda i: bit_get("verified", i) == 1
    )
    return (
        compared.withColumn(
            "verified", _verified_match_mask(col("agreement"), col("needed"), seeds)
        )
        .filter(col("verified") != 0)
        .join(items.select(passage_key, "item_id").distinct(), "passage")
        .withColumn("at", explode(match_offsets))
        .select(
            "key",
            "item_id",
            (col("position") + col("at") - seeds.reach).cast("bigint").alias("word"),
        )
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per document and overlapping benchmark item.

    The output columns are ``doc_id``, ``item_id``, ``first_word``, ``last_word`` and ``n_equal_words``.
    ``benchmark`` must have ``item_id`` and ``text``. Words are case-insensitive runs of letters and digits,
    indexed from 0. Items shorter than the minimum overlap, however short, must match in full, and items
    with no words never match. Duplicate rows on either side count once.
    Only document seeds that pass a Bloom filter of the benchmark seeds are shuffled.
    """
    return (
        _compute_overlaps(docs, benchmark, seeds)
        .groupBy("key", "item_id")
        .agg(
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
            count_distinct("word").alias("n_equal_words"),
        )
        .select("key.doc_id", "item_id", "first_word", "last_word", "n_equal_words")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the matched ``item_ids``, ``first_word`` and ``last_word`` per row.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Ids may be null or
    duplicated, and other columns are ignored. An item with a null id still flags a document but is
    omitted from ``item_ids``.
    """
    overlaps = (
        _compute_overlaps(docs, benchmark, seeds)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
        )
    )
    flagged = keyed(docs).join(hint_shuffle_join(stored(overlaps)), "key", "left")
    return flagged.select(
        "key.doc_id",
        col("first_word").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "first_word",
        "last_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all input columns."""
    contaminated_keys = stored(
        _compute_overlaps(docs, benchmark, seeds).select("key").distinct()
    )
    return (
        to_keyed_rows(docs)
        .join(broadcast_if_small(contaminated_keys, 64), "key", "left_anti")
        .select("row.*")
    )
