"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. Texts that share a prefix token are assigned to a *block*, keyed
by the most representative text with that token, so near duplicates are compared in a few blocks rather
than once per token. Blocks are partitioned into *tiles* of bounded size, and each tile, or pair of tiles,
is joined using a signature tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hitmill.llm.arrays import unpack_segments
from hitmill.llm.corpus import (
    digest,
    documents,
    keeping_last_step,
    hint_shuffle_join,
    text_or_empty,
    stored,
)
from hitmill.llm.shingles import deduplicate_texts, build_prefix_sets
from hitmill.llm.signature_tree import SignatureTree
from hitmill.operators.graph import connected_components

# Fixed per-set overhead added to its shingle count; this bounds the number of sets per tile.
_SET_WEIGHT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``words`` is a single shingle,
    and one with no words matches nothing. ``tile_shingles`` bounds task memory and does not affect results.
    """

    words: int = 5
    threshold: float = 0.8
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _assign_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` to its candidate ``block``s.

    A set is ``tight`` if it has enough shared shingles to match a set of its own size, which always
    holds for the smaller set of a matching pair.
    """
    ratio = similarity.ratio

    def meets_min_overlap(min_size: Column) -> Column:
        return (
            col("shared") * (ratio.denominator + ratio.numerator)
            >= (col("size") + min_size) * ratio.numerator
        )

    is_tight = meets_min_overlap(col("size")).alias("tight")
    tokens = sets.select(
        "node", "size", "shared", "rarity", is_tight, explode("prefix").alias("token")
    )
    blocks = tokens.groupBy("token").agg(
        F.min(struct("rarity", "node"))["node"].alias("block"),
        F.min(when(col("tight"), col("size"))).alias("smallest"),
        count("*").alias("texts"),
    )
    members = tokens.join(stored(blocks.filter(col("texts") > 1)), "token").filter(
        meets_min_overlap(col("smallest"))
    )
    return stored(
        members.select(
            "block", "node", (col("shared") + _SET_WEIGHT).alias("weight"), "tight"
        ).distinct()
    )


def _count_tiles(
    members: DataFrame, similarity: SimilarityConfig, *by: str
) -> DataFrame:
    n_tiles = least(ceil(F.sum("weight") / similarity.tile_shingles), count("*"))
    return stored(members.groupBy(*by).agg(n_tiles.alias("tiles")))


def _generate_tile_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Generate a ``cell`` for each pair of tiles in a block that could contain a new match.

    At least one tile must be ``tight``, and they must not both be ``united`` (in the block's largest component).
    """
    members = members.withColumn("kind", struct("united", "tight"))
    tile_counts = _count_tiles(members, similarity, "block", "kind")
    # The collected list is bounded: a block has at most four (united, tight) combinations.
    kinds = stored(
        tile_counts.groupBy("block").agg(
            collect_list(struct("kind", "tiles")).alias("kinds")
        )
    )
    n_tiles = F.filter("kinds", lambda kind: kind["kind"] == col("kind"))[0]["tiles"]
    tile_id = xxhash64("kind", pmod(xxhash64("node"), n_tiles))
    tile_pair = sort_array(array(tile_id, xxhash64("other.kind", "other_tile")))
    return (
        members.join(kinds, "block")
        .withColumn("other", explode("kinds"))
        .filter(
            ~(col("united") & col("other.kind.united"))
            & (col("tight") | col("other.kind.tight"))
        )
        .withColumn("other_tile", explode(sequence(lit(0), col("other.tiles") - 1)))
        .select(xxhash64("block", tile_pair).alias("cell"), "node", "root")
    )


def _join_cells(
    cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Run the similarity join within each cell and return edges ``a``, ``b`` between ``root``s.

    Return all matching pairs if ``every_link`` is set, otherwise only enough edges to preserve connectivity.
    """
    ratio = similarity.ratio

    def join_cell(cell: pa.Table) -> pa.Table:
        shingles, bounds = unpack_segments(cell["shingles"], np.uint64)
        _, group_idx, group_sizes = np.unique(
            cell["root"].to_numpy(), return_inverse=True, return_counts=True
        )
        # Include the minimum shingle in the sort key, since similar sets tend to share it.
        cell = cell.take(
            np.lexsort(
                (cell["size"].to_numpy(), shingles[bounds[:-1]], group_sizes[group_idx])
            )
        )
        tree = SignatureTree(
            *unpack_segments(cell["shingles"], np.uint64),
            cell["size"].to_numpy(),
            ratio,
        )
        roots = cell["root"].to_numpy()
        if every_link:
            edges = np.sort(roots[np.array(tree.pairs(), np.int64).reshape(-1, 2)])
        else:
            edges = np.unique(np.column_stack((tree.merge(roots), roots)), axis=0)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]}).filter(
            edges[:, 0] != edges[:, 1]
        )

    cell_sets = stored(cells).join(
        sets.filter(size("prefix") > 0).select("node", "size", "shingles"), "node"
    )
    return stored(
        cell_sets.groupBy("cell")
        .applyInArrow(join_cell, "a bigint, b bigint")
        .distinct()
    )


def _merge_roots(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Update ``root`` so that all roots connected by ``edges`` share one value."""
    if edges.isEmpty():
        return rows
    roots = stored(connected_components(edges)).toDF("root", "new_root")
    return stored(
        rows.join(roots, "root", "left")
        .withColumn("root", coalesce("new_root", "root"))
        .drop("new_root")
    )


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the connected component ``root`` of each ``node`` that could have a match.

    The first pass self-joins each tile together with its block's representative text, which merges most
    of a large near-duplicate cluster at linear cost. The second pass compares only texts outside a block's
    largest component with its other tiles; only this pass can be quadratic in the number of those texts.
    """
    members = _assign_blocks(sets, similarity)
    tile_counts = _count_tiles(members, similarity, "block")
    own_tile = array(pmod(xxhash64("block", "node"), col("tiles")))
    tile_ids = when(
        col("node") == col("block"), sequence(lit(0), col("tiles") - 1)
    ).otherwise(own_tile)
    cells = members.join(tile_counts, "block").withColumn("tile", explode(tile_ids))
    cells = cells.select(
        xxhash64("block", "tile").alias("cell"), "node", col("node").alias("root")
    )
    roots = sets.filter(size("prefix") > 0).select("node", col("node").alias("root"))
    roots = _merge_roots(roots, _join_cells(cells, sets, similarity, every_link=False))

    multi_tile_blocks = tile_counts.filter(col("tiles") > 1)
    if multi_tile_blocks.isEmpty():
        return roots
    members = stored(
        members.join(multi_tile_blocks, "block", "left_semi").join(roots, "node")
    )
    largest = (
        members.groupBy("block", "root")
        .count()
        .groupBy("block")
        .agg(max_by("root", "count").alias("largest"))
    )
    members = stored(
        members.join(stored(largest), "block").withColumn(
            "united", col("root") == col("largest")
        )
    )
    return _merge_roots(
        roots,
        _join_cells(
            _generate_tile_pairs(members, similarity),
            sets,
            similarity,
            every_link=False,
        ),
    )


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's ``digest``, shingle set ``size`` and its component's canonical document (``first``)."""
    with keeping_last_step(docs.sparkSession):
        texts = deduplicate_texts(docs)
        sets = build_prefix_sets(texts, similarity.words, similarity.ratio)
        sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "digest")
        nodes = stored(
            texts.select("node", "digest", sort_key.alias("itself"))
            .join(sets.select("node", "size"), "node")
            .join(_find_components(sets, similarity), "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
    canonical = nodes.groupBy("root").agg(
        F.min("itself").alias("first"), count("*").alias("texts")
    )
    clustered = nodes.join(
        hint_shuffle_join(stored(canonical.filter(col("texts") > 1))), "root", "left"
    )
    return clustered.select(
        "digest", "size", coalesce("first", "itself").alias("first")
    )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component) per row.

    Null texts and texts with no words are singletons. Duplicate rows get the same result. Null ids are
    skipped when choosing the component id, and other columns are ignored. Shingles are compared by 64-bit hash.
    """
    rows = documents(docs).select("doc_id", digest("text").alias("digest"))
    rows = rows.join(hint_shuffle_join(_cluster_texts(docs, similarity)), "digest")
    component_id = when(col("size") > 0, col("first.doc_id")).otherwise(col("doc_id"))
    return rows.select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving all columns. Rows with no words are all kept."""
    canonical = stored(
        _cluster_texts(docs, similarity).filter(
            (col("size") > 0) & (col("digest") == col("first.digest"))
        )
    )
    key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        digest(text_or_empty()).alias("digest"),
    )
    rows = docs.select(key.alias("key"), struct("*").alias("row"))
    canonical_keys = canonical.select(struct("first.doc_id", "digest").alias("key"))
    deduped = (
        rows.dropDuplicates(["key"])
        .join(hint_shuffle_join(canonical_keys), "key", "left_semi")
        .select("row.*")
    )
    return deduped.union(docs.filter(~text_or_empty().rlike(r"\S")))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every matching pair of distinct texts as ``doc_id`` and ``other_id``, lower id first.

    Each text is identified by its minimum document id. The number of pairs is quadratic in the size
    of a near-duplicate cluster, which ``cluster_near_duplicates`` avoids.
    """
    texts = deduplicate_texts(docs)
    sets = build_prefix_sets(texts, similarity.words, similarity.ratio)
    members = _assign_blocks(sets, similarity).withColumns(
        {"root": col("node"), "united": lit(False)}
    )
    edges = _join_cells(
        _generate_tile_pairs(members, similarity), sets, similarity, every_link=True
    )
    ids = texts.select("node", "doc_id")
    sorted_ids = sort_array(array("id_a", "id_b"))
    doc_pairs = edges.join(ids.toDF("a", "id_a"), "a").join(ids.toDF("b", "id_b"), "b")
    return doc_pairs.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")
    )
