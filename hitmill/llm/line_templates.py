"""Line deduplication with a fixed-depth template tree, as used in log parsing (He et al., 2017).

Each line is routed to a *leaf* by its token count and leading tokens. Two lines in a leaf are *similar*
if enough of their words match by position, and the positions that differ become the variable fields
(``<*>``) of the template. Lines whose template recurs in several documents are removed.

A log parser updates a leaf's templates one line at a time, so its result is order-dependent and each
leaf must fit in one process. Here each leaf is partitioned by document into *tiles*. A candidate line
that cannot be confirmed as boilerplate within its own tile is replicated to all tiles of the leaf, so
the same lines are removed as in an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from hitmill.llm.corpus import (
    KEY_TYPE,
    to_keyed_rows,
    keeping_last_step,
    keyed,
    hint_shuffle_join,
    stored,
)

WILDCARD = "<*>"
TILE_LINES = 256

_CELLS_AT_ONCE = 1 << 22
_TILE = ("leaf", "width", "tile")
_LINE = ("leaf", "width", "tiles", "key", "shape", "numbers")
_COMPARED = (
    f"leaf bigint, width int, tiles bigint, key {KEY_TYPE}, shape string, numbers array<int>, "
    "needed bigint, n_documents bigint, first bigint, variable array<bigint>"
)


@dataclass(frozen=True)
class TemplateTree:
    """Settings for line similarity and template recurrence.

    Tokens that contain a digit are always variable; all others are words. Two lines in a leaf are similar
    if, for each line, the words that match by position make up at least the fraction ``similarity`` of its
    words and number at least ``min_fixed`` (or all but one, if that is fewer). A line is recurring if at
    least ``min_documents`` documents contain a similar line. Lines of ``long_words`` or more words are
    unlikely to match by chance, so they only require two documents.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_fixed: int = 5
    min_documents: int = 5
    long_words: int = 10

    def __post_init__(self) -> None:
        if not (
            0 <= self.leading_tokens <= self.min_fixed
            and 0 < self.similarity <= 1
            and self.min_documents >= 2
        ):
            raise ValueError(
                "needs leading_tokens <= min_fixed, a similarity in (0, 1] and min_documents >= 2"
            )

    def equal_words_needed(self, words: np.ndarray) -> np.ndarray:
        ratio = Fraction(self.similarity).limit_denominator(10**9)
        return np.maximum(
            -(-words * ratio.numerator // ratio.denominator),
            np.minimum(words - 1, self.min_fixed),
        )

    def documents_needed(self, words: np.ndarray) -> np.ndarray:
        return np.where(words >= self.long_words, 2, self.min_documents)


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each non-blank line's ``shape`` (its tokens with numbers masked), ``width`` (token count) and ``leaf``."""
    line, shape = col("line"), col("shape")
    # Most lines are single-spaced and have no digits, so a cheap check lets them skip both regex replacements.
    normalized = regexp_replace(
        regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*+", WILDCARD), r"\s+", " "
    )
    is_normalized = ~line.rlike(r"[0-9\t-\r]") & ~line.contains("  ")
    leaf = xxhash64("width", substring_index(shape, " ", tree.leading_tokens))
    return (
        keyed(docs)
        .select("key", posexplode(split("text", "\n")).alias("number", "line"))
        .filter(line.rlike(r"\S"))
        .select(
            "key",
            "number",
            trim(when(is_normalized, line).otherwise(normalized)).alias("shape"),
        )
        .withColumn(
            "width", octet_length(shape) - octet_length(replace(shape, lit(" "))) + 1
        )
        .withColumn("leaf", leaf)
    )


def _group_start_mask(*columns: pa.Array) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    values = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
    return np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if last_tile_start := np.flatnonzero(
            _group_start_mask(*batch.select(_TILE).columns)
        )[-1]:
            yield pa.concat_batches([*buffered, batch.slice(0, last_tile_start)])
            buffered = []
        buffered.append(batch.slice(last_tile_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _compare_tiles(
    lines: pa.RecordBatch, tree: TemplateTree, with_fields: bool
) -> pa.RecordBatch:
    token_lists = pc.split_pattern(lines["shape"].cast(pa.large_binary()), " ")
    bounds = token_lists.offsets.to_numpy()
    tokens = token_lists.values.dictionary_encode()
    codes = tokens.indices.to_numpy()
    is_word = codes != pc.index(tokens.dictionary, WILDCARD.encode()).as_py()
    # Encode masked numbers as -1 on the query side so that they never match.
    query_codes = np.where(is_word, codes, -1)
    word_counts = np.add.reduceat(is_word, bounds[:-1], dtype=np.int64)
    min_matches = tree.equal_words_needed(word_counts)
    doc_ids = lines["key"].field("doc_id")
    is_query, is_reference = (
        lines[role].to_numpy(zero_copy_only=False) for role in ("asks", "answers")
    )
    is_tile_start = _group_start_mask(*lines.select(_TILE).columns)
    is_doc_start = is_tile_start | _group_start_mask(
        doc_ids.is_null(), doc_ids.fill_null(0), lines["key"].field("text_hash")
    )

    n_documents, first_match = np.zeros((2, len(lines)), np.int64)
    variable_positions = [()] * len(lines)
    for start, end in pairwise([*np.flatnonzero(is_tile_start).tolist(), len(lines)]):
        if not (n_refs := np.count_nonzero(is_reference[start:end])):
            continue
        span = slice(bounds[start], bounds[end])
        ref_rows = slice(start, start + n_refs)
        queries = query_codes[span].reshape(end - start, 1, -1)
        refs = codes[span].reshape(end - start, -1)[:n_refs]
        query_indices = is_query[start:end].nonzero()[0]
        step = max(1, _CELLS_AT_ONCE // refs.size)
        for i in range(0, len(query_indices), step):
            is_equal = queries[query_indices[i : i + step]] == refs
            rows = start + query_indices[i : i + step]
            is_similar = is_equal.sum(axis=2) >= np.maximum(
                min_matches[rows, None], min_matches[ref_rows]
            )
            n_documents[rows] = np.logical_or.reduceat(
                is_similar, is_doc_start[ref_rows].nonzero()[0], axis=1
            ).sum(axis=1)
            first_match[rows] = start + is_similar.argmax(axis=1)
            if with_fields:
                for row, mismatch_mask in zip(
                    rows, (is_similar[:, :, None] & ~is_equal).any(axis=1)
                ):
                    variable_positions[row] = np.flatnonzero(mismatch_mask).tolist()

    match_columns = {
        "needed": tree.documents_needed(word_counts),
        "n_documents": n_documents,
        "first": doc_ids.take(pa.array(first_match, mask=n_documents == 0)),
        "variable": pa.array(variable_positions, pa.list_(pa.int64())),
    }
    is_candidate = n_documents >= np.where(
        lines["tiles"].to_numpy() > 1, 1, match_columns["needed"]
    )
    return pa.record_batch(
        {name: lines[name] for name in _LINE} | match_columns
    ).filter(is_candidate)


def _compare_lines(
    tiled_lines: DataFrame, tree: TemplateTree, with_fields: bool
) -> DataFrame:
    """Compare each query line (``asks``) with every reference line (``answers``) in its tile.

    Each tile must be in a single partition. Returns the lines that may recur, with ``n_documents`` (the
    number of documents with a similar line), ``first`` (their lowest id), ``needed`` (the document count
    threshold) and, if ``with_fields`` is set, the ``variable`` token positions.
    """
    sort_columns = (desc("answers"), asc_nulls_last("key.doc_id"), "key.text_hash")
    return tiled_lines.sortWithinPartitions(*_TILE, *sort_columns).mapInArrow(
        lambda batches: (
            _compare_tiles(lines, tree, with_fields)
            for lines in _rebatch_by_tile(batches)
        ),
        _COMPARED,
    )


def _assign_tiles(lines: DataFrame, n_tiles: Column | str) -> DataFrame:
    """Assign each line a ``tile`` by hashing its document key, so document counts can be summed across tiles."""
    return lines.withColumns(
        {
            "tile": pmod(xxhash64("key"), n_tiles),
            "asks": lit(True),
            "answers": lit(True),
        }
    )


def _group_lines_by_shape(tiled_lines: DataFrame) -> DataFrame:
    """Return one row per document and shape, with the line numbers collected in ``numbers``."""
    return tiled_lines.groupBy(*tiled_lines.drop("number").columns).agg(
        collect_set("number").alias("numbers")
    )


def _find_boilerplate_lines(
    docs: DataFrame, tree: TemplateTree, keep_first: bool, with_fields: bool = False
) -> DataFrame:
    """Return the ``key``, ``shape``, ``numbers`` and ``variable`` columns of the lines to remove."""
    should_drop = col("n_documents") >= col("needed")
    if keep_first:
        should_drop &= ~col("key.doc_id").eqNullSafe(col("first"))
    columns = ("key", "shape", "numbers", "variable")
    n_tiles = ceil(count("*") / TILE_LINES)
    doc_hash = xxhash64("key")

    # A template can only recur if its leaf spans multiple documents, so most prose skips comparison entirely.
    lines = _parse_lines(docs, tree)
    leaves = lines.groupBy("leaf").agg(
        n_tiles.alias("tiles"), (F.min(doc_hash) < F.max(doc_hash)).alias("shared")
    )
    lines = _assign_tiles(
        stored(lines.join(stored(leaves.filter("shared").drop("shared")), "leaf")),
        "tiles",
    )
    matches = stored(
        _compare_lines(
            _group_lines_by_shape(lines.repartition(*_TILE)), tree, with_fields
        )
    )
    to_drop = matches.filter(should_drop).select(*columns)
    pending = matches.filter(~should_drop & (col("tiles") > 1)).select(*_LINE)
    if pending.isEmpty():
        return to_drop

    pending_leaves = stored(pending.groupBy("leaf").agg(n_tiles.alias("fewer")))
    if keep_first:
        # A large group has a first occurrence in every tile. Comparing these with each other resolves most of them.
        retiled = _assign_tiles(
            pending.join(pending_leaves, "leaf"), "fewer"
        ).repartition(*_TILE)
        retiled = stored(_compare_lines(retiled, tree, with_fields))
        to_drop = to_drop.union(retiled.filter(should_drop).select(*columns))
        pending = retiled.filter(~should_drop).select(*_LINE)

    references = _group_lines_by_shape(
        lines.join(pending_leaves, "leaf", "left_semi")
    ).withColumn("asks", lit(False))
    queries = pending.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    queries = queries.withColumns({"asks": lit(True), "answers": lit(False)})
    cross_tile_matches = _compare_lines(
        references.unionByName(queries).repartition(*_TILE), tree, with_fields
    )
    totals = cross_tile_matches.groupBy("key", "shape", "numbers", "needed").agg(
        F.sum("n_documents").alias("n_documents"),
        F.min("first").alias("first"),
        flatten(collect_set("variable")).alias("variable"),
    )
    return to_drop.union(stored(totals.filter(should_drop).select(*columns)))


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring line ``template`` and the number of documents that contain it (``n_documents``).

    A line's template keeps the words that it shares with every similar line it was compared with.
    """
    template_tokens = transform(
        split("shape", " "),
        lambda token, pos: when(array_contains("variable", pos), WILDCARD).otherwise(
            token
        ),
    )
    return (
        _find_boilerplate_lines(docs, tree, keep_first=False, with_fields=True)
        .groupBy(array_join(template_tokens, " ").alias("template"))
        .agg(count_distinct("key").alias("n_documents"))
    )


def _strip_boilerplate_lines(
    docs: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    """Return each ``key`` and ``row`` with its cleaned ``text`` and the ``dropped`` line numbers."""
    with keeping_last_step(docs.sparkSession):
        line_numbers = sort_array(flatten(collect_list("numbers")))
        to_drop = stored(
            _find_boilerplate_lines(docs, tree, keep_first)
            .groupBy("key")
            .agg(line_numbers.alias("dropped"))
        )

    retained_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_line_numbers, lambda i: col("lines")[i]), "\n"
    )
    return (
        to_keyed_rows(docs)
        .join(hint_shuffle_join(to_drop), "key", "left")
        .withColumn("lines", when(col("dropped").isNotNull(), split("row.text", "\n")))
        .select(
            "key",
            "row",
            when(col("dropped").isNotNull(), cleaned_text)
            .otherwise(col("row.text"))
            .alias("text"),
            coalesce("dropped", array()).alias("dropped"),
        )
    )


def deduplicate_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines with recurring templates, returning ``doc_id``, ``text`` and ``dropped_lines`` for each row.

    ``dropped_lines`` holds zero-based line numbers. Lines are split on line feeds and tokens on ASCII
    whitespace. Blank lines and null text are preserved. With ``keep_first``, a line is only removed if a
    document with a lower id contains a similar line. Rows with the same id and text count as one document
    and get the same result. Ids may be null, and other columns are ignored. Every join on a potentially
    skewed key is one that Spark can split.
    """
    cleaned = _strip_boilerplate_lines(docs.select("doc_id", "text"), tree, keep_first)
    return cleaned.select("row.doc_id", "text", col("dropped").alias("dropped_lines"))


def drop_boilerplate(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Remove lines as in ``deduplicate_lines``, preserving all columns and dropping rows that become blank.

    ``originals`` holds the ``key`` of each document that is not a duplicate of another. If it is provided,
    a duplicate that loses any line is dropped entirely, because its remaining text could no longer be
    detected as a duplicate.
    """
    is_unchanged = size("dropped") == 0
    cleaned = _strip_boilerplate_lines(docs, tree, keep_first).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if originals is not None:
        original_keys = originals.select("key", lit(True).alias("original")).distinct()
        cleaned = cleaned.join(hint_shuffle_join(original_keys), "key", "left").filter(
            is_unchanged | col("original")
        )
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
