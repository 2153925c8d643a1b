"""License detection using an exact set-similarity join of text blocks and license notices (Xiao et al., 2008).

A *token* is a word bigram. A block matches a notice if it contains at least a given fraction of the
notice's tokens. Tokens are sorted by ascending corpus frequency, and prefix, length and positional
filters prune candidate pairs without false negatives. Matching uses only native Spark expressions.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count,
    desc,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    rank,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hitmill.llm.corpus import broadcast_if_small, keyed, hint_shuffle_join, stored
from hitmill.llm.license_notices import (
    LICENSE_PHRASES,
    STANDARD_NOTICES,
    NoticeTemplate,
)

# A word consists of ASCII letters, digits and any non-ASCII characters.
_WORD = "[a-zA-Z0-9\u0080-\U0010ffff]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ROW_BYTES = 128


def _tokenize_text(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_LOWER_CASE))


def _tokenize_column(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), lit(_WORD), 0
    )


def _notice_tokens(
    spark: SparkSession, notices: Sequence[NoticeTemplate], containment: float
) -> DataFrame:
    """Return one row per notice and token, where ``needs`` is the minimum token overlap for a match."""
    rows = []
    for notice_index, (label, family, text) in enumerate(notices):
        bigrams = sorted(set(pairwise(_tokenize_text(text))))
        min_overlap = math.ceil(Fraction(str(containment)) * len(bigrams))
        if not 0 < min_overlap <= len(bigrams):
            raise ValueError(
                "a notice needs two words, and the containment must be above 0 and at most 1"
            )
        rows += [
            (notice_index, label, family, min_overlap, *bigram) for bigram in bigrams
        ]
    schema = StructType.fromDDL(
        "notice int, label string, family string, needs int, first string, second string"
    )
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    )
    tokens = spark.createDataFrame(table, schema)
    return tokens.select(
        "notice", "label", "family", "needs", xxhash64("first", "second").alias("token")
    )


def _match_notices(
    docs: DataFrame, notices: Sequence[NoticeTemplate], containment: float, stride: int
) -> DataFrame:
    if any(len(_tokenize_text(notice.text)) > stride for notice in notices):
        raise ValueError(
            "the stride must be at least the number of words of the longest notice"
        )
    notice_tokens = _notice_tokens(docs.sparkSession, notices, containment)
    position = col("position")
    # Tokens that appear in no notice cannot contribute to an overlap, so filter them out during the scan.
    doc_tokens = stored(
        keyed(docs)
        .select("key", _tokenize_column(col("text")).alias("words"))
        .select("key", "words", posexplode_outer("words").alias("position", "word"))
        .select(
            "key", position, xxhash64("word", get("words", position + 1)).alias("token")
        )
        .join(
            broadcast_if_small(notice_tokens.select("token"), _ROW_BYTES),
            "token",
            "left_semi",
        )
    )
    frequencies = broadcast_if_small(
        stored(doc_tokens.groupBy("token").agg(count("*").alias("frequency"))),
        _ROW_BYTES,
    )
    tokens_by_frequency = sort_array(
        collect_set(struct(zeroifnull("frequency"), "token"))
    )["token"]

    prefixes = stored(
        notice_tokens.join(frequencies, "token", "left")
        .groupBy("notice", "label", "family", "needs")
        .agg(tokens_by_frequency.alias("notice_tokens"))
        .withColumn(
            "prefix",
            F.slice("notice_tokens", 1, size("notice_tokens") - col("needs") + 1),
        )
        .select("*", posexplode("prefix").alias("notice_rank", "token"))
        .drop("prefix")
    )
    last_block = floor(position / stride)
    blocks = (
        doc_tokens.join(frequencies, "token")
        .withColumn(
            "block", explode(sequence(greatest(last_block - 1, lit(0)), last_block))
        )
        .groupBy("key", "block")
        .agg(tokens_by_frequency.alias("block_tokens"))
        .select("*", posexplode("block_tokens").alias("block_rank", "token"))
    )
    length_filter = size("block_tokens") >= col("needs")
    # Positional filter: on both sides, a matching pair's entire overlap lies at or after its rarest shared token.
    max_overlap = least(
        *(size(f"{side}_tokens") - col(f"{side}_rank") for side in ("block", "notice"))
    )
    shared_tokens = array_intersect("block_tokens", "notice_tokens")
    return (
        blocks.join(broadcast_if_small(prefixes, _ROW_BYTES + 8 * stride), "token")
        .filter(length_filter & (max_overlap >= col("needs")))
        .filter(
            (size(shared_tokens) >= col("needs"))
            & (array_position(shared_tokens, col("token")) == 1)
        )
        .select(
            "key",
            (col("block") * stride).alias("first_word"),
            "notice",
            "label",
            "family",
            size(shared_tokens).alias("n_shared"),
            (size(shared_tokens) / size("notice_tokens")).alias("containment"),
        )
    )


def find_matching_blocks(
    docs: DataFrame,
    notices: Sequence[NoticeTemplate] = STANDARD_NOTICES,
    containment: float = 0.8,
    stride: int = 64,
) -> DataFrame:
    """Return one row per matching pair of text block and license notice.

    The output columns are ``doc_id``, ``first_word``, ``notice`` (an index), ``label`` and ``containment``.

    Blocks start every ``stride`` words and span ``2 * stride`` tokens, so a notice always fits within a
    single block, regardless of line wrapping. A-Z are lowercased, and words are split on non-alphanumeric
    ASCII characters. Rows with the same id and text are deduplicated.
    """
    matches = _match_notices(docs, notices, containment, stride)
    return matches.select("key.doc_id", "first_word", "notice", "label", "containment")


def _phrase_positions(phrase: list[str], label: str) -> Column:
    words = col("words")
    starts = transform(words, lambda word, pos: when(word == phrase[0], pos))
    matches = F.filter(
        array_compact(starts),
        lambda pos: F.slice(words, pos + 1, len(phrase)) == lit(phrase),
    )
    return transform(
        matches,
        lambda pos: struct(pos.cast("bigint").alias("word"), lit(label).alias("label")),
    )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[NoticeTemplate] = STANDARD_NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    containment: float = 0.8,
    stride: int = 64,
) -> DataFrame:
    """Detect licenses in each row's text by matching license phrases and notices.

    Returns ``doc_id``, ``n_words``, ``n_base`` (the number of phrase matches), ``first_word`` and
    ``last_word`` (start positions of the first and last phrase match, or null), ``base_labels`` (phrase
    labels), ``labels`` (phrase and notice labels, see ``find_matching_blocks``) and ``score`` (the highest
    containment, or 0 if no notice matches). Each notice family contributes the label of its best match,
    including ties. Null or empty text has no words or labels. Ids may be null or duplicated, and other
    columns are ignored.
    """
    rank_window = Window.partitionBy("key", "family").orderBy(desc("fit"))
    notice_matches = stored(
        _match_notices(docs, notices, containment, stride)
        .groupBy("key", "family", "label")
        .agg(F.max(struct("containment", "n_shared")).alias("fit"))
        .withColumn("rank", rank().over(rank_window))
        .filter(col("rank") == 1)
        .groupBy("key")
        .agg(
            collect_set("label").alias("matched"),
            F.max("fit.containment").alias("score"),
        )
    )

    tokenized_phrases = [
        (_tokenize_text(phrase), label) for phrase, label in phrases.items()
    ]
    if not tokenized_phrases or not all(words for words, _ in tokenized_phrases):
        raise ValueError("there must be a phrase, and each needs a word")
    # Prefilter to avoid unnecessary tokenization: a text can only match if it contains some phrase's longest word.
    keywords = lit(sorted({max(words, key=len) for words, _ in tokenized_phrases}))
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    candidate_text = when(
        exists(keywords, lambda word: contains("text", word)), col("text")
    ).otherwise("")
    phrase_matches = (
        keyed(docs)
        .withColumn("text", lowercase_text)
        .select(
            "key",
            regexp_count("text", lit(_WORD)).cast("bigint").alias("n_words"),
            regexp_extract_all(candidate_text, lit(_WORD), 0).alias("words"),
        )
        .select(
            "key",
            "n_words",
            concat(*(_phrase_positions(*phrase) for phrase in tokenized_phrases)).alias(
                "places"
            ),
        )
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return phrase_matches.join(hint_shuffle_join(notice_matches), "key", "left").select(
        "key.doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", coalesce("matched", array()))).alias(
            "labels"
        ),
        coalesce("score", lit(0.0)).alias("score"),
    )
