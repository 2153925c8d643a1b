"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe, sort_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row score label words line lines shape leaf node root size start item group position token votes "
    "n_words dropped digest seed context first count length offset kept"
).split()


def generate_words(
    count: int, seed: object, syllables: str = "ba ko ri tu me sa lo ni de vu pa gi"
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables.split(), k=rng.choice((1, 1, 2, 3, 4, 5))))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(generate_words(word_count, seed))


def mutate_text(text: str, mutation_count: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), mutation_count):
        words[i] = "".join(rng.choices("wxyz", k=12))
    return " ".join(words)


# Null, empty, blank, very long and non-ASCII texts; duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "12 34 -- !!"),
    (9006, "Ünïcode İK 漢字 😀 a b \x00 é <|endoftext|> it's\x1c\n\nÜnïcode\r\n"),
    (9007, generate_text(150_000, "long")),
    (9008, "x" * 3000),
    (9009, generate_text(90, "twice")),
    (9009, generate_text(90, "twice")),
    (9009, generate_text(90, "same id")),
    (None, generate_text(90, "no id")),
    (None, generate_text(90, "no id either")),
    (None, None),
    (-1, "ab " * 700),
]


def with_doc_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def corpus(spark: SparkSession, documents: Sequence[tuple]) -> DataFrame:
    """Rows of id and text in several partitions, with extra columns whose names clash."""
    docs = make_dataframe(spark, documents, "doc_id bigint, text string").repartition(3)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def query_corpus(sql: str, corpus_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``corpus_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{corpus_dir}/{table}.parquet')"
            )
        return sort_rows(connection.execute(sql).fetchall())
