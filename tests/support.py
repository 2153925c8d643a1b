"""Shared test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitmill.model import MESSAGE_SCHEMA
from hitmill.sources.dataset import REQUEST_LOG_SCHEMA, TABLE_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables: sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(**time_offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on Monday, 1 January 2024."""
    return START + timedelta(**time_offset)


def payload(**fields: object) -> bytes:
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False).encode()


def messages(
    spark: SparkSession, timestamped_payloads: Iterable[tuple], first_offset: int = 0
) -> DataFrame:
    """Messages with rising offsets from ``(record_time, payload)`` pairs."""
    records = [
        (offset, *message)
        for offset, message in enumerate(timestamped_payloads, first_offset)
    ]
    return make_dataframe(spark, records, MESSAGE_SCHEMA)


def request_log(spark: SparkSession, requests: Iterable[dict]) -> DataFrame:
    """Build a request log DataFrame. Omitted fields are null, except ``log_seq`` and ``record_time``."""
    columns = [column.split()[0] for column in REQUEST_LOG_SCHEMA.split(", ")]
    records = [
        {"log_seq": seq, "record_time": START, **request}
        for seq, request in enumerate(requests)
    ]
    return make_dataframe(
        spark,
        [tuple(map(request.get, columns)) for request in records],
        REQUEST_LOG_SCHEMA,
    )


def make_arrow_table(records: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, values)) for values in records], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame through Arrow to avoid starting Python workers."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    inputs: Iterable,
    sql_type: str,
) -> list:
    """Evaluate a column expression for each input value."""
    result_df = make_dataframe(
        spark, [(value,) for value in inputs], f"value {sql_type}"
    ).select(expression(col("value")))
    return list(map(_to_utc, result_df.toArrow()[0].to_pylist()))


def _to_utc(value: object) -> object:
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error does not reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(_to_utc, row)) for row in records), key=sort_key)


def _arrow_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples with UTC timestamps."""
    return _arrow_rows((result.select(*columns) if columns else result).toArrow())


def assert_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring order and comparing floats within a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(
            matches
        ), f"{actual_row} is not {expected_row}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(expected)


def run_sql(query: str, dataset_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{dataset_dir}/{table}.parquet')"
            )
        return connection.sql(query).to_arrow_table()


def sql_rows(query: str, dataset_dir: str) -> list[tuple]:
    return _arrow_rows(run_sql(query, dataset_dir))


def assert_matches_sql(result: DataFrame, query: str, dataset_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(query, dataset_dir)

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    assert expected.num_rows, "the comparison would prove nothing"
    assert get_column_types(actual) == get_column_types(expected)
    assert_rows(_arrow_rows(actual), _arrow_rows(expected))


def plan_text(result: DataFrame) -> str:
    """Return a DataFrame's physical plan, which is the final adaptive plan if it has been collected."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
