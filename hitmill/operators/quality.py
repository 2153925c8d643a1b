"""Data quality reports: request field completeness and HTTP header statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    get,
    octet_length,
    posexplode_outer,
    sort_array,
    transform,
    when,
)

from hitmill.functions.clock import utc_day
from hitmill.functions.measures import request_count, sum_columns
from hitmill.functions.text import ascii_lower, trim_blanks
from hitmill.model import LENGTH_FIELD, NOT_DEFINED, TEXT_FIELDS


def compute_field_completeness(requests: DataFrame) -> DataFrame:
    """Compute exact counts of missing, suspect and distinct values per day and field.

    Suspect values are blank strings, the literal ``Not Defined`` and negative lengths.
    """
    value = col("value")
    count = col("request_count")
    is_suspect = when(
        col("field_name") == LENGTH_FIELD, value.startswith("-")
    ).otherwise((trim_blanks(value) == "") | (value == NOT_DEFINED))
    return (
        requests.select(
            utc_day("record_time").alias("request_day"),
            *(col(column).alias(field) for field, column in TEXT_FIELDS.items()),
            col("content_length").cast("string").alias(LENGTH_FIELD),
        )
        .unpivot("request_day", None, "field_name", "value")
        .groupBy("request_day", "field_name", value)
        .agg(request_count())
        .groupBy("request_day", "field_name")
        .agg(
            *sum_columns("request_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("missing_count"),
            F.sum(when(is_suspect, count).otherwise(0)).alias("suspect_count"),
            F.count(value).alias("distinct_count"),
        )
    )


def compute_header_statistics(raw_requests: DataFrame) -> DataFrame:
    """Profile each header name: requests that send or repeat it, distinct values and maximum value size."""
    named_headers = F.filter(
        "headers", lambda header: header["header_name"].isNotNull()
    )
    normalized_headers = transform(
        named_headers,
        lambda header: header.withField(
            "header_name", ascii_lower(header["header_name"])
        ),
    )

    # Duplicate header names are adjacent in the sorted array, so there is no need to group by request.
    def matches_preceding(offset: int) -> Column:
        preceding_name = get("headers", col("position") - offset)["header_name"]
        return preceding_name.eqNullSafe(col("header.header_name"))

    total_requests = raw_requests.agg(count_distinct("request_id")).scalar()
    return (
        raw_requests.select("request_id", "headers")
        .distinct()
        .select(sort_array(normalized_headers).alias("headers"))
        .select("headers", posexplode_outer("headers").alias("position", "header"))
        .filter(col("position").isNotNull())
        .groupBy("header.header_name", "header.header_value")
        .agg(
            count_if(~matches_preceding(1)).alias("request_count"),
            count_if(matches_preceding(1) & ~matches_preceding(2)).alias(
                "repeated_count"
            ),
        )
        .groupBy("header_name")
        .agg(
            *sum_columns("request_count", "repeated_count"),
            F.count("header_value").alias("distinct_values"),
            F.max(octet_length("header_value")).cast("bigint").alias("max_value_bytes"),
        )
        .select(
            "header_name",
            "request_count",
            "repeated_count",
            (col("request_count") / total_requests).alias("request_share"),
            "distinct_values",
            "max_value_bytes",
        )
    )
