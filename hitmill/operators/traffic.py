"""Time series reports on traffic.

Requests are always pre-aggregated into time buckets. Window functions then run over those buckets,
whose number is bounded by the time range, and never over individual requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    collect_list,
    collect_set,
    date_add,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    median,
    min_by,
    sequence,
    size,
    stack,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    weekday,
    when,
    zeroifnull,
)

from hitmill.functions.agents import Classifier
from hitmill.functions.clock import (
    half_hour_starts,
    explode_horizon_windows,
    window_index_in_day,
    shift,
    utc_day,
    window_start,
)
from hitmill.functions.measures import request_count, sum_columns, total_length
from hitmill.functions.text import media_type, fill_not_defined
from hitmill.model import DAY, HALF_HOUR, HOUR, MINUTE, SECOND, STANDARD_METRICS
from hitmill.operators.groups import top_members_with_totals
from hitmill.operators.metrics import aggregate_by_slice
from hitmill.operators.records import (
    drop_null_source_ips,
    with_browser_family,
    with_browser_family_via_lookup,
)
from hitmill.session import materialize, compute_task_count


def _half_hour_start() -> Column:
    return window_start("record_time", HALF_HOUR).alias("window_start")


def aggregate_by_family_half_hour(
    requests: DataFrame, classifier: Classifier
) -> DataFrame:
    """Aggregate ``request_count`` and ``total_length`` per browser family and non-empty half hour."""
    agent_totals = requests.groupBy("user_agent", _half_hour_start()).agg(
        request_count(), total_length()
    )
    by_family = with_browser_family(agent_totals, classifier).groupBy(
        "browser_family", "window_start"
    )
    return by_family.agg(*sum_columns("request_count", "total_length"))


def build_zero_filled_series(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Build a zero-filled half-hourly series with running totals per browser family, over all days with traffic."""
    counts = materialize(aggregate_by_family_half_hour(requests, classifier))
    active_days = counts.agg(collect_set(utc_day("window_start"))).scalar()
    time_spine = (
        counts.select("browser_family")
        .distinct()
        .withColumn("day", explode(active_days))
        .select(
            "browser_family", explode(half_hour_starts("day")).alias("window_start")
        )
    )
    count = zeroifnull("request_count")
    running_window = Window.partitionBy("browser_family").orderBy("window_start")
    return time_spine.join(counts, ["browser_family", "window_start"], "left").select(
        "browser_family",
        "window_start",
        count.alias("request_count"),
        zeroifnull(col("total_length") / col("request_count")).alias("average"),
        F.sum(count).over(running_window).alias("running_count"),
    )


def compute_sliding_window_counts(
    requests: DataFrame, classifier: Classifier, span: int = DAY, step: int = HALF_HOUR
) -> DataFrame:
    """Compute request count, exact distinct source IPs and average length per browser family and sliding window.

    Instead of duplicating each request into every window that contains it, each time bucket emits deltas
    at the window ends where it enters and exits, and a running sum gives the window totals. A source IP
    is only added for a bucket once its previous bucket has exited, so it is never double-counted.
    """
    if span % step:
        raise ValueError("the span of a sliding window must be a multiple of its step")
    measures = ("request_count", "total_length", "source_count")

    def build_delta(change_time: Column, sign: int, source_delta: int) -> Column:
        return struct(
            change_time.alias("change_time"),
            (col("request_count") * sign).alias("request_count"),
            (col("total_length") * sign).alias("total_length"),
            when(col("source_ip").isNull(), 0)
            .otherwise(source_delta)
            .alias("source_count"),
        )

    source_window = Window.partitionBy("browser_family", "source_ip").orderBy("slot")
    entry_ts = shift("slot", step)
    exit_ts = shift("slot", step + span)
    source_entry_ts = greatest(entry_ts, "previous_leaves")
    deltas = (
        with_browser_family_via_lookup(requests, classifier)
        .groupBy(
            "browser_family",
            "source_ip",
            window_start("record_time", step).alias("slot"),
        )
        .agg(request_count(), total_length())
        .withColumn("previous_leaves", lag(exit_ts).over(source_window))
        .select(
            "browser_family",
            inline(
                array(
                    build_delta(entry_ts, 1, 0),
                    build_delta(source_entry_ts, 0, 1),
                    build_delta(exit_ts, -1, -1),
                )
            ),
        )
        .groupBy("browser_family", "change_time")
        .agg(*sum_columns(*measures))
    )
    running_window = Window.partitionBy("browser_family").orderBy("change_time")
    running_totals = deltas.select(
        "browser_family",
        unix_micros("change_time").alias("first_end"),
        (unix_micros(lead("change_time").over(running_window)) - step).alias(
            "last_end"
        ),
        *(F.sum(measure).over(running_window).alias(measure) for measure in measures),
    )
    return (
        running_totals.filter(col("request_count") > 0)
        .withColumn("end", explode(sequence("first_end", "last_end", lit(step))))
        .select(
            "browser_family",
            timestamp_micros("end").alias("window_end"),
            "request_count",
            "source_count",
            (col("total_length") / col("request_count")).alias("average"),
        )
    )


def find_top_sources(requests: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top source IPs by request count, all-time and per window, with their share of requests."""
    measures = ["request_count", "total_length"]
    partial_totals = (
        drop_null_source_ips(requests)
        .groupBy("source_ip", window_start("record_time", HALF_HOUR).alias("half_hour"))
        .agg(request_count(), total_length())
        .select("*", explode_horizon_windows("half_hour", STANDARD_METRICS.horizons))
    )
    group_keys = ["horizon", "window_start"]
    return top_members_with_totals(
        partial_totals, group_keys, "source_ip", measures, col("request_count"), limit
    ).select(
        *group_keys,
        col("rank").alias("source_rank"),
        "source_ip",
        "request_count",
        (col("request_count") / col("group_request_count")).alias("request_share"),
        "total_length",
    )


def find_top_daily_changes(
    requests: DataFrame, classifier: Classifier, limit: int = 5
) -> DataFrame:
    """Return the keys with the largest day-over-day change in request count, per day and dimension.

    Keys present on only one of the two days are included. Days with no traffic are not compared with adjacent days.
    """
    dimensions = STANDARD_METRICS.only(STANDARD_METRICS.counted)
    day = utc_day("slice_start")
    count = col("request_count")
    zero = lit(0).cast("bigint")
    current_and_next_day = stack(
        lit(2), day, count, zero, date_add(day, 1), zero, count
    )
    daily_counts = aggregate_by_slice(requests, dimensions, DAY, classifier).select(
        "field_name",
        "metric_key",
        current_and_next_day.alias("request_day", "request_count", "previous_count"),
    )
    measures = ["request_count", "previous_count"]
    delta = col("request_count") - col("previous_count")
    return (
        top_members_with_totals(
            daily_counts,
            ["request_day", "field_name"],
            "metric_key",
            measures,
            F.abs(delta),
            limit,
        )
        .filter(
            (delta != 0)
            & (col("group_request_count") > 0)
            & (col("group_previous_count") > 0)
        )
        .select(
            "request_day",
            "field_name",
            col("rank").alias("mover_rank"),
            "metric_key",
            *measures,
            delta.alias("count_change"),
        )
    )


def cube(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute request count, exact distinct source IPs and average length by day, family, version and media type.

    The result covers all 16 grouping sets of the four dimensions; null marks a rolled-up dimension.

    ``DataFrame.cube`` would shuffle every source IP once per grouping set. Here the finest-grained aggregates
    are first repartitioned by source IP, so each IP is rolled up without another shuffle. This multiplies
    the rows held by each task, so the partition count scales with the number of requests.
    """
    dimensions = {
        "request_day": utc_day("record_time"),
        "browser_family": col("browser_family"),
        "http_version": fill_not_defined("http_version"),
        "media_type": media_type(col("content_type")),
    }
    masked_dims = {
        name: when(bit_get("subset", lit(i)) == 1, col(name))
        for i, name in enumerate(dimensions)
    }
    base_totals = (
        with_browser_family_via_lookup(requests, classifier)
        .withColumns(dimensions)
        .groupBy(*dimensions, "source_ip")
        .agg(request_count(), total_length())
    )
    num_tasks = compute_task_count(requests)
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    by_source = (
        base_totals.repartition(num_tasks, "source_ip")
        if num_tasks > parallelism
        else base_totals.repartition("source_ip")
    )
    return (
        by_source.withColumn(
            "subset", explode(sequence(lit(0), lit(2 ** len(dimensions) - 1)))
        )
        .withColumns(masked_dims)
        .groupBy(*dimensions, "source_ip")
        .agg(*sum_columns("request_count", "total_length"))
        .groupBy(*dimensions)
        .agg(
            *sum_columns("request_count"),
            F.count("source_ip").alias("source_count"),
            (F.sum(col("total_length").cast("double")) / F.sum("request_count")).alias(
                "average"
            ),
        )
    )


def compute_weekly_profile(requests: DataFrame) -> DataFrame:
    """Compute load by weekday and hour, with per-minute and per-second peaks, for capacity planning."""
    hourly_stats = (
        requests.groupBy(window_start("record_time", SECOND).alias("second"))
        .count()
        .groupBy(window_start("second", MINUTE).alias("minute"))
        .agg(F.sum("count").alias("count"), F.max("count").alias("peak_second"))
        .groupBy(
            utc_day("minute").alias("day"),
            window_index_in_day("minute", HOUR).alias("hour_of_day"),
        )
        .agg(
            *sum_columns("count"),
            F.max("count").alias("peak_minute"),
            F.max("peak_second").alias("peak_second"),
        )
        .withColumn("iso_weekday", weekday("day") + 1)
    )
    return (
        hourly_stats.withColumn(
            "dates", size(collect_set("day").over(Window.partitionBy("iso_weekday")))
        )
        .groupBy("iso_weekday", "hour_of_day")
        .agg(
            F.sum("count").alias("request_count"),
            (F.sum("count") / F.max("dates")).alias("mean_requests"),
            F.max("peak_minute").alias("peak_minute_requests"),
            F.max("peak_second").alias("peak_second_requests"),
        )
    )


def detect_spikes(requests: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Find half hours whose request count is an outlier for their time of day, each with its top source IP.

    Outliers are over ``mad_threshold`` median absolute deviations (MAD) from the median, with the MAD floored at 1.
    """
    source_ip = col("source_ip")
    sort_key = when(source_ip.isNotNull(), struct(-col("request_count"), source_ip))
    window_stats = struct("request_count", "top_source")
    daily_stats = (
        requests.groupBy(_half_hour_start(), source_ip)
        .agg(request_count())
        .groupBy("window_start")
        .agg(
            *sum_columns("request_count"),
            min_by(source_ip, sort_key).alias("top_source"),
        )
        .groupBy(utc_day("window_start").alias("day"))
        .agg(
            map_from_entries(collect_list(struct("window_start", window_stats))).alias(
                "half_hours"
            )
        )
    )
    matched_stats = try_element_at("half_hours", "window_start")
    count = col("request_count")
    baseline = col("usual_count")
    time_of_day_window = Window.partitionBy("time_of_day")
    return (
        daily_stats.withColumn("window_start", explode(half_hour_starts("day")))
        .select(
            "window_start",
            window_index_in_day("window_start", HALF_HOUR).alias("time_of_day"),
            zeroifnull(matched_stats["request_count"]).alias("request_count"),
            matched_stats["top_source"].alias("top_source"),
        )
        .withColumn("usual_count", median(count).over(time_of_day_window))
        .withColumn(
            "usual_deviation", median(F.abs(count - baseline)).over(time_of_day_window)
        )
        .filter(
            F.abs(count - baseline)
            > mad_threshold * greatest("usual_deviation", lit(1.0))
        )
        .withColumn("direction", when(count > baseline, "spike").otherwise("drop"))
        .select(
            "window_start",
            "direction",
            count,
            baseline,
            "usual_deviation",
            "top_source",
        )
    )
