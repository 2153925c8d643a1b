"""Column expressions for UTC dates and time windows.

All calculations use microseconds since the epoch, so results do not depend on the session
time zone or daylight saving time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    format_string,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
)

from hitmill.model import DAY, HALF_HOUR, HOUR, MINUTE, SECOND, horizon_width

HALF_HOURS_PER_DAY = DAY // HALF_HOUR


def shift(time: Column | str, duration: Column | int) -> Column:
    """Add ``duration`` microseconds to ``time``."""
    return timestamp_micros(unix_micros(time) + duration)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def window_start(time: Column | str, width: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``time``."""
    return shift(time, -pmod(unix_micros(time), lit(width)))


def window_end(time: Column | str, width: int) -> Column:
    """Return the exclusive end of the window containing ``time``."""
    return shift(window_start(time, width), width)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (unix_seconds(window_start(time, DAY)) / 86_400).cast("int")
    )


def day_start(day: Column | str) -> Column:
    """Return midnight UTC at the start of ``day``."""
    return timestamp_micros(unix_date(day).cast("bigint") * DAY)


def window_index_in_day(time: Column | str, width: int) -> Column:
    """Return the zero-based window index within the UTC day, e.g. the hour of day for width ``HOUR``."""
    return (pmod(unix_micros(time), lit(DAY)) / width).cast("int")


def half_hour_starts(day: Column | str) -> Column:
    """Return an array of start timestamps for the 48 half-hour windows in ``day``."""
    offsets = sequence(lit(0), lit(DAY - 1), lit(HALF_HOUR))
    return transform(offsets, lambda offset: shift(day_start(day), offset))


def utc_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    time_parts = [
        window_index_in_day(time, unit) % 60 for unit in (HOUR, MINUTE, SECOND)
    ]
    return concat(
        utc_day(time).cast("string"), format_string(" %02d:%02d:%02d", *time_parts)
    )


def explode_horizon_windows(time: Column | str, horizons: Iterable[str]) -> Column:
    """Generate one ``(horizon, window_start, window_end)`` row per horizon for the window containing ``time``."""

    def build_window_struct(horizon: str) -> Column:
        width = horizon_width(horizon)
        unbounded = lit(None).cast("timestamp")
        return struct(
            lit(horizon).alias("horizon"),
            (window_start(time, width) if width else unbounded).alias("window_start"),
            (window_end(time, width) if width else unbounded).alias("window_end"),
        )

    return inline(array(*map(build_window_struct, horizons)))
