"""Timestamp, local time and calendar helpers that are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from rewardlens.programme import HOME_ZONE

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    if moment.utcoffset() is None:
        raise ValueError(f"{moment} has no time zone, so it names no instant")
    return lit(moment)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds between two timestamps."""
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two timestamps, rounded down."""
    return period_index(micros_between(start, end), MICROS_PER_SECOND)


def period_index(microseconds: Column, period_micros: int) -> Column:
    """Floor-divide microseconds by the period length using exact integer arithmetic."""
    return call_function(
        "div", microseconds - pmod(microseconds, period_micros), lit(period_micros)
    )


def add_micros(moment: Column | str, microseconds: int) -> Column:
    """Add elapsed microseconds to a timestamp."""
    return timestamp_micros(unix_micros(moment) + microseconds)


def truncate_to_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(
        period_index(unix_micros(moment), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def is_known_zone(zone: Column) -> Column:
    """Check whether Spark can convert to the time zone; false for null."""
    # A cast tolerates whitespace around the zone, but a time zone conversion does not.
    probe = when(zone.rlike(r"^[!-~]+\z"), concat(lit("2000-01-01 00:00:00 "), zone))
    return probe.try_cast("timestamp").isNotNull()


def wall_clock(moment: Column | str, zone: Column) -> Column:
    """Convert a timestamp to local time in each row's time zone; null for an unknown zone."""
    # Fast path: most rows use the home zone, and a literal zone is resolved once, not per row.
    home_zone_case = when(zone == HOME_ZONE, from_utc_timestamp(moment, HOME_ZONE))
    return _to_utc_ntz(
        home_zone_case.when(is_known_zone(zone), from_utc_timestamp(moment, zone))
    )


def to_local_time(moment: Column | str) -> Column:
    """Convert a timestamp to local time in the home time zone."""
    return _to_utc_ntz(from_utc_timestamp(moment, HOME_ZONE))


def utc_offset_micros(moment: Column | str, zone: Column) -> Column:
    """Return the zone's UTC offset at the timestamp, in microseconds; null for an unknown zone."""
    return when(
        is_known_zone(zone), micros_between(moment, from_utc_timestamp(moment, zone))
    )


def format_utc(moment: Column | str) -> Column:
    """Format a timestamp as in the source exports: UTC with microsecond precision."""
    return concat(_to_utc_ntz(moment).cast("string"), lit("Z"))


def _to_utc_ntz(moment: Column) -> Column:
    # Offset from the epoch, because a cast to timestamp_ntz would use the session time zone.
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(moment), epoch)


def to_local_date(moment: Column | str) -> Column:
    """Return the timestamp's date in the home time zone."""
    return to_local_time(moment).cast("date")


def format_month(date_col: Column) -> Column:
    """Format a date or local timestamp as ``yyyy-MM``."""
    return substring_index(date_col.cast("date").cast("string"), "-", 2)


def format_local_month(moment: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM`` in the home time zone."""
    return format_month(to_local_date(moment))


def compare_times(left: Column, right: Column) -> Column:
    """Label ``left`` as 'before', 'equal' or 'after' relative to ``right``; null if either is null."""
    return (
        when(left < right, "before")
        .when(left > right, "after")
        .when(left == right, "equal")
    )
