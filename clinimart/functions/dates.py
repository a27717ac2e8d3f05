"""Date, calendar period and time interval helpers.

Timestamps are ``timestamp_ntz`` values in UTC. No time zone conversion is applied, so results
don't depend on the session time zone.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_format,
    extract,
    floor,
    format_string,
    greatest,
    inline,
    lit,
    make_dt_interval,
    struct,
    substring,
    trunc,
    when,
)

from clinimart.functions.names import ColumnLike, column

PERIODS = ("day", "week", "month", "quarter")


def parse_strict_date(text: ColumnLike) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid.

    A plain cast is too lenient: it also accepts ``2025`` and ``2025-3-7``.
    """
    date_str = substring(text, 1, 10)
    return when(
        date_str.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), date_str.try_cast("date")
    )


def timestamp_literal(value: datetime) -> Column:
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def between(ts: ColumnLike, start: datetime, end: datetime) -> Column:
    """Build an inclusive range filter on the unmodified column to allow predicate pushdown."""
    return column(ts).between(timestamp_literal(start), timestamp_literal(end))


def within_last(ts: ColumnLike, lookback: timedelta, now: datetime) -> Column:
    return between(ts, now - lookback, now)


def in_date_range(ts: ColumnLike, start_date: date, end_date: date) -> Column:
    return between(ts, start_of_day(start_date), datetime.combine(end_date, time.max))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def time_bucket(ts: ColumnLike, interval: timedelta) -> Column:
    """Return the timestamp's fixed-width bucket index, for an ``interval`` of whole seconds."""
    seconds = (column(ts) - timestamp_literal(datetime.min)).cast("long")
    return floor(seconds / interval.total_seconds())


def truncate_to_seconds(ts: ColumnLike) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return column(ts) - make_dt_interval(secs=extract(lit("SECOND"), column(ts)) % 1)


def period_start(day: ColumnLike, period: str) -> Column:
    """Return the first day of the period. Weeks start on Monday."""
    return column(day) if period == "day" else trunc(day, period)


def explode_periods(day: ColumnLike, periods: Sequence[str]) -> Column:
    """Explode a date into one (``period``, ``period_start``) row per period type."""
    buckets = [
        struct(
            lit(period).alias("period"), period_start(day, period).alias("period_start")
        )
        for period in periods
    ]
    return inline(array(*buckets))


def period_label(period: ColumnLike, start: ColumnLike) -> Column:
    """Format a quarter as yyyy-Qn, a month as yyyy-MM and any other period as its start date."""
    return (
        when(column(period) == "quarter", date_format(start, "yyyy-'Q'Q"))
        .when(column(period) == "month", date_format(start, "yyyy-MM"))
        .otherwise(column(start).cast("string"))
    )


def age_label(ts: ColumnLike, now: datetime, in_minutes: bool = True) -> Column:
    """Format a timestamp as a relative time, using the admin console's wording.

    Ages under an hour are shown in minutes if ``in_minutes`` is set, otherwise as "just now".
    """
    seconds = (timestamp_literal(now) - column(ts)).cast("long")
    days, hours, minutes = (floor(seconds / unit) for unit in (86400, 3600, 60))
    return (
        when(column(ts).isNull(), "最近")
        .when(days >= 1, format_string("%d天前", days))
        .when(hours >= 1, format_string("%d小时前", hours))
        .when(lit(in_minutes), format_string("%d分钟前", greatest(minutes, lit(1))))
        .otherwise("刚刚")
    )
