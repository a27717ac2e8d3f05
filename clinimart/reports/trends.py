"""Consultation volume over time, from the ``dt`` snapshot of the trend mart (default: latest)."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from clinimart.arguments import validate_range, validate_choices
from clinimart.functions.dates import (
    PERIODS,
    explode_periods,
    period_label,
    parse_strict_date,
)
from clinimart.functions.measures import zero_if_null, sum_columns, weighted_mean
from clinimart.operators.ranking import top_n, top_n_per_key
from clinimart.operators.snapshots import select_snapshot

ALL_METHODS = "全部"
MAX_PERIODS = 365
TREND_AVG_COLUMNS = ("avg_interactions", "male_ratio", "female_ratio")


def consultation_trend(
    trend: DataFrame,
    period: str | Sequence[str] = "day",
    start: str | None = None,
    end: str | None = None,
    limit: int = 180,
    dt: str | None = None,
) -> DataFrame:
    """Return consultation counts and count-weighted means for the latest ``limit`` periods.

    Multiple granularities (day, week, month, quarter) are aggregated in a single pass. Periods
    without consultations are omitted, and boundary periods include only the days from ``start``
    to ``end`` (yyyy-MM-dd, inclusive). A malformed bound matches no rows. ``list_position`` is 1
    for the oldest period.
    """
    periods = validate_choices("period", period, PERIODS)
    validate_range("limit", limit, 1, MAX_PERIODS)
    daily_df = filter_valid_dates(select_snapshot(trend, dt)).filter(
        col("consultation_count") > 0
    )
    if start:
        daily_df = daily_df.filter(col("consultation_date") >= lit(_parse_date(start)))
    if end:
        daily_df = daily_df.filter(col("consultation_date") <= lit(_parse_date(end)))
    aggregated_df = (
        daily_df.select(
            explode_periods("consultation_date", periods),
            "consultation_count",
            *TREND_AVG_COLUMNS,
        )
        .groupBy("period", "period_start")
        .agg(
            *sum_columns("consultation_count"),
            *[
                weighted_mean(name, "consultation_count").alias(name)
                for name in TREND_AVG_COLUMNS
            ],
        )
    )
    latest_df = top_n_per_key(
        aggregated_df, ["period"], [desc("period_start")], limit, "age"
    )
    period_count = F.max("age").over(Window.partitionBy("period"))
    return latest_df.select(
        "period",
        period_label("period", "period_start").alias("period_start"),
        (period_count - col("age") + 1).alias("list_position"),
        lit(ALL_METHODS).alias("consultation_method"),
        "consultation_count",
        *TREND_AVG_COLUMNS,
    ).sortWithinPartitions("period", "list_position")


def daily_totals(trend: DataFrame, limit: int = 30, dt: str | None = None) -> DataFrame:
    """Return consultation counts for the latest ``limit`` days; ``ranking`` 1 is the newest."""
    totals_df = (
        filter_valid_dates(select_snapshot(trend, dt))
        .groupBy("consultation_date")
        .agg(F.sum(zero_if_null("consultation_count")).alias("consultation_count"))
    )
    return top_n(totals_df, [desc("consultation_date")], limit)


def filter_valid_dates(trend: DataFrame) -> DataFrame:
    """Return the trend mart rows that have a valid ``consultation_date``.

    Marts loaded by other tools may name the column ``date``, or store it as strings that include
    leftover header rows.
    """
    if "consultation_date" not in trend.columns:
        trend = trend.withColumnRenamed("date", "consultation_date")
    if dict(trend.dtypes)["consultation_date"] != "date":
        parsed_date = parse_strict_date(col("consultation_date").cast("string"))
        trend = trend.withColumn("consultation_date", parsed_date)
    return trend.dropna(subset="consultation_date")


def _parse_date(text: str) -> date | None:
    date_match = re.match(r"\d{4}-\d{2}-\d{2}", text.strip())
    try:
        return date.fromisoformat(date_match[0]) if date_match else None
    except ValueError:
        return None
