"""Login activity from the audit log. Counts exclude null timestamps and rows after ``now``.

``logins`` is an optional SQL predicate that identifies login events.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    to_date,
    when,
)

from clinimart.arguments import validate_range, validate_choice, validate_choices
from clinimart.functions.audit import is_login_like, is_login_success
from clinimart.functions.dates import (
    age_label,
    between,
    explode_periods,
    start_of_day,
    timestamp_literal,
)
from clinimart.functions.measures import rounded_ratio, sum_columns
from clinimart.functions.sketches import id_sketch, hll_union_estimate
from clinimart.functions.text import equals_ignore_case, default_if_empty
from clinimart.operators.paging import list_latest_records
from clinimart.operators.ranking import top_n_per_key

ACTIVITY_PERIODS = ("day", "week", "month")
MAX_LIMIT = 90


def active_users_change(logs: DataFrame, now: datetime) -> DataFrame:
    """Count distinct users who logged in today and yesterday, with the percentage change."""
    yesterday = now.date() - timedelta(1)
    user_days = (
        logs.filter(
            is_login_success() & between("created_at", start_of_day(yesterday), now)
        )
        .select("user_id", (to_date("created_at") == now.date()).alias("is_today"))
        .distinct()
    )
    current = count_if("is_today")
    previous = count_if(~col("is_today"))
    pct_change = (
        when(previous > 0, rounded_ratio((current - previous) * 100, previous))
        .when(current > 0, 100)
        .otherwise(0)
    )
    return user_days.agg(
        current.alias("today_active"),
        previous.alias("yesterday_active"),
        pct_change.cast("double").alias("percentage_change"),
    )


def chart_days(period: str, limit: int) -> int:
    """Return the chart's lookback in days: ``limit`` days (max 90) or months (max one year)."""
    validate_range("limit", limit, 1)
    if validate_choice("period", period, ACTIVITY_PERIODS) == "month":
        return min(31 * limit, 365)
    return min(limit, MAX_LIMIT)


def daily_logins(
    logs: DataFrame,
    now: datetime,
    period: str = "week",
    limit: int = 30,
    logins: str | None = None,
) -> DataFrame:
    """Count logins and exact distinct users per calendar day, up to and including today."""
    days = chart_days(period, limit)
    return (
        _logins_per_user_day(
            logs, start_of_day(now.date() - timedelta(days - 1)), now, logins
        )
        .groupBy("activity_date")
        .agg(*sum_columns("login_count"), count("user_id").alias("active_users"))
        .orderBy("activity_date")
    )


def logins_by_period(
    logs: DataFrame,
    now: datetime,
    period: str | Sequence[str] = "day",
    limit: int = 30,
    logins: str | None = None,
) -> DataFrame:
    """Count logins and exact distinct users by day, week or month over the last ``limit`` days."""
    periods = validate_choices("period", period, ACTIVITY_PERIODS)
    since = now - timedelta(validate_range("limit", limit, 1, MAX_LIMIT))
    period_counts = (
        _logins_per_user_day(logs, since, now, logins)
        .select(explode_periods("activity_date", periods), "user_id", "login_count")
        .groupBy("period", "period_start")
        .agg(
            *sum_columns("login_count"), count_distinct("user_id").alias("active_users")
        )
    )
    latest_periods = top_n_per_key(
        period_counts, ["period"], [desc("period_start")], limit
    )
    return latest_periods.drop("ranking").sortWithinPartitions("period", "period_start")


def estimated_active_users(logs: DataFrame, logins: str | None = None) -> DataFrame:
    """Estimate daily, weekly and monthly active users over the full history (about 1% error).

    Only one HLL sketch per day and task is shuffled; weeks and months merge the daily sketches.
    """
    daily_sketches = (
        logs.dropna(subset=["user_id", "created_at"])
        .filter(is_login_like(logins))
        .groupBy(to_date("created_at").alias("day"))
        .agg(count("*").alias("login_count"), id_sketch("user_id").alias("users"))
    )
    return (
        daily_sketches.select(
            explode_periods("day", ACTIVITY_PERIODS), "login_count", "users"
        )
        .groupBy("period", "period_start")
        .agg(
            *sum_columns("login_count"),
            hll_union_estimate("users").alias("active_users")
        )
    )


def audit_feed(
    logs: DataFrame,
    now: datetime,
    status: str | None = None,
    limit: int = 20,
    ages_in_minutes: bool = True,
) -> DataFrame:
    """Format the latest audit entries, optionally filtered by status. Null timestamps sort last."""
    filtered_logs = logs.filter(
        col("created_at").isNull() | (col("created_at") <= timestamp_literal(now))
    )
    if status:
        filtered_logs = filtered_logs.filter(equals_ignore_case("status", status))
    return list_latest_records(filtered_logs, "log_id", limit=limit).select(
        lit(status or "all").alias("feed"),
        "list_position",
        "log_id",
        default_if_empty("username", "系统").alias("username"),
        "action_type",
        default_if_empty("description", col("action_type")).alias("description"),
        default_if_empty("ip_address", "未知").alias("ip_address"),
        default_if_empty("status", "info").alias("status"),
        age_label("created_at", now, ages_in_minutes).alias("age_label"),
    )


def _logins_per_user_day(
    logs: DataFrame, since: datetime, now: datetime, logins: str | None
) -> DataFrame:
    return (
        logs.filter(between("created_at", since, now) & is_login_like(logins))
        .groupBy(to_date("created_at").alias("activity_date"), "user_id")
        .agg(count("*").alias("login_count"))
    )
