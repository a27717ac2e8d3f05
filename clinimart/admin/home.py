"""Metrics and chart data for the admin home page."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    nullifzero,
    struct,
    when,
)

from clinimart.admin.activity import daily_logins
from clinimart.functions.audit import is_alert, is_login_like
from clinimart.functions.dates import (
    between,
    start_of_day,
    timestamp_literal,
    within_last,
)
from clinimart.functions.measures import zero_if_null
from clinimart.marts import tables
from clinimart.operators.ranking import top_n
from clinimart.operators.snapshots import select_snapshot
from clinimart.operators.totals import cross_join_summaries, stack
from clinimart.reports.dashboard import (
    Chart,
    MartReader,
    build_bar_points,
    overview_wide,
    build_trend_points,
)
from clinimart.reports.departments import department_distribution

ALERT_WINDOW = timedelta(days=7)
RECENT_LOGIN_WINDOW = timedelta(minutes=45)
LOGIN_TREND_DAYS = 14
TOP_DISEASES = Chart(tables.DISEASE_ANALYSIS, "disease_name", "consultation_count", 10)


def home_counters(
    users: DataFrame,
    logs: DataFrame,
    sessions: DataFrame,
    now: datetime,
    logins: str | None = None,
) -> DataFrame:
    """Count total, active-today and online users and the week's alerts, scanning each table once.

    If a count is zero, active-today users fall back to the accounts' last login times, and online
    users to recent logins. ``logins`` is an optional SQL predicate that identifies login events.
    """
    today_start = start_of_day(now.date())
    user_counts = users.filter(~col("is_deleted")).agg(
        count("*").alias("total_users"),
        count_if(between("last_login", today_start, now)).alias("last_login_today"),
    )
    login_time = when(
        is_login_like(logins) & col("user_id").isNotNull(), col("created_at")
    )
    log_counts = (
        logs.filter(within_last("created_at", ALERT_WINDOW, now))
        .groupBy("user_id")
        .agg(F.max(login_time).alias("last_seen"), count_if(is_alert()).alias("alerts"))
        .agg(
            count_if(between("last_seen", today_start, now)).alias("seen_today"),
            count_if(within_last("last_seen", RECENT_LOGIN_WINDOW, now)).alias(
                "seen_just_now"
            ),
            zero_if_null(F.sum("alerts")).alias("system_alerts"),
        )
    )
    is_unexpired = col("expired_at").isNull() | (
        col("expired_at") > timestamp_literal(now)
    )
    online_counts = sessions.filter(col("is_active") & is_unexpired).agg(
        count_distinct("user_id").alias("in_session")
    )
    return cross_join_summaries(user_counts, log_counts, online_counts).select(
        "total_users",
        coalesce(nullifzero("seen_today"), "last_login_today").alias("active_today"),
        coalesce(nullifzero("in_session"), "seen_just_now").alias("online_users"),
        "system_alerts",
    )


def home_page(
    users: DataFrame,
    logs: DataFrame,
    sessions: DataFrame,
    read_mart: MartReader,
    row_counts: DataFrame,
    now: datetime,
) -> DataFrame:
    """Build the page as (section, list_position, label, amount) from the latest mart snapshots.

    ``row_counts`` has a ``row_count`` for each table included in the total record count.
    """

    def read_latest_snapshot(mart: str) -> DataFrame:
        return select_snapshot(read_mart(mart)).drop("dt")

    logins = daily_logins(logs.dropna(subset="user_id"), now, "day", LOGIN_TREND_DAYS)
    sections = {
        "counters": _unpivot_summary(home_counters(users, logs, sessions, now)),
        "storage": _unpivot_summary(
            row_counts.agg(zero_if_null(F.sum("row_count")).alias("total_records"))
        ),
        "indicators": _unpivot_summary(
            overview_wide(read_latest_snapshot(tables.OVERVIEW))
        ),
        "consultation_trend": build_trend_points(
            read_latest_snapshot(tables.CONSULTATION_TREND)
        ),
        "login_trend": _to_chart_points(
            top_n(logins, ["activity_date"], LOGIN_TREND_DAYS),
            "activity_date",
            "active_users",
        ),
        "top_departments": _to_chart_points(
            department_distribution(read_latest_snapshot(tables.DEPARTMENT_SERVICE)),
            "department",
            "consultation_count",
        ),
        "top_diseases": build_bar_points(
            read_latest_snapshot(TOP_DISEASES.mart), TOP_DISEASES
        ),
    }
    position = col("ranking").cast("long").alias("list_position")
    return stack(
        points.select(lit(section).alias("section"), position, "label", "amount")
        for section, points in sections.items()
    )


def _unpivot_summary(summary: DataFrame) -> DataFrame:
    """Unpivot a single-row summary into (ranking, label, amount) rows, ranked by column order."""
    points = [
        struct(
            lit(position).alias("ranking"),
            lit(name).alias("label"),
            col(name).alias("amount"),
        )
        for position, name in enumerate(summary.columns, 1)
    ]
    return summary.select(inline(array(*points)))


def _to_chart_points(ranked: DataFrame, label_col: str, amount_col: str) -> DataFrame:
    return ranked.withColumns(
        {"label": col(label_col).cast("string"), "amount": col(amount_col)}
    )
