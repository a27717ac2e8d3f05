"""Predefined admin console reports over a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clinimart.admin import activity, home
from clinimart.defaults import NOW
from clinimart.marts import tables
from clinimart.marts.diseases import DISEASE
from clinimart.marts.overview import overview_indicators, service_summaries
from clinimart.marts.snapshot import BASE_TABLES, Snapshot
from clinimart.marts.trends import TREND_KEYS
from clinimart.operators.totals import stack
from clinimart.sources.folder import ParquetFolder, load_table
from clinimart.sync.inspection import get_row_counts

CONSOLE_TABLES = ("app_users", "audit_logs", "device_sessions")


def admin_home_page(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return all home page metrics. The total record count covers the six source tables."""
    snapshot = Snapshot.load(spark, data_dir).shared(TREND_KEYS, DISEASE)

    def read_mart(mart: str) -> DataFrame:
        if mart == tables.OVERVIEW:
            return overview_indicators(service_summaries(snapshot), now)
        return tables.make_unranked_mart_reader(snapshot)(mart)

    console_dfs = [load_table(spark, data_dir, table) for table in CONSOLE_TABLES]
    row_counts = get_row_counts(
        ParquetFolder(spark, data_dir), [*BASE_TABLES, *CONSOLE_TABLES]
    )
    return home.home_page(*console_dfs, read_mart, row_counts, now)


def admin_home_counters(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count total users, today's active users, online users and recent alerts."""
    return home.home_counters(
        *[load_table(spark, data_dir, name) for name in CONSOLE_TABLES], now
    )


def active_users_change(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compare today's active user count with yesterday's."""
    return activity.active_users_change(load_table(spark, data_dir, "audit_logs"), now)


def login_activity_daily(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count daily logins and active users over the last year."""
    return activity.daily_logins(
        load_table(spark, data_dir, "audit_logs"), now, "month", 12
    )


def login_activity_by_period(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count logins and active users over the last 30 days by day, week and month."""
    logs_df = load_table(spark, data_dir, "audit_logs")
    return activity.logins_by_period(logs_df, now, activity.ACTIVITY_PERIODS)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users over the full history."""
    return activity.estimated_active_users(load_table(spark, data_dir, "audit_logs"))


def audit_feed(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the union of the latest audit entries and the latest failed entries."""
    logs_df = load_table(spark, data_dir, "audit_logs")
    return stack(
        activity.audit_feed(logs_df, now, status) for status in (None, "failed")
    )
