"""Commands that maintain the warehouse's account tables."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from clinimart.accounts import roles, sessions, users
from clinimart.cli.common import Commands, add_command, open_target, open_warehouse
from clinimart.sources.addresses import open_source


def add_commands(commands: Commands) -> None:
    add_command(commands, merge_last_login, "--source", "--warehouse")
    parser = add_command(commands, apply_logins, "--source", "--warehouse")
    parser.add_argument("--day", required=True, type=date.fromisoformat)
    add_command(commands, backfill_roles, "--source", "--warehouse")
    add_command(commands, export_masked_users, "--source", "--target")


def merge_last_login(spark: SparkSession, args: Namespace) -> dict:
    """Update each warehouse account's last login time from the source audit log."""
    source = open_source(spark, args.source)
    warehouse = open_warehouse(spark, args.warehouse)
    if not warehouse.exists("app_users"):
        warehouse.swap("app_users", source.read("app_users"))
    merged_df = users.merge_last_login(warehouse, source.read("audit_logs"))
    return {"changed_users": merged_df.filter("changed").count()}


def apply_logins(spark: SparkSession, args: Namespace) -> dict:
    """Apply a day's logins to the warehouse session state and count late-arriving logins."""
    source = open_source(spark, args.source)
    warehouse = open_warehouse(spark, args.warehouse)
    if not warehouse.exists(sessions.SESSION_STATE):
        sessions.store_sessions(warehouse, source.read("device_sessions"))
    logs_df = source.read("audit_logs")
    state_df = sessions.apply_logins(warehouse, logs_df, args.day)
    return {
        "active_sessions": state_df.filter("is_active").count(),
        "late_logins": sessions.late_logins(warehouse, logs_df, args.day).count(),
    }


def backfill_roles(spark: SparkSession, args: Namespace) -> dict:
    """Assign a default role to every user without one."""
    source = open_source(spark, args.source)
    warehouse = open_warehouse(spark, args.warehouse)
    assignments_df = roles.backfill_roles(
        warehouse, source.read("app_users"), source.read("app_roles")
    )
    return {"default_assignments": assignments_df.filter("added").count()}


def export_masked_users(spark: SparkSession, args: Namespace) -> dict:
    """Export user accounts with PII columns masked."""
    users_df = open_source(spark, args.source).read("app_users")
    return {
        "row_count": users.export_masked(
            users_df, open_target(spark, args.target)
        ).count()
    }
