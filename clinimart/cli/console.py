"""Commands that run admin console reports against any source containing the console tables."""

import inspect
from argparse import BooleanOptionalAction, Namespace

from pyspark.sql import DataFrame, SparkSession

from clinimart.accounts import menus, roles, sessions, users
from clinimart.admin import activity, home
from clinimart.cli.common import (
    Commands,
    add_command,
    validate_options,
    name_and_value,
    page_of,
    utc_time,
)
from clinimart.collection import tasks
from clinimart.monitoring import datasources, metrics
from clinimart.operators.paging import list_latest_records
from clinimart.sources.addresses import open_source
from clinimart.sync.exporting import SERVING_PREFIX
from clinimart.sync.inspection import get_row_counts

HOME_TABLES = ("app_users", "audit_logs", "device_sessions")

# Report name -> (report function, *input tables).
CONSOLE_REPORTS = {
    "counters": (home.home_counters, *HOME_TABLES),
    "active-users-change": (activity.active_users_change, "audit_logs"),
    "daily-logins": (activity.daily_logins, "audit_logs"),
    "logins-by-period": (activity.logins_by_period, "audit_logs"),
    "active-users": (activity.estimated_active_users, "audit_logs"),
    "audit-feed": (activity.audit_feed, "audit_logs"),
    "user-summary": (users.user_summary, "app_users"),
    "search-users": (users.search_users, "app_users"),
    "recent-users": (users.recent_users, "app_users", "app_roles"),
    "primary-roles": (roles.primary_roles, "app_users", "app_roles"),
    "permissions": (roles.effective_permissions, "app_users", "app_roles"),
    "permission-audit": (roles.permission_audit, "app_users", "app_roles"),
    "menu-tree": (menus.menu_tree, "menus"),
    "menu-descendants": (menus.menu_descendants, "menus"),
    "visible-menus": (menus.visible_menus, "app_users", "app_roles", "menus"),
    "sessions": (sessions.enrich_sessions, "device_sessions"),
    "sessions-to-evict": (sessions.sessions_to_evict, "device_sessions"),
    "resource-usage": (metrics.resource_usage, "metric_samples"),
    "metric-history": (metrics.metric_history, "metric_samples"),
    "source-summary": (datasources.source_summary, "datasources"),
    "search-sources": (datasources.search_sources, "datasources"),
    "source-usage": (datasources.usage_stats, "datasource_usage"),
    "source-latency": (datasources.latency_quantiles, "datasource_usage"),
    "tasks": (tasks.task_list, "collection_tasks", "collection_runs"),
    "task-types": (
        tasks.registered_task_summary,
        "collection_tasks",
        "collection_runs",
    ),
    "task-summary": (tasks.task_summary, "collection_runs"),
    "run-details": (tasks.run_details, "collection_runs", "datasources", "app_users"),
}
OPTIONS = {
    **dict.fromkeys(["text", "keyword", "status", "tier", "period"], {}),
    **dict.fromkeys(["source_type", "task_type", "entity_kind"], {}),
    **dict.fromkeys(
        ["entity_id", "datasource_id", "days", "skip", "limit"], {"type": int}
    ),
    **dict.fromkeys(["required_permissions", "required_roles"], {"nargs": "+"}),
    "connected": {"action": BooleanOptionalAction},
    "logins": {"help": "a SQL condition for the log rows that count as logins"},
    "now": {"type": utc_time, "help": "default: the present"},
    "page": {"type": page_of, "metavar": "NUMBER[,SIZE]"},
}


def add_commands(commands: Commands) -> None:
    parser = add_command(commands, console, "--source")
    parser.add_argument("name", choices=CONSOLE_REPORTS)
    for name, kwargs in OPTIONS.items():
        parser.add_argument("--" + name.replace("_", "-"), **kwargs)

    parser = add_command(commands, home_page, "--source", "--database")
    parser.add_argument("--now", type=utc_time, default="now")

    parser = add_command(commands, newest, "--source", "--table")
    parser.add_argument("--time-column", default="created_at")
    parser.add_argument(
        "--equals", nargs="+", type=name_and_value, default=[], help="COLUMN=VALUE"
    )
    parser.add_argument(
        "--per", nargs="+", default=(), help="list each of these keys on its own"
    )
    parser.add_argument("--skip", type=int, default=0)
    parser.add_argument("--limit", type=int, default=100)


def console(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on accounts, logins, data sources, metrics or collection tasks."""
    report_func, *tables = CONSOLE_REPORTS[args.name]
    if "now" in inspect.signature(report_func).parameters:
        args.now = args.now or utc_time("now")
    options = validate_options(report_func, args, OPTIONS, *tables)
    return report_func(*map(open_source(spark, args.source).read, tables), **options)


def home_page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the home page from the console tables and a database of stored marts."""
    source = open_source(spark, args.source)
    marts = open_source(spark, args.database)
    row_counts = get_row_counts(marts, marts.matching(f"{SERVING_PREFIX}*"))
    return home.home_page(
        *map(source.read, HOME_TABLES), marts.read, row_counts, args.now
    )


def newest(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the latest records in a log, such as a task's runs; the first column breaks ties."""
    df = open_source(spark, args.source).read(args.table)
    filters = dict(args.equals)
    return list_latest_records(
        df, df.columns[0], args.time_column, args.per, filters, args.skip, args.limit
    )
