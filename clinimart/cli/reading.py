"""Commands for reports, SQL queries and table inspection; read-only by default."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from clinimart.cli.common import (
    Commands,
    add_command,
    validate_options,
    name_and_value,
    open_for_sql,
    open_warehouse,
    page_of,
    utc_time,
)
from clinimart.marts import tables
from clinimart.reports import (
    dashboard,
    departments,
    diseases,
    rankings,
    regions,
    trends,
)
from clinimart.sources.addresses import open_source
from clinimart.sync import inspection
from clinimart.sync.exporting import SERVING_PREFIX
from clinimart.sync.reconciling import reconcile_pairs

QUERY_PACKAGES = (
    "plans",
    "marts",
    "reports",
    "sync",
    "collection",
    "admin",
    "monitoring",
    "accounts",
    "security",
    "models",
)

# Report name -> (report function, input mart). None means the report selects its own marts.
REPORTS = {
    "overview": (dashboard.overview_wide, tables.OVERVIEW),
    "charts": (dashboard.chart_series, None),
    "chart-table": (dashboard.chart_table, None),
    "trend": (trends.consultation_trend, tables.CONSULTATION_TREND),
    "daily-totals": (trends.daily_totals, tables.CONSULTATION_TREND),
    "departments": (departments.department_service, tables.DEPARTMENT_SERVICE),
    "department-satisfaction": (
        departments.department_satisfaction,
        tables.DEPARTMENT_SERVICE,
    ),
    "department-distribution": (
        departments.department_distribution,
        tables.DEPARTMENT_SERVICE,
    ),
    "department-radar": (departments.radar_scores, tables.DEPARTMENT_PROFILE),
    "hospitals": (rankings.hospital_ranking, tables.HOSPITAL_RANKING),
    "top-rated-hospitals": (rankings.top_rated_hospitals, tables.HOSPITAL_RANKING),
    "hospital-levels": (rankings.hospital_levels, tables.HOSPITAL_LEVEL),
    "doctors": (rankings.doctor_ranking, tables.DOCTOR_RANKING),
    "doctors-by-title": (rankings.doctors_by_title, tables.DOCTOR_RANKING),
    "doctor-titles": (rankings.doctor_titles, tables.DOCTOR_TITLE),
    "price-ranges": (rankings.price_ranges, tables.PRICE_RANGE),
    "satisfaction": (rankings.satisfaction_levels, tables.SATISFACTION),
    "regions": (regions.region_resources, tables.REGION_RESOURCE),
    "cities": (regions.city_comparison, tables.CITY_COMPARISON),
    "city": (regions.city_detail, tables.CITY_COMPARISON),
    "diseases": (diseases.disease_ranking, tables.DISEASE_ANALYSIS),
    "disease-breakdown": (diseases.disease_breakdown, tables.DISEASE_ANALYSIS),
}
TEXT_OPTIONS = (
    "dt",
    "period",
    "start",
    "end",
    "chart",
    "department",
    "rank_type",
    "title",
    "city",
    "category",
)


def add_commands(commands: Commands) -> None:
    parser = add_command(commands, report, "--database")
    parser.add_argument("name", choices=REPORTS)
    for option in TEXT_OPTIONS:
        parser.add_argument("--" + option.replace("_", "-"))
    parser.add_argument("--limit", type=int)
    parser.add_argument("--page", type=page_of, metavar="NUMBER[,SIZE]")
    parser.add_argument("--repair", action="store_const", const=True)

    parser = add_command(commands, query, "--data-dir")
    parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    parser.add_argument("--dt")
    parser.add_argument("--now", type=utc_time)
    parser.add_argument("--limit", type=int)

    parser = add_command(commands, sql, "--database")
    parser.add_argument("statement")
    parser.add_argument("--limit", type=int, default=100)
    parser.add_argument(
        "--allow-writes", action="store_true", help="in a catalog database only"
    )

    parser = add_command(commands, preview, "--source", "--table")
    parser.add_argument("--limit", type=int, default=50)

    add_command(commands, census, "--source").add_argument("--pattern", default="*")
    add_command(commands, unused_versions, "--warehouse")

    parser = add_command(commands, reconcile, "--source", "--target")
    parser.add_argument("--tables", nargs="+", help="default: all")
    parser.add_argument("--prefix", default=SERVING_PREFIX, help="as given to export")
    parser.add_argument(
        "--pairs", nargs="+", type=name_and_value, default=[], help="SOURCE=COPY"
    )
    parser.add_argument(
        "--counts-only", action="store_true", help="don't compare the contents"
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"clinimart.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a dashboard report on stored marts."""
    report_func, mart = REPORTS[args.name]
    marts = open_source(spark, args.database)
    options = validate_options(
        report_func, args, [*TEXT_OPTIONS, "limit", "page", "repair"], mart
    )
    return report_func(marts.read(mart) if mart else marts.read, **options)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a directory of Parquet tables."""
    query_func = discover_queries()[args.name]
    options = validate_options(
        query_func, args, ["dt", "now", "limit"], spark, args.data_dir
    )
    return query_func(spark, args.data_dir, **options)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement and show the first rows of the result."""
    warehouse = (open_warehouse if args.allow_writes else open_for_sql)(
        spark, args.database
    )
    return inspection.run_sql(warehouse, args.statement, args.limit, args.allow_writes)


def preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a table's schema and sample rows."""
    return inspection.preview(open_source(spark, args.source), args.table, args.limit)


def census(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows in each table whose name matches a pattern."""
    return inspection.census(open_source(spark, args.source), pattern=args.pattern)


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare tables with their exported copies, row by row."""
    source = open_source(spark, args.source)
    target = open_source(spark, args.target)
    table_pairs = dict(args.pairs)
    compare_content = not args.counts_only
    return reconcile_pairs(
        source, target, args.prefix, table_pairs, args.tables, compare_content
    )


def unused_versions(spark: SparkSession, args: Namespace) -> dict:
    """List the directories of superseded table versions in a database."""
    warehouse = open_warehouse(spark, args.warehouse)
    unused_paths = {
        table: warehouse.unused_versions(table) for table in warehouse.names()
    }
    return {table: paths for table, paths in unused_paths.items() if paths}
