"""Commands that build the warehouse."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from clinimart.cli.common import (
    Commands,
    add_command,
    add_delivery_options,
    build_delivery,
    open_target,
    open_warehouse,
    utc_time,
)
from clinimart.collection.cleaning import store_cleaned
from clinimart.marts.tables import (
    BUILDERS,
    SERVICE_SUMMARIES,
    store_mart,
    store_summaries,
)
from clinimart.plans import mart_refresh, trend_refresh
from clinimart.plans.daily_run import DailyRun
from clinimart.plans.overview_job import run_overview_job
from clinimart.sources.addresses import open_source


def add_commands(commands: Commands) -> None:
    parser = add_command(commands, refresh_marts, "--source", "--warehouse", "--dt")
    parser.add_argument("--run-time", type=utc_time, default="now")
    parser.add_argument(
        "--no-copies", action="store_true", help="each consultation occurs once"
    )

    parser = add_command(commands, build_mart, "--source", "--warehouse", "--dt")
    parser.add_argument("mart", choices=[SERVICE_SUMMARIES, *BUILDERS])

    parser = add_command(commands, publish_overview, "--warehouse", "--target", "--dt")
    parser.add_argument("--run-time", type=utc_time, default="now")

    add_command(commands, refresh_trend, "--source", "--warehouse", "--dt")
    add_command(commands, clean, "--source", "--warehouse")

    parser = add_command(
        commands, daily_run, "--source", "--warehouse", "--target", "--dt"
    )
    add_delivery_options(parser)
    parser.add_argument(
        "--from-start", action="store_true", help="don't resume a stopped run"
    )


def refresh_marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild one snapshot of all twelve report marts."""
    source = open_source(spark, args.source)
    warehouse = open_warehouse(spark, args.warehouse)
    return mart_refresh.refresh_marts(
        source, warehouse, args.dt, args.run_time, not args.no_copies
    )


def build_mart(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild one snapshot of a single mart."""
    snapshot = mart_refresh.load_validated_snapshot(
        open_source(spark, args.source), args.dt
    )
    warehouse = open_warehouse(spark, args.warehouse)
    if args.mart == SERVICE_SUMMARIES:
        mart_df = store_summaries(warehouse, snapshot)
    else:
        mart_df = store_mart(warehouse, snapshot, args.mart)
    return {"mart_name": args.mart, "row_count": mart_df.count()}


def publish_overview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store and publish the overview KPIs computed from a snapshot's service summaries."""
    warehouse = open_warehouse(spark, args.warehouse)
    serving = open_target(spark, args.target)
    return run_overview_job(warehouse, serving, args.dt, args.run_time)


def refresh_trend(spark: SparkSession, args: Namespace) -> None:
    """Merge one day's load into the current trend; --dt all merges every load."""
    feed_df = open_source(spark, args.source).read("consultations")
    warehouse = open_warehouse(spark, args.warehouse)
    if args.dt == "all":
        trend_refresh.merge_loads(warehouse, feed_df)
    else:
        trend_refresh.merge_load(warehouse, feed_df, args.dt)


def clean(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the cleaned consultation detail table."""
    feed_df = open_source(spark, args.source).read("consultations")
    return {
        "row_count": store_cleaned(
            open_warehouse(spark, args.warehouse), feed_df
        ).count()
    }


def daily_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the daily pipeline, from consultation files to the published hospital mart."""
    return DailyRun(
        feed=build_delivery(args, "consultations"),
        register=open_source(spark, args.source),
        warehouse=open_warehouse(spark, args.warehouse),
        serving=open_target(spark, args.target),
        dt=args.dt,
    ).run(args.from_start)
