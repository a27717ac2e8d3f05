"""Command-line interface with one subcommand per job, for interactive and scheduled runs."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from clinimart.cli import (
    accounts,
    collecting,
    console,
    models,
    moving,
    reading,
    warehouse_jobs,
)
from clinimart.cli.common import emit_result
from clinimart.session import build_session, clearing_scratch

DESCRIPTION = """\
Warehouse jobs, reports and log analytics for an online consultation service.

Wherever a command takes a source, target or database, it accepts
  a name       a database in the Spark catalog, such as 'marts'
  a path       a read-only folder of <table>.parquet files, such as './tables'
  a JDBC URL   a relational database, optionally ending in '#schema'
"""


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clinimart",
        description=DESCRIPTION,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for module in (
        warehouse_jobs,
        reading,
        console,
        moving,
        collecting,
        accounts,
        models,
    ):
        module.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    return run_command(build_parser().parse_args(argv), spark)


def run_command(args: argparse.Namespace, spark: SparkSession | None = None) -> int:
    """Run one command, print its result as JSON lines, and return the exit status."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("clinimart").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with clearing_scratch():
            emit_result(args.run(spark, args), args)
    except (ValueError, LookupError, RuntimeError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
