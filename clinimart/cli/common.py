"""Shared CLI helpers for opening stores, declaring options and printing results."""

import argparse
import inspect
import json
import re
import sys
from collections.abc import Callable, Iterable
from dataclasses import asdict, is_dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from clinimart.operators.paging import Page
from clinimart.sources.addresses import open_source
from clinimart.sources.deliveries import FORMAT_OPTIONS, LINE_ENDS, Delivery
from clinimart.sources.folder import ParquetFolder, register_tables
from clinimart.sources.schemas import TABLE_COLUMNS
from clinimart.sources.store import TableStore
from clinimart.sources.warehouse import Warehouse

Commands = argparse._SubParsersAction
Handler = Callable[[SparkSession, argparse.Namespace], object]


def add_command(
    commands: Commands, handler: Handler, *required: str
) -> argparse.ArgumentParser:
    """Register a subcommand and its required options, using the handler's name and docstring."""
    parser = commands.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    for option in required:
        parser.add_argument(option, required=True)
    parser.add_argument(
        "--output", help="write a resulting table whole to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=1000, help="otherwise print this many rows"
    )
    return parser


def add_delivery_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--path", required=True, help="the delivered file or folder")
    parser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    parser.add_argument(
        "--line-ends", choices=LINE_ENDS, help="of CSV files; default: detect them"
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV field holds a line break, so a large file can be read by many tasks",
    )
    parser.add_argument(
        "--option",
        nargs="+",
        type=name_and_value,
        default=[],
        help="NAME=VALUE for Spark's reader",
    )


def build_delivery(args: argparse.Namespace, schema: str) -> Delivery:
    """Build a Delivery from CLI arguments. ``schema`` is a DDL string or a known table name."""
    options = ({"multiLine": "false"} if args.single_line else {}) | dict(args.option)
    schema_ddl = TABLE_COLUMNS.get(schema, schema)
    return Delivery(args.path, args.format, schema_ddl, options, args.line_ends)


def validate_options(
    func: Callable,
    args: argparse.Namespace,
    names: Iterable[str],
    *positional_args: object,
) -> dict:
    """Return the supplied options, raising ValueError if they don't match ``func``'s signature."""
    options = {
        name: value for name in names if (value := getattr(args, name)) is not None
    }
    try:
        inspect.signature(func).bind(*positional_args, **options)
    except TypeError as error:
        raise ValueError(f"{args.name}: {error}") from None
    return options


def name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def page_of(text: str) -> Page:
    return Page(*map(int, text.split(",")))


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp or 'now' into a timezone-naive UTC datetime."""
    value = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def open_target(spark: SparkSession, address: str) -> TableStore:
    if address.startswith("jdbc:"):
        return open_source(spark, address)
    return open_warehouse(spark, address)


def open_warehouse(spark: SparkSession, database: str) -> Warehouse:
    """Open a catalog database for writing, creating it if it does not exist."""
    if not isinstance(open_source(spark, database), Warehouse):
        raise ValueError("expected the name of a catalog database, not a path or URL")
    return Warehouse.create(spark, database)


def open_for_sql(spark: SparkSession, address: str) -> Warehouse:
    source = open_source(spark, address)
    if isinstance(source, ParquetFolder):
        valid_names = [
            name for name in source.names() if re.fullmatch(r"\w+", name, re.ASCII)
        ]
        return register_tables(Warehouse.scratch(spark), source.path, valid_names)
    if not isinstance(source, Warehouse):
        raise ValueError("SQL runs over a catalog database or a folder")
    return source


def emit_result(result: object, args: argparse.Namespace) -> None:
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        json_col = to_json(struct("*"), {"ignoreNullFields": "false"})
        lines = result.limit(args.show + 1).select(json_col).collect()
        print(
            ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes),
            file=sys.stderr,
        )
        for (line,) in lines[: args.show]:
            print(line)
        if len(lines) > args.show:
            print("more rows follow; use --output to get them all", file=sys.stderr)
    elif result is not None:
        fields = asdict(result) if is_dataclass(result) else result
        print(json.dumps(fields, ensure_ascii=False, default=str))
