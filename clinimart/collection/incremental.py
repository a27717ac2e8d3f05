"""Incremental ingestion based on a high watermark."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clinimart.collection.run_log import Run, recorded_run, read_run_log
from clinimart.collection.validation import (
    REJECT_REASON_COLUMN,
    RUN_NUMBER_COLUMN,
    LoadCounts,
    quarantine_table_name,
)
from clinimart.functions.measures import zero_if_null
from clinimart.functions.names import named
from clinimart.operators.conforming import conform_to_schema, first_unconvertible_column
from clinimart.session import staged
from clinimart.sources.warehouse import Warehouse

# A DataFrame, or a reader that takes a predicate so a database read partitions only matching rows.
Source = DataFrame | Callable[[Column], DataFrame]


def collect_increment(
    warehouse: Warehouse, source: Source, field: str, table: str
) -> Run:
    """Append source rows whose ``field`` exceeds the stored watermark, then advance it."""
    with recorded_run(warehouse, table, {"incremental_field": field}) as run:
        write_increment(warehouse, source, field, table, run)
    return run


def write_increment(
    warehouse: Warehouse, source: Source, field: str, table: str, run: Run
) -> None:
    """Write a run's rows idempotently, without updating the run log.

    The watermark is compared as a literal of the field's type to allow predicate pushdown.
    The new watermark comes from the written rows, so rows that arrive mid-run aren't skipped.
    The first non-empty run is a full load. After that, new rows with a null ``field`` can't be
    distinguished from those already loaded, so later runs skip all such rows and only count them.
    """
    read_source = source.where if isinstance(source, DataFrame) else source
    watermark_col = named(field)
    if not run.earlier_records:
        increment_df = read_source(lit(True))
    else:
        null_field_df = read_source(watermark_col.isNull())
        run.passed_over = null_field_df.count()
        watermark = lit(run.mark).cast(null_field_df.schema[field].dataType)
        increment_df = read_source(
            watermark_col.isNotNull() if run.mark is None else watermark_col > watermark
        )
    written_df = _write_run(warehouse, increment_df, table, run.number)
    total_count, rejected_count, new_watermark = written_df.agg(
        count("*"), count(REJECT_REASON_COLUMN), F.max(watermark_col).cast("string")
    ).first()
    run.tally = LoadCounts(
        accepted=total_count - rejected_count, rejected=rejected_count
    )
    run.mark = run.mark if new_watermark is None else new_watermark


def _write_run(
    warehouse: Warehouse, df: DataFrame, table: str, run_number: int
) -> DataFrame:
    """Write a run using the target schema and return its rows with a reject reason column.

    Rows that fail type conversion are quarantined with the name of the offending column.
    """
    target_df = (
        warehouse.read(table).drop(RUN_NUMBER_COLUMN) if warehouse.exists(table) else df
    )
    if target_df.dtypes == df.dtypes:
        written_df = warehouse.overwrite_partition(
            table, df, run_number, RUN_NUMBER_COLUMN
        )
        return written_df.withColumn(REJECT_REASON_COLUMN, lit(None))
    reject_reason = first_unconvertible_column(df.schema, target_df.schema).cast(
        "string"
    )
    validated_df = staged(df.withColumn(REJECT_REASON_COLUMN, reject_reason))
    accepted_df = conform_to_schema(
        validated_df.filter(col(REJECT_REASON_COLUMN).isNull()).drop(
            REJECT_REASON_COLUMN
        ),
        target_df.schema,
    )
    for target_table, partition_df in (
        (table, accepted_df),
        (
            quarantine_table_name(table),
            validated_df.dropna(subset=REJECT_REASON_COLUMN),
        ),
    ):
        warehouse.overwrite_partition(
            target_table, partition_df, run_number, RUN_NUMBER_COLUMN
        )
    return validated_df


def increment_history(warehouse: Warehouse, field: str, table: str) -> DataFrame:
    """Return each completed run's watermarks, appended count and actual cumulative row count."""
    target_df = warehouse.read(table)
    cumulative_window = Window.partitionBy("task_name").orderBy(RUN_NUMBER_COLUMN)
    return (
        read_run_log(warehouse, table)
        .filter(col("status") == "completed")
        .join(target_df.groupBy(RUN_NUMBER_COLUMN).count(), RUN_NUMBER_COLUMN, "left")
        .select(
            RUN_NUMBER_COLUMN,
            col("mark_before").cast(target_df.schema[field].dataType),
            col("mark_after").cast(target_df.schema[field].dataType),
            col("success_records").alias("appended_rows"),
            F.sum(zero_if_null("count")).over(cumulative_window).alias("target_rows"),
        )
    )
