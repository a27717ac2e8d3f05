"""Split a load into accepted and rejected rows and reconcile the row counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import DecimalType

from clinimart.arguments import validate_choices
from clinimart.functions.conversions import parse_decimal
from clinimart.functions.dates import parse_strict_date
from clinimart.functions.names import named
from clinimart.operators.totals import stack
from clinimart.session import enable_concurrent_writers
from clinimart.sources.warehouse import Warehouse

REJECT_REASON_COLUMN = "reject_reason"
OUTCOME_COLUMN = "load_outcome"
RUN_NUMBER_COLUMN = "run_number"
FEED_REJECT_REASONS = ("bad_time", "no_doctor", "bad_cost")


@dataclass(frozen=True)
class LoadCounts:
    accepted: int = 0
    rejected: int = 0
    filtered: int = 0


def get_validation_rules(
    reasons: str | Sequence[str] = FEED_REJECT_REASONS,
) -> dict[str, Column]:
    """Map each selected consultation reject reason to the condition that triggers it."""
    cost = col("treatment_cost")
    rules = {
        "bad_time": parse_strict_date("consultation_time").isNull(),
        "no_doctor": col("doctor_id").isNull(),
        "bad_cost": cost.isNotNull() & parse_decimal(cost, DecimalType(10, 2)).isNull(),
    }
    return {
        reason: rules[reason] for reason in validate_choices("reason", reasons, rules)
    }


def quarantine_table_name(table: str) -> str:
    return f"{table}_rejected"


def write_with_quarantine(
    warehouse: Warehouse,
    table: str,
    run_number: int,
    df: DataFrame,
    wanted: Column,
    accepted_columns: Sequence[str],
    rejected_columns: Sequence[str],
) -> LoadCounts:
    """Write rows matching ``wanted`` as one run of ``table``, quarantining rejected rows.

    The input is parsed and written once, partitioned by outcome. The accepted and rejected
    directories are then attached as partitions of the two tables. Filtered rows are written as
    nulls, which takes negligible space and lets all three counts come from the written files.
    """
    outcome = when(
        wanted,
        when(col(REJECT_REASON_COLUMN).isNull(), "accepted").otherwise("rejected"),
    )
    columns_by_outcome = {
        "accepted": [*accepted_columns],
        "rejected": [*rejected_columns, REJECT_REASON_COLUMN],
    }

    def nullify_if_unused(name: str) -> Column:
        outcomes = [
            label for label, columns in columns_by_outcome.items() if name in columns
        ]
        return when(col(OUTCOME_COLUMN).isin(outcomes), named(name)).alias(name)

    enable_concurrent_writers(df.sparkSession)
    output_dir = warehouse.new_folder(table)
    labelled_df = df.withColumn(OUTCOME_COLUMN, outcome.otherwise("filtered"))
    labelled_df.select(
        OUTCOME_COLUMN, *map(nullify_if_unused, df.columns)
    ).write.parquet(output_dir, partitionBy=OUTCOME_COLUMN)
    for label, target_table in (
        ("rejected", quarantine_table_name(table)),
        ("accepted", table),
    ):
        schema = df.select([named(name) for name in columns_by_outcome[label]]).schema
        path = f"{output_dir}/{OUTCOME_COLUMN}={label}"
        warehouse.attach_partition(
            target_table, schema, path, run_number, RUN_NUMBER_COLUMN
        )
    written_df = warehouse.spark.read.schema(f"{OUTCOME_COLUMN} string").parquet(
        output_dir
    )
    return LoadCounts(**dict(written_df.groupBy(OUTCOME_COLUMN).count().collect()))


def reconcile_load_counts(
    warehouse: Warehouse, table: str, reasons: Sequence[str], group_by: str = "dt"
) -> DataFrame:
    """Count total, accepted and rejected rows per load across a table and its quarantine table."""
    accepted_df = warehouse.read(table).select(group_by)
    rejected_df = warehouse.read(quarantine_table_name(table)).select(
        group_by, REJECT_REASON_COLUMN
    )
    return (
        stack([accepted_df, rejected_df])
        .groupBy(group_by)
        .agg(
            count("*").alias("total_records"),
            count_if(col(REJECT_REASON_COLUMN).isNull()).alias("success_records"),
            count(REJECT_REASON_COLUMN).alias("failed_records"),
            *[
                count_if(col(REJECT_REASON_COLUMN) == reason).alias(reason)
                for reason in reasons
            ],
        )
    )
