"""Predefined sync jobs over a directory of tables, each writing to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clinimart.defaults import SNAPSHOT_DT
from clinimart.sources.folder import ParquetFolder, register_tables, load_table
from clinimart.sources.warehouse import Warehouse
from clinimart.sync import exporting, importing, inspection

WAREHOUSE_TABLES = (
    "consultations",
    "doctors",
    "hospitals",
    "audit_logs",
    "device_sessions",
    "datasource_usage",
    "metric_samples",
    "collection_runs",
)

PATIENT_DOCTOR_PAIRS = f"""
    SELECT p.patient_id, p.doctor_id, d.doctor_name, p.consultation_count, p.last_loaded_at
    FROM (
        SELECT patient_id, doctor_id, count(DISTINCT consultation_id) AS consultation_count,
               max(loaded_at) AS last_loaded_at
        FROM consultations
        WHERE patient_id IS NOT NULL
        GROUP BY patient_id, doctor_id
    ) p
    JOIN doctors d ON d.doctor_id = p.doctor_id AND d.dt = '{SNAPSHOT_DT}'
    ORDER BY p.consultation_count DESC, p.patient_id, p.doctor_id"""

TYPED_CONSULTATION_COLUMNS = """
    consultation_id bigint, consultation_date date, treatment_cost decimal(10,2), whole_cost int,
    is_satisfied boolean, has_interactions boolean, wait_minutes bigint"""


def adhoc_sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = PATIENT_DOCTOR_PAIRS,
    limit: int = 100,
) -> DataFrame:
    """Query consultations and doctors; by default, list the most frequent patient-doctor pairs."""
    warehouse = register_tables(
        Warehouse.scratch(spark), data_dir, ["consultations", "doctors"]
    )
    return inspection.run_sql(warehouse, statement, limit)


def table_preview(
    spark: SparkSession, data_dir: str, table: str = "consultations"
) -> DataFrame:
    """Return up to 50 arbitrary rows of a table, preserving its schema."""
    return inspection.preview(ParquetFolder(spark, data_dir), table)


def table_snapshot_scan(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Return online doctors' prices for one snapshot, using filter pushdown and column pruning."""
    columns = ["doctor_id", "doctor_name", "department", "consultation_price"]
    return ParquetFolder(spark, data_dir).scan(
        "doctors", columns, "is_online = true", dt
    )


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row counts of the warehouse tables, and their total."""
    return inspection.census(ParquetFolder(spark, data_dir), WAREHOUSE_TABLES)


def export_clipped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audit log as truncated strings and read back the main columns."""
    serving = Warehouse.scratch(spark, "serving")
    exporting.export_clipped(ParquetFolder(spark, data_dir), "audit_logs", serving)
    return serving.read("ads_audit_logs").select(
        "export_id",
        "log_id",
        "user_id",
        "action_type",
        "description",
        "user_agent",
        "request_data",
        "created_at",
    )


def import_relational_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the usage log from March 2026 on; ``data_dir`` simulates the operational database."""
    return importing.import_table(
        ParquetFolder(spark, data_dir),
        "datasource_usage",
        Warehouse.scratch(spark),
        columns=[
            "usage_id",
            "datasource_id",
            "duration",
            "success",
            "error_message",
            "created_at",
        ],
        condition="created_at >= '2026-03-01 00:00:00'",
    )


def import_coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's string values into a typed table, quarantining rows that can't be cast."""
    warehouse = Warehouse.scratch(spark)
    warehouse.define(
        "typed_consultations", StructType.fromDDL(TYPED_CONSULTATION_COLUMNS)
    )
    raw_df = load_table(spark, data_dir, "consultations").select(
        "consultation_id",
        col("consultation_time").alias("consultation_date"),
        "treatment_cost",
        col("treatment_cost").alias("whole_cost"),
        "is_satisfied",
        col("interactions").alias("has_interactions"),
        "wait_minutes",
    )
    importing.import_typed(warehouse, "typed_consultations", raw_df)
    return warehouse.read("typed_consultations")
