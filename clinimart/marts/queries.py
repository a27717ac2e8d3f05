"""Entry points for building marts from a directory of source tables.

Each function writes one snapshot of its mart to a new scratch warehouse and returns the stored data.
"""

from pyspark.sql import DataFrame, SparkSession

from clinimart.defaults import SNAPSHOT_DT
from clinimart.marts import tables
from clinimart.marts.snapshot import Snapshot
from clinimart.sources.warehouse import Warehouse


def build_service_summaries(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Count consultations per hospital, doctor, day, disease, city and department."""
    summaries = tables.store_summaries(
        Warehouse.scratch(spark), Snapshot.load(spark, data_dir, dt)
    )
    return summaries.select("summary", "member", "consultation_count", "dt")


def build_consultation_trend(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Compute volume, interactions and gender shares per day and consultation method."""
    return _build_mart(spark, data_dir, dt, tables.CONSULTATION_TREND)


def build_patient_trend(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Count first-time and returning patients per day."""
    return _build_mart(spark, data_dir, dt, tables.PATIENT_TREND)


def build_doctor_ranking(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """List each doctor with their hospital and consultation count."""
    return _build_mart(spark, data_dir, dt, tables.DOCTOR_RANKING)


def build_hospital_ranking(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Compute doctor and consultation counts, averages and rank per hospital."""
    return _build_mart(spark, data_dir, dt, tables.HOSPITAL_RANKING)


def build_disease_analysis(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Compute volume, share, rank, doctor and hospital counts, and top department per disease."""
    return _build_mart(spark, data_dir, dt, tables.DISEASE_ANALYSIS)


def build_department_service(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Compute counts, averages and the top hospital per department and city."""
    return _build_mart(spark, data_dir, dt, tables.DEPARTMENT_SERVICE)


def build_department_waiting(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Compute average wait time and patient satisfaction per department."""
    return _build_mart(spark, data_dir, dt, tables.DEPARTMENT_WAITING)


def build_region_resource(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Count hospitals, doctors and beds per province and city."""
    return _build_mart(spark, data_dir, dt, tables.REGION_RESOURCE)


def build_city_comparison(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Compute hospital, doctor and consultation counts, averages and the top hospital per city."""
    return _build_mart(spark, data_dir, dt, tables.CITY_COMPARISON)


def build_hospital_level(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Rank hospital levels by hospital count."""
    return _build_mart(spark, data_dir, dt, tables.HOSPITAL_LEVEL)


def build_doctor_title(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Rank titles by doctor count."""
    return _build_mart(spark, data_dir, dt, tables.DOCTOR_TITLE)


def build_price_range(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Rank price buckets by doctor count."""
    return _build_mart(spark, data_dir, dt, tables.PRICE_RANGE)


def build_satisfaction(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Rank star rating buckets by doctor count."""
    return _build_mart(spark, data_dir, dt, tables.SATISFACTION)


def build_treatment_cost(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Compute average treatment cost and patient satisfaction per disease, per city and overall."""
    return _build_mart(spark, data_dir, dt, tables.TREATMENT_COST)


def _build_mart(spark: SparkSession, data_dir: str, dt: str, mart: str) -> DataFrame:
    return tables.store_mart(
        Warehouse.scratch(spark), Snapshot.load(spark, data_dir, dt), mart
    )
