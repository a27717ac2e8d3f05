"""Mart table names and helpers for building and writing their snapshot partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clinimart.arguments import validate_snapshot_date
from clinimart.marts import (
    costs,
    departments,
    diseases,
    doctors,
    hospitals,
    overview,
    trends,
)
from clinimart.marts.snapshot import Snapshot
from clinimart.sources.warehouse import Warehouse

SERVICE_SUMMARIES = "dws_service"
OVERVIEW = "ads_overview"
CITY_COMPARISON = "ads_city_medical_comparison"
CONSULTATION_TREND = "ads_consultation_trend"
DEPARTMENT_SERVICE = "ads_department_service_analysis"
DISEASE_ANALYSIS = "ads_disease_analysis"
DOCTOR_RANKING = "ads_doctor_ranking"
DOCTOR_TITLE = "ads_doctor_title_analysis"
HOSPITAL_LEVEL = "ads_hospital_level_analysis"
HOSPITAL_RANKING = "ads_hospital_ranking"
PRICE_RANGE = "ads_price_range_analysis"
REGION_RESOURCE = "ads_region_medical_resource"
SATISFACTION = "ads_satisfaction_analysis"
DEPARTMENT_PROFILE = "ads_department_profile"
DEPARTMENT_WAITING = "ads_department_waiting"
PATIENT_TREND = "ads_patient_trend"
TREATMENT_COST = "ads_treatment_cost"

Builder = Callable[[Snapshot], DataFrame]

# The nightly refresh rebuilds these marts and the overview.
REPORT_MARTS: dict[str, Builder] = {
    DISEASE_ANALYSIS: diseases.disease_analysis,
    HOSPITAL_RANKING: hospitals.hospital_ranking,
    HOSPITAL_LEVEL: hospitals.hospital_level,
    CITY_COMPARISON: hospitals.city_comparison,
    REGION_RESOURCE: hospitals.region_resource,
    DOCTOR_RANKING: doctors.doctor_ranking,
    DOCTOR_TITLE: doctors.doctor_title,
    PRICE_RANGE: doctors.price_range,
    SATISFACTION: doctors.satisfaction,
    DEPARTMENT_SERVICE: departments.department_service,
    CONSULTATION_TREND: trends.consultation_trend,
}
BUILDERS: dict[str, Builder] = {
    **REPORT_MARTS,
    DEPARTMENT_PROFILE: departments.department_profile,
    DEPARTMENT_WAITING: departments.department_waiting,
    PATIENT_TREND: trends.patient_trend,
    TREATMENT_COST: costs.treatment_cost,
}


def store_mart(warehouse: Warehouse, snapshot: Snapshot, mart: str) -> DataFrame:
    """Build a mart, overwrite its partition for the snapshot date, and return the stored rows."""
    dt = validate_snapshot_date(snapshot.dt)
    return warehouse.overwrite_partition(mart, BUILDERS[mart](snapshot), dt)


def store_summaries(warehouse: Warehouse, snapshot: Snapshot) -> DataFrame:
    """Store the summaries like :func:`store_mart`, subpartitioned so each can be read separately."""
    dt = validate_snapshot_date(snapshot.dt)
    summaries = overview.service_summaries(snapshot)
    return warehouse.overwrite_partition(
        SERVICE_SUMMARIES, summaries, dt, then_by=["summary"]
    )


def make_unranked_mart_reader(snapshot: Snapshot) -> Callable[[str], DataFrame]:
    """Return a function that builds a mart by name, without global rankings or shares.

    Intended for reports on a snapshot that isn't materialized. The plans stay lazy, so Spark
    prunes the joins and columns that a report doesn't use.
    """
    builders = {
        **BUILDERS,
        DISEASE_ANALYSIS: diseases.disease_volume,
        DOCTOR_TITLE: doctors.doctor_title_figures,
        HOSPITAL_LEVEL: hospitals.hospital_level_figures,
        HOSPITAL_RANKING: hospitals.hospital_figures,
    }
    return lambda mart: builders[mart](snapshot)
