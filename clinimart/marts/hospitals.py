"""Hospital, city and region marts. Hospitals without doctors are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, when

from clinimart.functions.measures import zero_if_null, sum_columns
from clinimart.marts.measures import (
    STAFF_TOTAL_COLUMNS,
    order_by_measure_desc,
    ranked_shares,
    aggregate_staff_totals,
    top_hospital,
    with_staff_averages,
)
from clinimart.marts.snapshot import Snapshot
from clinimart.operators.ranking import with_row_number

# Maps each hospital_level prefix to its numeric tier.
TIERS = {"三级": 3, "二级": 2, "一级": 1}

VOLUME_AND_AVG_COLUMNS = (
    "doctor_count",
    "consultation_count",
    "avg_consultation_price",
    "avg_recommendation_star",
)


def hospital_figures(snapshot: Snapshot) -> DataFrame:
    """Return doctor and consultation counts, average price and average rating per hospital."""
    return with_staff_averages(_aggregate_hospital_totals(snapshot)).select(
        "hospital_id",
        "hospital_name",
        "hospital_level",
        "city",
        *VOLUME_AND_AVG_COLUMNS,
    )


def hospital_ranking(snapshot: Snapshot) -> DataFrame:
    """Return :func:`hospital_figures` with each hospital's rank by consultation count."""
    order = order_by_measure_desc("consultation_count", "hospital_id")
    return with_row_number(hospital_figures(snapshot), order)


def hospital_level_figures(snapshot: Snapshot) -> DataFrame:
    """Return the base :func:`hospital_level` metrics without shares and ranks."""
    totals = (
        _aggregate_hospital_totals(snapshot)
        .groupBy("hospital_level")
        .agg(count("*").alias("hospital_count"), *sum_columns(*STAFF_TOTAL_COLUMNS))
    )
    return with_staff_averages(totals).select(
        "hospital_level", "hospital_count", *VOLUME_AND_AVG_COLUMNS
    )


def hospital_level(snapshot: Snapshot) -> DataFrame:
    """Return counts and averages per hospital level, ranked by share of all hospitals."""
    metrics = hospital_level_figures(snapshot)
    return ranked_shares(
        metrics, ["hospital_level"], "hospital_count", "hospital_ratio"
    ).select(
        "hospital_level",
        "hospital_count",
        "hospital_ratio",
        "doctor_count",
        "consultation_count",
        (col("doctor_count") / col("hospital_count")).alias("avg_doctor_per_hospital"),
        "avg_consultation_price",
        "avg_recommendation_star",
        "ranking",
    )


def city_comparison(snapshot: Snapshot) -> DataFrame:
    """Return counts, averages (including hospital tier) and the top hospital per city."""
    level = col("hospital_level")
    tier = coalesce(
        *[when(level.startswith(prefix), tier) for prefix, tier in TIERS.items()]
    )
    totals = (
        _aggregate_hospital_totals(snapshot)
        .groupBy("city")
        .agg(
            count("*").alias("hospital_count"),
            avg(tier).alias("avg_hospital_level"),
            top_hospital(),
            *sum_columns(*STAFF_TOTAL_COLUMNS),
        )
    )
    return with_staff_averages(totals).select(
        "city",
        "hospital_count",
        "doctor_count",
        "consultation_count",
        "avg_hospital_level",
        "avg_consultation_price",
        "avg_recommendation_star",
        "top_hospital",
    )


def region_resource(snapshot: Snapshot) -> DataFrame:
    """Count hospitals, doctors and beds per province and city."""
    doctor_counts = snapshot.doctors.groupBy("hospital_id").agg(
        count("*").alias("doctor_count")
    )
    return (
        snapshot.hospitals.join(doctor_counts, "hospital_id", "left")
        .groupBy("province", "city")
        .agg(
            count("*").alias("hospital_count"),
            F.sum(zero_if_null("doctor_count")).alias("doctor_count"),
            F.sum(zero_if_null("bed_count")).alias("bed_count"),
        )
    )


def _aggregate_hospital_totals(snapshot: Snapshot) -> DataFrame:
    """Add staff totals to each hospital, pre-aggregating doctors so the join is one-to-one."""
    totals = aggregate_staff_totals(snapshot.staff, "hospital_id")
    joined = snapshot.hospitals.join(totals, "hospital_id", "left")
    return joined.fillna(0, ["doctor_count", "consultation_count"])
