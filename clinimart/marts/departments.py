"""Department marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clinimart.functions.measures import rounded_ratio, sum_columns
from clinimart.marts.measures import (
    STAFF_TOTAL_COLUMNS,
    aggregate_staff_totals,
    top_hospital,
    with_staff_averages,
)
from clinimart.marts.snapshot import Snapshot
from clinimart.operators.columns import drop_blank_keys

SERVICE_AVG_COLUMNS = (
    "avg_consultation_price",
    "avg_recommendation_star",
    "online_ratio",
)


def department_service(snapshot: Snapshot) -> DataFrame:
    """Return counts, averages and the top hospital per department and city (null if unknown)."""
    hospitals = snapshot.hospitals.withColumn("known_id", col("hospital_id"))
    totals = (
        aggregate_staff_totals(snapshot.staff, "department", "hospital_id")
        .join(hospitals, "hospital_id", "left")
        .groupBy("department", "city")
        .agg(
            count("known_id").alias("hospital_count"),
            top_hospital("known_id"),
            *sum_columns(*STAFF_TOTAL_COLUMNS),
        )
    )
    return with_staff_averages(totals).select(
        "department",
        "city",
        "doctor_count",
        "hospital_count",
        "consultation_count",
        *SERVICE_AVG_COLUMNS,
        "top_hospital",
    )


def department_profile(snapshot: Snapshot) -> DataFrame:
    """Return counts and unweighted averages per non-blank department across all cities."""
    totals = aggregate_staff_totals(
        drop_blank_keys(snapshot.staff, "department"), "department"
    )
    return with_staff_averages(totals).select(
        "department", "doctor_count", "consultation_count", *SERVICE_AVG_COLUMNS
    )


def department_waiting(snapshot: Snapshot) -> DataFrame:
    """Return average wait and satisfaction rate per non-blank department with consultations."""
    avg_wait_time = rounded_ratio(F.sum("wait_sum"), F.sum("wait_count"))
    satisfaction_rate = rounded_ratio(
        F.sum("satisfied_count") * 100, F.sum("rated_count")
    )
    return (
        drop_blank_keys(snapshot.doctors, "department")
        .join(snapshot.volume("doctor_id"), "doctor_id")
        .groupBy("department")
        .agg(
            F.sum("consultation_count").alias("consultation_count"),
            avg_wait_time.cast("decimal(12,2)").alias("avg_wait_time"),
            F.sum("rated_count").alias("rated_count"),
            satisfaction_rate.cast("decimal(5,2)").alias("satisfaction_rate"),
        )
    )
