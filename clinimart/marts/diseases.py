"""Disease marts. Diseases are keyed by category and name, either of which may be null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, min_by, struct, when

from clinimart.functions.measures import sum_columns
from clinimart.marts.measures import ranked_shares
from clinimart.marts.snapshot import Snapshot

DISEASE = ("disease_category", "disease_name")


def disease_volume(snapshot: Snapshot) -> DataFrame:
    """Return the consultation count per disease, the only metric that charts need."""
    return snapshot.volume(*DISEASE).select(*DISEASE, "consultation_count")


def rank_diseases(snapshot: Snapshot) -> DataFrame:
    """Return the :func:`disease_analysis` metrics that depend only on consultations."""
    metrics = (
        snapshot.volume(*DISEASE, "doctor_id")
        .groupBy(*DISEASE)
        .agg(
            *sum_columns("consultation_count"), count("doctor_id").alias("doctor_count")
        )
    )
    return _with_rank_and_share(metrics)


def disease_analysis(snapshot: Snapshot) -> DataFrame:
    """Return volume, share, rank, doctor and hospital counts, and top department per disease.

    Department and hospital subtotals are computed with grouping sets and rolled up to one row
    per disease, which scans the source once and avoids joining separate aggregations.
    """
    subtotals = (
        snapshot.volume(*DISEASE, "doctor_id")
        .join(snapshot.doctors, "doctor_id", "left")
        .groupingSets(
            [[*DISEASE, "department"], [*DISEASE, "hospital_id"]],
            *DISEASE,
            "department",
            "hospital_id",
        )
        .agg(
            (grouping("department") == 0).alias("per_department"),
            F.sum("consultation_count").alias("consultations"),
            count("doctor_id").alias("doctors"),
        )
        # Selecting the top department requires a sort, so pre-aggregate the many hospital rows.
        .groupBy(*DISEASE, "department", "per_department")
        .agg(
            *sum_columns("consultations", "doctors"),
            count("hospital_id").alias("hospitals"),
        )
    )
    is_department_row = col("per_department")
    sort_key = struct(-col("consultations"), "department")
    top_department = min_by("department", when(col("department").isNotNull(), sort_key))
    metrics = subtotals.groupBy(*DISEASE).agg(
        top_department.alias("department"),
        F.sum(when(is_department_row, col("consultations"))).alias(
            "consultation_count"
        ),
        F.sum(when(is_department_row, col("doctors"))).alias("doctor_count"),
        F.sum("hospitals").alias("hospital_count"),
    )
    return _with_rank_and_share(metrics).select(
        *DISEASE,
        "department",
        "consultation_count",
        "consultation_ratio",
        "doctor_count",
        "hospital_count",
        "ranking",
    )


def _with_rank_and_share(metrics: DataFrame) -> DataFrame:
    return ranked_shares(metrics, DISEASE, "consultation_count", "consultation_ratio")
