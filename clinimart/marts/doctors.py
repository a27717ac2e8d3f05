"""Doctor, title, price and rating marts. Doctors without consultations are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinimart.functions.measures import band, percent
from clinimart.marts.measures import (
    DOCTOR_AVG_COLUMNS,
    order_by_measure_desc,
    mean_interactions,
    ranked_shares,
    aggregate_staff_totals,
    with_staff_averages,
)
from clinimart.marts.snapshot import Snapshot
from clinimart.operators.joins import salted_join
from clinimart.operators.ranking import top_n

# Price (yuan) and star rating buckets with their dashboard labels, in ascending order.
PRICE_BOUNDARIES = (50, 100, 200, 300, 500)
PRICE_RANGES = (
    "0-50元",
    "50-100元",
    "100-200元",
    "200-300元",
    "300-500元",
    "500元以上",
)
STAR_BOUNDARIES = (2, 3, 4, 4.5)
SATISFACTION_LEVELS = ("非常不满意", "不满意", "一般", "满意", "非常满意")

GROUP_COLUMNS = (
    "doctor_count",
    "doctor_ratio",
    "consultation_count",
    *DOCTOR_AVG_COLUMNS,
    "ranking",
)


def doctor_ranking(snapshot: Snapshot) -> DataFrame:
    """Return each doctor's attributes, hospital and consultation count."""
    joined = salted_join(
        snapshot.staff, snapshot.hospitals, "hospital_id", "doctor_id", "left"
    )
    return joined.select(
        "doctor_id",
        "doctor_name",
        "doctor_title",
        "department",
        "hospital_name",
        "city",
        "consultation_count",
        "consultation_price",
        "recommendation_star",
        "doctor_response_rate",
        mean_interactions(),
    )


def doctor_title_figures(snapshot: Snapshot) -> DataFrame:
    """Return the :func:`doctor_title` metrics without shares and ranks."""
    return _aggregate_group_metrics(snapshot.staff, "doctor_title")


def doctor_title(snapshot: Snapshot) -> DataFrame:
    """Return counts and averages per title, ranked by share of all doctors."""
    metrics = doctor_title_figures(snapshot)
    ranked = ranked_shares(metrics, ["doctor_title"], "doctor_count", "doctor_ratio")
    return ranked.select("doctor_title", *GROUP_COLUMNS)


def price_range(snapshot: Snapshot) -> DataFrame:
    """Return counts and averages per non-empty price bucket, ranked by share of all doctors."""
    buckets = _aggregate_by_bucket(
        snapshot, "price_range", "consultation_price", PRICE_BOUNDARIES, PRICE_RANGES
    )
    return buckets.drop("avg_consultation_price")


def satisfaction(snapshot: Snapshot) -> DataFrame:
    """Return counts and average price per non-empty rating bucket, ranked by share of doctors."""
    buckets = _aggregate_by_bucket(
        snapshot,
        "satisfaction_level",
        "recommendation_star",
        STAR_BOUNDARIES,
        SATISFACTION_LEVELS,
    )
    return buckets.drop("avg_recommendation_star", "avg_response_rate")


def _aggregate_group_metrics(staff: DataFrame, key: str) -> DataFrame:
    metrics = with_staff_averages(aggregate_staff_totals(staff, key))
    return metrics.select(
        key, "doctor_count", "consultation_count", *DOCTOR_AVG_COLUMNS
    )


def _aggregate_by_bucket(
    snapshot: Snapshot,
    key: str,
    value_col: str,
    boundaries: Sequence[float],
    labels: Sequence[str],
) -> DataFrame:
    """Aggregate doctors by bucket and rank the buckets by doctor count.

    An unpartitioned window is safe because there is at most one row per label plus one for null.
    """
    metrics = _aggregate_group_metrics(
        snapshot.staff.withColumn(key, band(value_col, boundaries, labels)), key
    )
    ranked = top_n(metrics, order_by_measure_desc("doctor_count", key), len(labels) + 1)
    share = percent("doctor_count", F.sum("doctor_count").over(Window.partitionBy()))
    return ranked.withColumn("doctor_ratio", share).select(key, *GROUP_COLUMNS)
