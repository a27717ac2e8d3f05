"""Department reports built from one snapshot of the department mart.

The mart has one row per department and city, so averages are weighted by consultation count.
Set ``repair`` to correct an upstream bug that swapped the doctor and consultation counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clinimart.functions.measures import zero_if_null, weighted_mean
from clinimart.marts.departments import SERVICE_AVG_COLUMNS
from clinimart.marts.measures import order_by_measure_desc
from clinimart.operators.columns import (
    drop_blank_keys,
    fill_null_measures,
    swap_columns,
    apply_equality_filters,
)
from clinimart.operators.ranking import top_n
from clinimart.operators.snapshots import select_snapshot
from clinimart.operators.totals import with_min_max_scores
from clinimart.session import checkpointed

RADAR_SCORES = {
    "doctor_count": "doctor_score",
    "consultation_count": "consultation_score",
    "avg_consultation_price": "price_score",
    "avg_recommendation_star": "star_score",
    "online_ratio": "online_score",
}


def department_service(
    mart: DataFrame,
    dt: str | None = None,
    department: str | None = None,
    limit: int = 20,
    repair: bool = False,
) -> DataFrame:
    """Return the top departments by consultations, with counts, weighted means and top hospital."""
    filters = {"department": (department or "").strip() or None}
    filtered_df = apply_equality_filters(
        _get_department_rows(mart, dt, repair), filters
    )
    count_columns = ("doctor_count", "hospital_count", "consultation_count")
    metrics_df = _aggregate_by_department(
        filtered_df, count_columns, SERVICE_AVG_COLUMNS
    )
    ranked_df = top_n(
        metrics_df, order_by_measure_desc("consultation_count", "department"), limit
    )
    return fill_null_measures(ranked_df).select("ranking", *metrics_df.columns)


def department_satisfaction(
    mart: DataFrame, dt: str | None = None, limit: int = 20, repair: bool = False
) -> DataFrame:
    """Return the top-rated departments; those without consultations are unrated and sort last."""
    departments_df = _get_department_rows(mart, dt, repair)
    metrics_df = _aggregate_by_department(
        departments_df, ["consultation_count"], ["avg_recommendation_star"]
    )
    # Round to six decimal places so that floating-point summation order does not break ties.
    rounded_rating = F.round("avg_recommendation_star", 6)
    ranked_df = top_n(
        metrics_df,
        [
            rounded_rating.desc(),
            *order_by_measure_desc("consultation_count", "department"),
        ],
        limit,
    )
    return fill_null_measures(ranked_df).select(
        "ranking",
        "department",
        "avg_recommendation_star",
        "consultation_count",
        "top_hospital",
    )


def department_distribution(
    mart: DataFrame, dt: str | None = None, limit: int = 10, repair: bool = False
) -> DataFrame:
    """Return the top departments by consultation count, with their doctor counts."""
    count_columns = ("consultation_count", "doctor_count")
    departments_df = _get_department_rows(mart, dt, repair).select(
        "department", *count_columns
    )
    order = order_by_measure_desc("consultation_count", "department")
    return top_n(
        _aggregate_by_department(departments_df, count_columns), order, limit
    ).select("ranking", "department", *count_columns)


def radar_scores(
    profile: DataFrame, departments: Sequence[str] | None = None, dt: str | None = None
) -> DataFrame:
    """Min-max scale five measures to 0-100. Expects one row per department.

    The min and max are computed over all departments; ``departments`` only filters the output.
    """
    metrics_df = checkpointed(fill_null_measures(select_snapshot(profile, dt)))
    scored_df = with_min_max_scores(metrics_df, RADAR_SCORES)
    filtered_df = (
        scored_df.filter(col("department").isin(*departments))
        if departments
        else scored_df
    )
    return filtered_df.select("department", *RADAR_SCORES.values())


def _get_department_rows(mart: DataFrame, dt: str | None, repair: bool) -> DataFrame:
    departments_df = drop_blank_keys(select_snapshot(mart, dt), "department")
    return (
        swap_columns(departments_df, "doctor_count", "consultation_count")
        if repair
        else departments_df
    )


def _aggregate_by_department(
    df: DataFrame, count_columns: Sequence[str], avg_columns: Sequence[str] = ()
) -> DataFrame:
    agg_exprs = [
        *[F.sum(zero_if_null(name)).alias(name) for name in count_columns],
        *[
            weighted_mean(name, "consultation_count").alias(name)
            for name in avg_columns
        ],
    ]
    if "top_hospital" in df.columns:
        agg_exprs.append(coalesce(F.max("top_hospital"), lit("")).alias("top_hospital"))
    return df.groupBy("department").agg(*agg_exprs)
