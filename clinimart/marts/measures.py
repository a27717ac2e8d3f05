"""Measures shared across marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    try_divide,
    when,
)

from clinimart.functions.measures import decimal_mean, percent, sum_columns
from clinimart.operators.ranking import with_row_number
from clinimart.operators.totals import with_share

# Unweighted averages over doctors, mapped to their source columns.
DOCTOR_AVG_COLUMNS = {
    "avg_consultation_price": "consultation_price",
    "avg_recommendation_star": "recommendation_star",
    "avg_response_rate": "doctor_response_rate",
}
STAFF_TOTAL_COLUMNS = (
    "doctor_count",
    "online_count",
    "consultation_count",
    *[
        f"{name}_{suffix}"
        for name in DOCTOR_AVG_COLUMNS.values()
        for suffix in ("sum", "count")
    ],
)


def aggregate_staff_totals(staff: DataFrame, *keys: str) -> DataFrame:
    """Aggregate doctors into additive counts and sums that can be rolled up to a coarser grain."""
    return staff.groupBy(*keys).agg(
        count("*").alias("doctor_count"),
        count_if("is_online").alias("online_count"),
        *sum_columns("consultation_count"),
        *[F.sum(name).alias(f"{name}_sum") for name in DOCTOR_AVG_COLUMNS.values()],
        *[count(name).alias(f"{name}_count") for name in DOCTOR_AVG_COLUMNS.values()],
    )


def with_staff_averages(totals: DataFrame) -> DataFrame:
    averages = {
        alias: decimal_mean(f"{name}_sum", f"{name}_count")
        for alias, name in DOCTOR_AVG_COLUMNS.items()
    }
    return totals.withColumns(
        {**averages, "online_ratio": percent("online_count", "doctor_count")}
    )


def mean_interactions() -> Column:
    return try_divide("interaction_sum", "interaction_count").alias("avg_interactions")


def top_hospital(id_col: str = "hospital_id") -> Column:
    """Aggregate to the name of the hospital with the most consultations (smallest id on ties)."""
    sort_key = struct(-col("consultation_count"), id_col)
    valid_sort_key = when(col(id_col).isNotNull(), sort_key)
    return min_by("hospital_name", valid_sort_key).alias("top_hospital")


def order_by_measure_desc(measure: str, *keys: str) -> list[Column]:
    return [desc(measure), *[asc_nulls_last(key) for key in keys]]


def ranked_shares(
    df: DataFrame, keys: Sequence[str], measure: str, share_col: str
) -> DataFrame:
    """Add each group's percentage of the ``measure`` total and its ``ranking`` by that measure."""
    return with_share(
        with_row_number(df, order_by_measure_desc(measure, *keys)), measure, share_col
    )
