"""Disease reports. Each reads snapshot ``dt``, or the latest snapshot if ``dt`` is blank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc

from clinimart.collection.cleaning import DEFAULT_LABELS
from clinimart.functions.measures import sum_columns
from clinimart.functions.text import not_empty
from clinimart.marts.diseases import DISEASE
from clinimart.marts.measures import order_by_measure_desc
from clinimart.operators.columns import (
    fill_missing_labels,
    fill_null_measures,
    apply_equality_filters,
)
from clinimart.operators.ranking import top_n, top_n_per_key
from clinimart.operators.snapshots import select_snapshot


def disease_ranking(
    mart: DataFrame, category: str | None = None, limit: int = 50, dt: str | None = None
) -> DataFrame:
    """Return the top diseases by stored rank, optionally filtered to one category."""
    filtered_df = apply_equality_filters(
        select_snapshot(mart, dt), {"disease_category": category or None}
    )
    return fill_null_measures(
        filtered_df.orderBy("ranking", *DISEASE).limit(limit)
    ).drop("dt")


def disease_ranking_per_category(
    mart: DataFrame, limit: int = 50, dt: str | None = None
) -> DataFrame:
    """Return :func:`disease_ranking` for every non-empty category name, keeping overall ranks."""
    categorized_df = select_snapshot(mart, dt).filter(not_empty("disease_category"))
    order = [asc("ranking"), asc("disease_name")]
    top_diseases_df = top_n_per_key(
        categorized_df, ["disease_category"], order, limit, "place"
    )
    return fill_null_measures(top_diseases_df.drop("place", "dt"))


def disease_breakdown(
    mart: DataFrame, dt: str | None = None, limit: int = 20
) -> DataFrame:
    """Return the top (category, disease) pairs by consultations, filling missing labels first."""
    filled_df = fill_null_measures(
        fill_missing_labels(select_snapshot(mart, dt), DEFAULT_LABELS)
    )
    totals_df = filled_df.groupBy(*DISEASE).agg(*sum_columns("consultation_count"))
    ranked_df = top_n(
        totals_df, order_by_measure_desc("consultation_count", *DISEASE), limit
    )
    return ranked_df.select("ranking", *totals_df.columns)
