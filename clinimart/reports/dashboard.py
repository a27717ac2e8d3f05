"""Overview indicators, charts and detail tables for the main dashboard."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clinimart.arguments import validate_choice, validate_choices
from clinimart.functions.measures import zero_if_null
from clinimart.functions.text import first_substring_label
from clinimart.marts import tables
from clinimart.marts.measures import order_by_measure_desc
from clinimart.operators.ranking import top_n, with_row_number
from clinimart.operators.snapshots import select_snapshot
from clinimart.operators.totals import stack
from clinimart.reports.trends import daily_totals

MartReader = Callable[[str], DataFrame]

# Maps a substring of the indicator name to its output column. The first matching entry is used.
INDICATOR_COLUMNS = {
    "医院": "total_hospitals",
    "医生": "total_doctors",
    "问诊": "total_consultations",
    "疾病": "total_diseases",
    "城市": "total_cities",
    "科室": "total_departments",
}


@dataclass(frozen=True)
class Chart:
    """Chart definition: a mart's rows sorted by ``amount`` descending, with optional ``limit``."""

    mart: str
    label: str
    amount: str
    limit: int | None = None


BAR_CHARTS = {
    "department": Chart(tables.DEPARTMENT_SERVICE, "department", "doctor_count", 15),
    "hospital": Chart(tables.HOSPITAL_RANKING, "hospital_name", "doctor_count", 15),
    "region": Chart(tables.CITY_COMPARISON, "city", "doctor_count", 15),
    "disease": Chart(tables.DISEASE_ANALYSIS, "disease_name", "consultation_count", 15),
    "level": Chart(tables.HOSPITAL_LEVEL, "hospital_level", "hospital_count"),
    "doctor_title": Chart(tables.DOCTOR_TITLE, "doctor_title", "doctor_count"),
}
CHARTS = (*BAR_CHARTS, "trend")

DETAIL_TABLES = {
    "doctor_ranking": Chart(tables.DOCTOR_RANKING, "doctor_id", "recommendation_star"),
    "hospital_ranking": Chart(
        tables.HOSPITAL_RANKING, "hospital_id", "avg_recommendation_star"
    ),
    "hospital_level": Chart(tables.HOSPITAL_LEVEL, "hospital_level", "hospital_count"),
    "region_distribution": Chart(tables.CITY_COMPARISON, "city", "doctor_count"),
    "disease": Chart(tables.DISEASE_ANALYSIS, "ranking", "consultation_count"),
}


def overview_wide(overview: DataFrame) -> DataFrame:
    """Pivot to one row per snapshot and one column per indicator, filling missing values with 0.

    Accepts long format (name and value) or wide format with any subset of the indicator columns.
    """
    columns = INDICATOR_COLUMNS.values()
    if "indicator_name" in overview.columns:
        target_column = first_substring_label("indicator_name", INDICATOR_COLUMNS)
        values = {
            name: when(target_column == name, col("indicator_value"))
            for name in columns
        }
    else:
        values = {
            name: col(name) if name in overview.columns else lit(0) for name in columns
        }
    group_keys = ["dt"] if "dt" in overview.columns else []
    return overview.groupBy(*group_keys).agg(
        *[
            zero_if_null(F.max(value.cast("long"))).alias(name)
            for name, value in values.items()
        ]
    )


def chart_series(
    read_mart: MartReader, chart: str | Sequence[str] = CHARTS, dt: str | None = None
) -> DataFrame:
    """Return the data points of one or more charts as (chart, ranking, label, amount)."""

    def build_series(name: str) -> DataFrame:
        if name == "trend":
            return build_trend_points(
                select_snapshot(read_mart(tables.CONSULTATION_TREND), dt)
            )
        spec = BAR_CHARTS[name]
        return build_bar_points(select_snapshot(read_mart(spec.mart), dt), spec)

    return stack(
        build_series(name).select(
            lit(name).alias("chart"), "ranking", "label", "amount"
        )
        for name in validate_choices("chart", chart, CHARTS)
    )


def build_bar_points(mart: DataFrame, chart: Chart) -> DataFrame:
    """Return the ``label``, ``amount`` and ``ranking`` of each bar in a bar chart."""
    points_df = mart.select(
        col(chart.label).alias("label"), zero_if_null(chart.amount).alias("amount")
    )
    order = order_by_measure_desc("amount", "label")
    return (
        top_n(points_df, order, chart.limit)
        if chart.limit
        else with_row_number(points_df, order)
    )


def build_trend_points(trend: DataFrame, days: int = 30) -> DataFrame:
    """Return the most recent daily totals as chart points, ranked by date descending."""
    return daily_totals(trend, days).select(
        col("consultation_date").cast("string").alias("label"),
        col("consultation_count").alias("amount"),
        "ranking",
    )


def chart_table(
    read_mart: MartReader, chart: str, limit: int = 20, dt: str | None = None
) -> DataFrame:
    """Return the top rows of a chart's source mart, with all columns plus ``list_position``."""
    spec = DETAIL_TABLES[validate_choice("chart", chart, DETAIL_TABLES)]
    snapshot_df = select_snapshot(read_mart(spec.mart), dt)
    return top_n(
        snapshot_df,
        order_by_measure_desc(spec.amount, spec.label),
        limit,
        "list_position",
    )
