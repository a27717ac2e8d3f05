"""Report entry points that read from a table directory.

Each computes the marts it needs on the fly, using the latest snapshot of the doctors table. If the
warehouse is already refreshed, pass its stored marts to the report functions instead.
"""

from pyspark.sql import DataFrame, SparkSession

from clinimart.functions.dates import PERIODS
from clinimart.marts import tables
from clinimart.marts.diseases import DISEASE, rank_diseases
from clinimart.marts.overview import indicator_history
from clinimart.marts.snapshot import BASE_TABLES, Snapshot
from clinimart.marts.trends import TREND_KEYS
from clinimart.operators.paging import FIRST_PAGE, PAGING_COLUMNS, Page
from clinimart.reports import (
    dashboard,
    departments,
    diseases,
    rankings,
    regions,
    trends,
)
from clinimart.sources.folder import load_table


def consultation_trend_report(
    spark: SparkSession, data_dir: str, limit: int = 180
) -> DataFrame:
    """Build the main report: volume, interactions and gender ratios by day/week/month/quarter."""
    trend_df = _mart(spark, data_dir, tables.CONSULTATION_TREND)
    return trends.consultation_trend(trend_df, PERIODS, limit=limit)


def consultation_trend_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    end: str = "2025-12-31",
) -> DataFrame:
    """Return the weekly trend between two dates."""
    trend_df = _mart(spark, data_dir, tables.CONSULTATION_TREND)
    weekly_df = trends.consultation_trend(trend_df, "week", start, end)
    return weekly_df.select(
        "period_start", "consultation_count", *trends.TREND_AVG_COLUMNS
    )


def daily_trend_chart(spark: SparkSession, data_dir: str, days: int = 20) -> DataFrame:
    """Return the most recent days of the trend for the overview page's chart."""
    trend_df = _mart(spark, data_dir, tables.CONSULTATION_TREND)
    return trends.consultation_trend(trend_df, "day", limit=days).drop("period")


def daily_totals(spark: SparkSession, data_dir: str, days: int = 24) -> DataFrame:
    """Return the most recent daily consultation totals for the live panel."""
    return trends.daily_totals(_mart(spark, data_dir, tables.CONSULTATION_TREND), days)


def department_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 departments by consultation count."""
    return departments.department_service(
        _mart(spark, data_dir, tables.DEPARTMENT_SERVICE)
    )


def department_satisfaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 departments by average star rating."""
    return departments.department_satisfaction(
        _mart(spark, data_dir, tables.DEPARTMENT_SERVICE)
    )


def department_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 departments by consultation count."""
    return departments.department_distribution(
        _mart(spark, data_dir, tables.DEPARTMENT_PROFILE)
    )


def department_radar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five min-max scaled measures for each department."""
    return departments.radar_scores(_mart(spark, data_dir, tables.DEPARTMENT_PROFILE))


def hospital_ranking_page(
    spark: SparkSession, data_dir: str, page: int = 2
) -> DataFrame:
    """Return a page of 10 hospitals ranked by consultation count."""
    return rankings.hospital_ranking(
        _mart(spark, data_dir, tables.HOSPITAL_RANKING), Page(page)
    )


def top_rated_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hospitals by average star rating."""
    return rankings.top_rated_hospitals(_mart(spark, data_dir, tables.HOSPITAL_RANKING))


def top_rated_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 doctors by star rating, with all mart columns."""
    read_mart = tables.make_unranked_mart_reader(Snapshot.load(spark, data_dir))
    return dashboard.chart_table(read_mart, "doctor_ranking")


def doctor_ranking_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 doctors by consultation count and the top 100 by star rating."""
    mart_df = _mart(spark, data_dir, tables.DOCTOR_RANKING)
    rankings_df = rankings.doctor_ranking(
        mart_df, list(rankings.DOCTOR_RANK_TYPES), Page(1, 100)
    )
    return rankings_df.drop(*PAGING_COLUMNS)


def doctors_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 doctors by consultation count for each title."""
    return rankings.doctors_by_title(
        _mart(spark, data_dir, tables.DOCTOR_RANKING)
    ).select(
        "doctor_title",
        "ranking",
        "doctor_id",
        "doctor_name",
        "department",
        "hospital_name",
        "consultation_count",
        "consultation_price",
        "recommendation_star",
    )


def hospital_level_page(
    spark: SparkSession, data_dir: str, page: Page = FIRST_PAGE
) -> DataFrame:
    """Return a page of hospital levels, sorted by hospital count descending."""
    return rankings.hospital_levels(
        _build_ranked_mart(spark, data_dir, tables.HOSPITAL_LEVEL), page
    )


def doctor_title_page(
    spark: SparkSession, data_dir: str, page: Page = FIRST_PAGE
) -> DataFrame:
    """Return a page of doctor titles, sorted by doctor count descending."""
    return rankings.doctor_titles(
        _build_ranked_mart(spark, data_dir, tables.DOCTOR_TITLE), page
    )


def price_range_page(
    spark: SparkSession, data_dir: str, page: Page = FIRST_PAGE
) -> DataFrame:
    """Return a page of price ranges, sorted by doctor count descending."""
    return rankings.price_ranges(
        _build_ranked_mart(spark, data_dir, tables.PRICE_RANGE), page
    )


def satisfaction_page(
    spark: SparkSession, data_dir: str, page: Page = FIRST_PAGE
) -> DataFrame:
    """Return a page of satisfaction levels, sorted by doctor count descending."""
    return rankings.satisfaction_levels(
        _build_ranked_mart(spark, data_dir, tables.SATISFACTION), page
    )


def region_resources_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cities by hospital count."""
    return regions.region_resources(_mart(spark, data_dir, tables.REGION_RESOURCE))


def city_comparison_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cities by doctor count."""
    page_df = regions.city_comparison(_mart(spark, data_dir, tables.CITY_COMPARISON))
    return page_df.drop("avg_hospital_level", "total_pages", "has_next", "has_previous")


def city_detail(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Return the metrics for one city, defaulting to the city with the most hospitals."""
    read_mart = tables.make_unranked_mart_reader(Snapshot.load(spark, data_dir))
    if city is None:
        top_city_row = regions.region_resources(
            read_mart(tables.REGION_RESOURCE), limit=1
        ).first()
        city = top_city_row.city if top_city_row else None
    return regions.city_detail(read_mart(tables.CITY_COMPARISON), city)


def disease_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent diseases with their coverage metrics and top department."""
    return diseases.disease_ranking(
        _build_ranked_mart(spark, data_dir, tables.DISEASE_ANALYSIS)
    )


def disease_ranking_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent diseases per category, with their overall rank."""
    ranked_df = rank_diseases(Snapshot.load(spark, data_dir))
    return diseases.disease_ranking_per_category(ranked_df).select(
        *DISEASE, "ranking", "consultation_count", "consultation_ratio", "doctor_count"
    )


def disease_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (category, disease) pairs by consultation count."""
    return diseases.disease_breakdown(_mart(spark, data_dir, tables.DISEASE_ANALYSIS))


def overview_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six overview indicators in wide format, one row per snapshot."""
    base_tables = [load_table(spark, data_dir, table) for table in BASE_TABLES]
    return dashboard.overview_wide(indicator_history(*base_tables))


def dashboard_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for all seven dashboard charts."""
    snapshot = Snapshot.load(spark, data_dir).shared(TREND_KEYS, DISEASE)
    return dashboard.chart_series(tables.make_unranked_mart_reader(snapshot))


def _mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    return tables.make_unranked_mart_reader(Snapshot.load(spark, data_dir))(mart)


def _build_ranked_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    return tables.BUILDERS[mart](Snapshot.load(spark, data_dir))
