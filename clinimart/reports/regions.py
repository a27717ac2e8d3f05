"""City reports. Each reads snapshot ``dt``, or the latest snapshot if ``dt`` is blank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clinimart.functions.measures import sum_columns
from clinimart.marts.measures import order_by_measure_desc
from clinimart.operators.columns import drop_blank_keys, fill_null_measures
from clinimart.operators.paging import Page
from clinimart.operators.ranking import top_n
from clinimart.operators.snapshots import select_snapshot
from clinimart.reports.rankings import paginate_mart

DEFAULT_CITY_PAGE = Page(1, 50)


def region_resources(
    mart: DataFrame, dt: str | None = None, city: str | None = None, limit: int = 50
) -> DataFrame:
    """Return the top non-blank cities by hospital count across provinces, or only ``city``."""
    df = select_snapshot(mart, dt)
    df = df.filter(col("city") == city) if city else drop_blank_keys(df, "city")
    city_totals_df = (
        fill_null_measures(df)
        .groupBy("city")
        .agg(*sum_columns("hospital_count", "doctor_count"))
    )
    ranked_df = top_n(
        city_totals_df, order_by_measure_desc("hospital_count", "city"), limit
    )
    return ranked_df.select("ranking", *city_totals_df.columns)


def city_comparison(
    mart: DataFrame, page: Page = DEFAULT_CITY_PAGE, dt: str | None = None
) -> DataFrame:
    """Return a page of cities ranked by doctor count."""
    return paginate_mart(mart, "city", "doctor_count", page, dt)


def city_detail(mart: DataFrame, city: str | None, dt: str | None = None) -> DataFrame:
    """Return the metrics for one city, or an empty DataFrame if the city is not found."""
    return fill_null_measures(
        select_snapshot(mart, dt).filter(col("city") == city)
    ).drop("dt")
