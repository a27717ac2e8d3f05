"""Paginated rankings of hospitals, doctors and their groups.

Each report reads snapshot ``dt``, or the latest snapshot if ``dt`` is blank.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from clinimart.arguments import validate_choices
from clinimart.marts.measures import order_by_measure_desc
from clinimart.operators.columns import fill_null_measures, apply_equality_filters
from clinimart.operators.paging import FIRST_PAGE, Page, paginate, paginate_per_key
from clinimart.operators.ranking import top_n
from clinimart.operators.snapshots import select_snapshot
from clinimart.operators.totals import stack

DOCTOR_RANK_TYPES = {
    "consultation": "consultation_count",
    "satisfaction": "recommendation_star",
}


def paginate_mart(
    mart: DataFrame, key: str, measure: str, page: Page, dt: str | None
) -> DataFrame:
    """Return a mart page by ``measure`` descending, ranked by row number, null measures as 0."""
    snapshot_df = select_snapshot(mart, dt).drop("ranking", "dt")
    page_df = fill_null_measures(
        paginate(snapshot_df, order_by_measure_desc(measure, key), page)
    )
    return page_df.select(
        "ranking", *[name for name in page_df.columns if name != "ranking"]
    )


def hospital_ranking(
    mart: DataFrame, page: Page = FIRST_PAGE, dt: str | None = None
) -> DataFrame:
    """Return a page of hospitals by consultations, using the stored rank unless missing or 0."""
    stored_rank = col("ranking") if "ranking" in mart.columns else lit(None)
    hospitals_df = mart.withColumn("stored_rank", stored_rank.cast("long"))
    page_df = paginate_mart(hospitals_df, "hospital_id", "consultation_count", page, dt)
    ranking = coalesce(nullif("stored_rank", lit(0)), "ranking")
    return page_df.withColumn("ranking", ranking).drop("stored_rank")


def top_rated_hospitals(
    mart: DataFrame, limit: int = 20, dt: str | None = None
) -> DataFrame:
    """Return the top hospitals by average doctor star rating; unrated hospitals sort last."""
    order = order_by_measure_desc("avg_recommendation_star", "hospital_id")
    return top_n(select_snapshot(mart, dt), order, limit).select(
        "ranking",
        "hospital_id",
        "hospital_name",
        "hospital_level",
        "city",
        "doctor_count",
        "consultation_count",
        "avg_recommendation_star",
    )


def doctor_ranking(
    mart: DataFrame,
    rank_type: str | Sequence[str] = "consultation",
    page: Page = FIRST_PAGE,
    dt: str | None = None,
) -> DataFrame:
    """Return a page of doctors by consultations, by star rating ('satisfaction'), or both lists."""
    snapshot_df = select_snapshot(mart, dt).drop("dt")
    return stack(
        paginate_mart(
            snapshot_df, "doctor_id", DOCTOR_RANK_TYPES[kind], page, None
        ).select(lit(kind).alias("rank_type"), "*")
        for kind in validate_choices("rank_type", rank_type, DOCTOR_RANK_TYPES)
    )


def doctors_by_title(
    mart: DataFrame,
    title: str | None = None,
    page: Page = FIRST_PAGE,
    dt: str | None = None,
) -> DataFrame:
    """Return a page of doctors by consultation count for ``title``, or per title if omitted."""
    filtered_df = apply_equality_filters(
        select_snapshot(mart, dt), {"doctor_title": title}
    )
    order = order_by_measure_desc("consultation_count", "doctor_id")
    return fill_null_measures(
        paginate_per_key(filtered_df, "doctor_title", order, page)
    )


def hospital_levels(
    mart: DataFrame, page: Page = FIRST_PAGE, dt: str | None = None
) -> DataFrame:
    """Return a page of hospital levels ranked by hospital count."""
    return paginate_mart(mart, "hospital_level", "hospital_count", page, dt)


def doctor_titles(
    mart: DataFrame, page: Page = FIRST_PAGE, dt: str | None = None
) -> DataFrame:
    """Return a page of doctor titles ranked by doctor count."""
    return paginate_mart(mart, "doctor_title", "doctor_count", page, dt)


def price_ranges(
    mart: DataFrame, page: Page = FIRST_PAGE, dt: str | None = None
) -> DataFrame:
    """Return a page of price ranges ranked by doctor count."""
    return paginate_mart(mart, "price_range", "doctor_count", page, dt)


def satisfaction_levels(
    mart: DataFrame, page: Page = FIRST_PAGE, dt: str | None = None
) -> DataFrame:
    """Return a page of satisfaction levels (star rating buckets) ranked by doctor count."""
    return paginate_mart(mart, "satisfaction_level", "doctor_count", page, dt)
