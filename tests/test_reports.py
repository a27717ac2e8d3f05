from datetime import date

import pytest

from clinimart.operators.paging import Page
from clinimart.reports import (
    dashboard,
    departments,
    diseases,
    rankings,
    regions,
    trends,
)
from tests.support import create_df, collect_sorted_tuples


@pytest.fixture
def trend(spark):
    # The last row simulates a header line loaded as data.
    rows = [
        ("2023-12-31", 10, 2.0),
        ("2024-01-01", 10, 4.0),
        ("2024-01-01", 30, None),
        ("2024-01-07", 10, 6.0),
        ("2024-01-08", 0, 9.0),
        ("问诊时间", 5, 1.0),
    ]
    schema = """consultation_date string, consultation_count long, avg_interactions double,
        male_ratio double, female_ratio double"""
    return create_df(spark, schema, rows)


@pytest.fixture
def department_mart(spark):
    rows = [
        ("20240130", "内科", 2, 30, 100.0, "A", 4.0),
        ("20240130", "内科", 3, 10, 200.0, "B", None),
        ("20240130", "外科", 1, 0, 80.0, None, 5.0),
        ("20240130", " ", 9, 9, 9.0, "C", 5.0),
        ("20240129", "内科", 7, 70, 70.0, "D", 1.0),
    ]
    schema = """dt string, department string, doctor_count long, consultation_count long,
        avg_consultation_price double, top_hospital string, avg_recommendation_star double,
        hospital_count long, online_ratio double"""
    return create_df(spark, schema, rows)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"period": "WEEK"}, [(1, "2023-12-25", 10, 2.0), (2, "2024-01-01", 50, 2.0)]),
        (
            {"period": "day", "limit": 2},
            [(1, "2024-01-01", 40, 1.0), (2, "2024-01-07", 10, 6.0)],
        ),
        ({"period": "quarter"}, [(1, "2023-Q4", 10, 2.0), (2, "2024-Q1", 50, 2.0)]),
        (
            {"period": "month", "start": "2024-01-01", "end": "2024-01-06"},
            [(1, "2024-01", 40, 1.0)],
        ),
        ({"end": "junk"}, []),
        ({"end": "2024-02-30"}, []),
    ],
)
def test_consultation_trend(trend, options, expected):
    columns = (
        "list_position",
        "period_start",
        "consultation_count",
        "avg_interactions",
    )
    assert (
        collect_sorted_tuples(trends.consultation_trend(trend, **options), *columns)
        == expected
    )


@pytest.mark.parametrize("options", [{"period": "year"}, {"limit": 0}, {"limit": 366}])
def test_consultation_trend_rejects_invalid_options(trend, options):
    with pytest.raises(ValueError):
        trends.consultation_trend(trend, **options)


def test_daily_totals_keep_zero_count_days_and_accept_date_column(trend):
    totals_df = trends.daily_totals(
        trend.withColumnRenamed("consultation_date", "date"), 2
    )
    assert collect_sorted_tuples(totals_df) == [
        (date(2024, 1, 7), 10, 2),
        (date(2024, 1, 8), 0, 1),
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [("内科", 5, 40, 125.0, "B"), ("外科", 1, 0, 0.0, "")]),
        ({"repair": True}, [("内科", 40, 5, 160.0, "B"), ("外科", 0, 1, 80.0, "")]),
        ({"dt": "20240129"}, [("内科", 7, 70, 70.0, "D")]),
        ({"department": "外科"}, [("外科", 1, 0, 0.0, "")]),
    ],
)
def test_department_service(department_mart, options, expected):
    report_df = departments.department_service(department_mart, **options)
    columns = (
        "doctor_count",
        "consultation_count",
        "avg_consultation_price",
        "top_hospital",
    )
    assert collect_sorted_tuples(report_df, "department", *columns) == expected


def test_departments_without_consultations_rank_last(department_mart):
    assert collect_sorted_tuples(
        departments.department_satisfaction(department_mart)
    ) == [
        (1, "内科", 3.0, 40, "B"),
        (2, "外科", 0.0, 0, ""),
    ]


def test_radar_scores_are_normalized_before_filtering(department_mart):
    scores_df = departments.radar_scores(
        department_mart.filter("doctor_count <> 3"), ["内科"]
    )
    assert collect_sorted_tuples(
        scores_df, "department", "doctor_score", "online_score"
    ) == [("内科", 12.5, 100.0)]


def test_missing_stored_rank_falls_back_to_row_number(spark):
    rows = [(n, 10 - n, rank) for n, rank in enumerate([1, 2, 3, None, 9, 0])]
    mart_df = create_df(
        spark, "hospital_id long, consultation_count long, ranking long", rows
    )
    page_df = rankings.hospital_ranking(mart_df, Page(2, 3))
    assert collect_sorted_tuples(page_df, "hospital_id", "ranking") == [
        (3, 4),
        (4, 9),
        (5, 6),
    ]


def test_region_reports_filter_by_city(spark):
    rows = [("a", 1, None), ("a", 2, 5), (" ", 9, 9), ("b", 1, None)]
    mart_df = create_df(
        spark, "city string, hospital_count long, doctor_count long", rows
    )
    assert collect_sorted_tuples(regions.region_resources(mart_df)) == [
        (1, "a", 3, 5),
        (2, "b", 1, 0),
    ]
    assert collect_sorted_tuples(regions.region_resources(mart_df, city="b")) == [
        (1, "b", 1, 0)
    ]
    assert collect_sorted_tuples(regions.city_detail(mart_df, "b")) == [("b", 1, 0)]
    assert regions.city_detail(mart_df, "nowhere").isEmpty()


def test_disease_category_filter_preserves_overall_rank(spark):
    rows = [("x", "a", 1), ("y", "b", 2), ("y", "c", 3)]
    mart_df = create_df(
        spark, "disease_category string, disease_name string, ranking long", rows
    )
    assert collect_sorted_tuples(diseases.disease_ranking(mart_df, "y", limit=1)) == [
        ("y", "b", 2)
    ]


def test_overview_wide_pivots_indicators_by_first_matching_keyword(spark):
    rows = [
        ("d", "城市医院数", 4),
        ("d", "问诊总量", None),
        ("d", "其他", 9),
        ("d", "科室", 2),
    ]
    long_df = create_df(
        spark, "dt string, indicator_name string, indicator_value long", rows
    )
    assert collect_sorted_tuples(dashboard.overview_wide(long_df)) == [
        ("d", 4, 0, 0, 0, 0, 2)
    ]
    wide_df = create_df(spark, "dt string, total_doctors int", [("d", 7)])
    assert collect_sorted_tuples(dashboard.overview_wide(wide_df)) == [
        ("d", 0, 7, 0, 0, 0, 0)
    ]
