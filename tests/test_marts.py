"""Test every mart against hand-computed results for a small dataset."""

from datetime import date
from decimal import Decimal

import pytest

from clinimart.marts import tables
from clinimart.marts.diseases import DISEASE
from clinimart.marts.overview import service_summaries
from clinimart.marts.snapshot import Snapshot
from clinimart.marts.trends import TREND_KEYS
from clinimart.session import run_in_parallel
from tests.support import collect_sorted_tuples, write_tables

FIRST, SECOND = date(2026, 4, 1), date(2026, 4, 2)

HOSPITALS = [
    ("hospital_id", "hospital_name", "hospital_level", "city", "province", "bed_count"),
    (1, "North", "三级甲等", "A", "P", 100),
    (2, "South", "二级乙等", "A", "P", None),
    (3, "Empty", "三级甲等", "B", "P", 20),
]
DOCTORS = [
    (
        *(
            "doctor_id",
            "doctor_title",
            "department",
            "hospital_id",
            "consultation_price",
        ),
        *("recommendation_star", "doctor_response_rate", "is_online", "dt"),
    ),
    (
        1,
        "chief",
        "heart",
        1,
        Decimal(50),
        Decimal("4.5"),
        Decimal(90),
        True,
        "20260413",
    ),
    (2, "chief", "heart", 2, Decimal(99), Decimal(4), None, None, "20260413"),
    (3, "junior", "skin", 1, Decimal(10), None, Decimal(70), False, "20260413"),
    (4, None, " ", 404, None, Decimal("1.5"), None, True, "20260413"),
    (5, "retired", "heart", 3, Decimal(900), Decimal(5), None, True, "20260412"),
]
CONSULTATIONS = [
    (
        *("consultation_id", "doctor_id", "patient_id", "gender", "consultation_time"),
        *("consultation_method", "disease_category", "disease_name", "interactions"),
        *("wait_minutes", "treatment_cost", "is_satisfied"),
    ),
    (1, 1, 7, "M", "2026-04-01 08:00:00", "text", "c", "flu", 2, 1, "10.00", "Y"),
    (1, 1, 7, "M", "2026-04-01 08:00:00", "text", "c", "flu", 2, 1, "10.00", "Y"),
    (2, 2, 7, "F", "2026-04-01", "text", "c", "flu", None, 2, " 0.01 ", " OFF"),
    (3, 2, 7, "U", "2026-04-02 09:00:00", "call", "c", "flu", 5, 2, "1,200.00", "1"),
    (4, 4, 8, "F", "2026-04-02 10:00:00", "call", None, "rash", 6, 9, "-3", None),
    (5, 5, None, "M", "2026-02-30", "text", None, "rash", 1, None, "-0.01", ""),
]

EXPECTED = {
    tables.SERVICE_SUMMARIES: [
        *[("city", None, 2), ("city", "A", 3)],
        *[("day", None, 1), ("day", "2026-04-01", 2), ("day", "2026-04-02", 2)],
        *[("department", None, 1), ("department", " ", 1), ("department", "heart", 3)],
        *[("disease", "flu", 3), ("disease", "rash", 2)],
        *[
            ("doctor", "1", 1),
            ("doctor", "2", 2),
            ("doctor", "4", 1),
            ("doctor", "5", 1),
        ],
        *[("hospital", None, 1), ("hospital", "1", 1), ("hospital", "2", 2)],
        ("hospital", "404", 1),
    ],
    tables.CONSULTATION_TREND: [
        (FIRST, "text", 2, 2, 50, 50),
        (SECOND, "call", 2, 5.5, 0, 50),
    ],
    tables.PATIENT_TREND: [(FIRST, 2, 1, 0), (SECOND, 2, 1, 1)],
    tables.DOCTOR_RANKING: [
        (1, None, "chief", "heart", "North", "A", 1, 50, 4.5, 90, 2),
        (2, None, "chief", "heart", "South", "A", 2, 99, 4, None, 5),
        (3, None, "junior", "skin", "North", "A", 0, 10, None, 70, None),
        (4, None, None, " ", None, None, 1, None, 1.5, None, 6),
    ],
    tables.HOSPITAL_RANKING: [
        (1, "North", "三级甲等", "A", 2, 1, 30, 4.5, 2),
        (2, "South", "二级乙等", "A", 1, 2, 99, 4, 1),
        (3, "Empty", "三级甲等", "B", 0, 0, None, None, 3),
    ],
    tables.DISEASE_ANALYSIS: [
        (None, "rash", " ", 2, 40, 2, 1, 2),
        ("c", "flu", "heart", 3, 60, 2, 2, 1),
    ],
    tables.DEPARTMENT_SERVICE: [
        (" ", None, 1, 0, 1, None, 1.5, 100, None),
        ("heart", "A", 2, 2, 3, 74.5, 4.25, 50, "South"),
        ("skin", "A", 1, 1, 0, 10, None, 0, "North"),
    ],
    tables.DEPARTMENT_PROFILE: [
        ("heart", 2, 3, 74.5, 4.25, 50),
        ("skin", 1, 0, 10, None, 0),
    ],
    tables.DEPARTMENT_WAITING: [("heart", 3, Decimal("1.67"), 3, Decimal("66.67"))],
    tables.REGION_RESOURCE: [("P", "A", 2, 3, 100), ("P", "B", 1, 0, 20)],
    tables.CITY_COMPARISON: [
        ("A", 2, 3, 3, 2.5, 53, 4.25, "South"),
        ("B", 1, 0, 0, 3, None, None, "Empty"),
    ],
    tables.HOSPITAL_LEVEL: [
        ("三级甲等", 2, 200 / 3, 2, 1, 1, 30, 4.5, 1),
        ("二级乙等", 1, 100 / 3, 1, 2, 1, 99, 4, 2),
    ],
    tables.DOCTOR_TITLE: [
        (None, 1, 25, 1, None, 1.5, None, 3),
        ("chief", 2, 50, 3, 74.5, 4.25, 90, 1),
        ("junior", 1, 25, 0, 10, None, 70, 2),
    ],
    tables.PRICE_RANGE: [
        (None, 1, 25, 1, 1.5, None, 3),
        ("0-50元", 1, 25, 0, None, 70, 2),
        ("50-100元", 2, 50, 3, 4.25, 90, 1),
    ],
    tables.SATISFACTION: [
        (None, 1, 25, 0, 10, 4),
        ("满意", 1, 25, 2, 99, 1),
        ("非常不满意", 1, 25, 1, None, 2),
        ("非常满意", 1, 25, 1, 50, 3),
    ],
    tables.TREATMENT_COST: [
        ("city", None, None, None, 2, 2, Decimal("-1.51"), 0),
        ("city", None, None, "A", 3, 2, Decimal("5.01"), Decimal("66.67")),
        ("disease", None, "rash", None, 2, 2, Decimal("-1.51"), 0),
        ("disease", "c", "flu", None, 3, 2, Decimal("5.01"), Decimal("66.67")),
        ("overall", None, None, None, 5, 4, Decimal("1.75"), 50),
    ],
}
BUILDERS = {tables.SERVICE_SUMMARIES: service_summaries, **tables.BUILDERS}


@pytest.fixture(scope="module", params=["one task", "sorted blocks", "shared totals"])
def built(request, spark, tmp_path_factory) -> dict[str, list[tuple]]:
    inputs = {
        "hospitals": HOSPITALS,
        "doctors": DOCTORS,
        "consultations": CONSULTATIONS,
    }
    records = {
        name: [dict(zip(rows[0], row)) for row in rows[1:]]
        for name, rows in inputs.items()
    }
    snapshot = Snapshot.load(
        spark, write_tables(tmp_path_factory.mktemp("tiny"), records)
    )
    if request.param == "shared totals":
        measures = snapshot.volume().drop("consultation_count").columns
        snapshot = snapshot.shared(
            TREND_KEYS, (*DISEASE, "doctor_id"), measures=measures
        )
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "sorted blocks":
            patch.setattr("clinimart.operators.ranking.ONE_TASK_ROWS", 0)
        results = run_in_parallel(
            spark,
            lambda build: collect_sorted_tuples(build(snapshot)),
            BUILDERS.values(),
        )
    return dict(zip(BUILDERS, results))


@pytest.mark.parametrize("mart", BUILDERS)
def test_mart_matches_expected_rows(built, mart):
    assert built[mart] == EXPECTED[mart]


def test_measure_missing_from_shared_aggregates_raises(spark, awkward_dir):
    build_trend = tables.BUILDERS[tables.CONSULTATION_TREND]
    mart_df = build_trend(Snapshot.load(spark, awkward_dir).shared(TREND_KEYS))
    assert mart_df.select("consultation_count").collect()
    with pytest.raises(Exception, match="shared measures"):
        mart_df.select("male_ratio").collect()
