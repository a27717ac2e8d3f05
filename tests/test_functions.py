from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import DataType

from clinimart.defaults import NOW
from clinimart.functions import clients
from clinimart.functions.conversions import try_convert
from clinimart.functions.dates import age_label, parse_strict_date, truncate_to_seconds
from clinimart.functions.measures import band, decimal_mean, rounded_ratio
from clinimart.functions.text import contains_ignore_case, mask_text
from tests.support import create_df


def assert_expression_results(
    spark, input_type: str, expression, cases: list[tuple]
) -> None:
    """Check the expression against ``(input, expected)`` pairs, with the input in column ``v``."""
    input_df = create_df(spark, f"v {input_type}", [(value,) for value, _ in cases])
    assert [row[0] for row in input_df.select(expression).collect()] == [
        expected for _, expected in cases
    ]


def test_parse_strict_date_requires_valid_iso_date(spark):
    invalid_inputs = [
        None,
        "",
        "2025",
        "2025-3-7",
        "2025-02-30",
        "2023-02-29",
        "0000-01-01",
        " 2025-03-07",
    ]
    valid_cases = [
        ("2024-02-29", date(2024, 2, 29)),
        ("2025-03-07 99:99", date(2025, 3, 7)),
    ]
    assert_expression_results(
        spark,
        "string",
        parse_strict_date("v"),
        valid_cases + [(text, None) for text in invalid_inputs],
    )


@pytest.mark.parametrize(
    ("given", "wanted", "cases"),
    [
        (
            "string",
            "boolean",
            [(" ON ", True), ("off", False), ("", False), ("maybe", True)],
        ),
        ("double", "boolean", [(0.5, False), (-1.0, True), (0.0, False)]),
        ("double", "int", [(-2.9, -2), (3e10, None), (float("nan"), None)]),
        ("string", "int", [(" -2.9 ", -2), ("7", 7), ("", None), ("3000000000", None)]),
        ("string", "double", [(" 1.5 ", 1.5), ("1e3", 1000.0), ("x", None)]),
        (
            "string",
            "decimal(4,2)",
            [(" 12.5", Decimal("12.50")), ("123", None), ("1.234", None)],
        ),
        ("string", "date", [(" 2025-03-07 10:00", date(2025, 3, 7)), ("2025", None)]),
        (
            "string",
            "timestamp_ntz",
            [("2026-03-08 02:30:00.9", datetime(2026, 3, 8, 2, 30))],
        ),
        ("string", "array<int>", [("[1, 2]", [1, 2]), ("[1,", None)]),
        ("boolean", "int", [(True, 1), (False, 0)]),
        ("decimal(5,2)", "string", [(Decimal("4.7"), "4.70"), (Decimal(0), "0.00")]),
        ("binary", "string", [(b"\x0a\xff", "0aff")]),
        ("array<int>", "string", [([1, None], "[1,null]")]),
    ],
)
def test_conversions(spark, given, wanted, cases):
    expression = try_convert(
        col("v"), DataType.fromDDL(given), DataType.fromDDL(wanted)
    )
    assert_expression_results(spark, given, expression, [*cases, (None, None)])


def test_fractional_seconds_are_truncated_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2026, 3, 8, 2, 30, 1, 999999),
    ]
    cases = [(ts, ts.replace(microsecond=0)) for ts in timestamps]
    assert_expression_results(spark, "timestamp_ntz", truncate_to_seconds("v"), cases)


def test_mask_text_preserves_length_in_code_points(spark):
    cases = [
        ("abcdef", "abc***"),
        ("abc", "***"),
        (None, ""),
        ("", ""),
        ("😀😀 😀", "😀😀 *"),
    ]
    assert_expression_results(spark, "string", mask_text("v"), cases)


def test_contains_ignore_case_treats_wildcards_as_literals(spark):
    assert_expression_results(
        spark,
        "string",
        contains_ignore_case("v", "L_n%"),
        [("al_N%", True), ("lane", False)],
    )


def test_age_labels_use_whole_units(spark):
    labels = {
        0: "1分钟前",
        3599: "59分钟前",
        3600: "1小时前",
        86399: "23小时前",
        86400: "1天前",
    }
    cases = [(NOW - timedelta(seconds=age), label) for age, label in labels.items()]
    assert_expression_results(
        spark, "timestamp_ntz", age_label("v", NOW), [*cases, (None, "最近")]
    )


def test_age_under_one_hour_can_be_labelled_just_now(spark):
    labels = {0: "刚刚", 3599: "刚刚", 3600: "1小时前"}
    cases = [(NOW - timedelta(seconds=age), label) for age, label in labels.items()]
    assert_expression_results(
        spark,
        "timestamp_ntz",
        age_label("v", NOW, in_minutes=False),
        [*cases, (None, "最近")],
    )


def test_band_lower_bounds_are_inclusive(spark):
    cases = [(-1, "low"), (9, "low"), (10, "mid"), (20, "high"), (None, None)]
    assert_expression_results(
        spark, "int", band("v", [10, 20], ["low", "mid", "high"]), cases
    )


def test_ratio_rounds_half_away_from_zero(spark):
    cases = [(2675, Decimal("2.68")), (-125, Decimal("-0.13")), (1004, Decimal("1.00"))]
    assert_expression_results(spark, "int", rounded_ratio("v", lit(1000)), cases)


def test_decimal_mean_returns_identical_doubles_for_equal_means(spark):
    mean = decimal_mean(col("v") * lit(Decimal("4.10")), "v")
    assert_expression_results(
        spark, "int", mean, [(count, 4.1) for count in range(1, 50)] + [(0, None)]
    )


def test_user_agent_parsing_uses_first_matching_rule(spark):
    labels = array(
        clients.browser("v"), clients.operating_system("v"), clients.device_type("v")
    )
    cases = [
        ("Windows Edge Chrome Safari", ["Chrome", "Windows", "Desktop"]),
        ("iPhone like Mac Safari", ["Safari", "macOS", "Mobile"]),
        ("Android Linux", ["Unknown", "Linux", "Mobile"]),
        ("chrome", ["Unknown", "Unknown", "Desktop"]),
        ("", ["unknown"] * 3),
    ]
    assert_expression_results(spark, "string", labels, cases)
