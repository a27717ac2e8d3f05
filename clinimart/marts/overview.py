"""The six service summaries and the overview indicators derived from them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from clinimart.functions.dates import timestamp_literal
from clinimart.functions.measures import sum_columns
from clinimart.marts.snapshot import (
    GRAIN_COLUMN,
    Snapshot,
    aggregate_by_grain,
    parse_visits,
    deduplicate_visits,
)
from clinimart.operators.totals import stack
from clinimart.session import staged

# Maps each summary to the dimension column that supplies its members.
SUMMARY_KEYS = {
    "hospital": "hospital_id",
    "doctor": "doctor_id",
    "day": "consultation_date",
    "disease": "disease_name",
    "city": "city",
    "department": "department",
}

# Maps each summary to the indicator name used by the dashboard.
INDICATOR_NAMES = {
    "hospital": "医院总数",
    "doctor": "医生总数",
    "day": "问诊总量",
    "disease": "疾病种类",
    "city": "城市数量",
    "department": "科室数量",
}


def service_summaries(snapshot: Snapshot) -> DataFrame:
    """Count consultations per ``summary`` and ``member``. Each summary sums to the grand total.

    A single pass aggregates by doctor, day and disease. Hospital, city and department counts are
    rolled up from the doctor counts, which avoids joining individual consultations.
    """
    counts = snapshot.volumes(["doctor_id"], ["consultation_date"], ["disease_name"])
    members = (
        when(
            col(GRAIN_COLUMN) == 0,
            _build_member_array("doctor", "hospital", "city", "department"),
        )
        .when(col(GRAIN_COLUMN) == 1, _build_member_array("day"))
        .otherwise(_build_member_array("disease"))
    )
    return (
        counts.join(snapshot.doctors, "doctor_id", "left")
        .join(snapshot.hospitals, "hospital_id", "left")
        .select(inline(members), "consultation_count")
        .groupBy("summary", "member")
        .agg(*sum_columns("consultation_count"))
    )


def overview_indicators(summaries: DataFrame, run_time: datetime) -> DataFrame:
    """Return exactly six rows: the daily summary's total and each other summary's member count."""

    def build_indicator(summary: str) -> Column:
        in_summary = col("summary") == summary
        if summary == "day":
            return F.sum(when(in_summary, col("consultation_count")))
        return count_if(in_summary & col("member").isNotNull())

    wide_df = summaries.agg(
        *[build_indicator(key).alias(name) for key, name in INDICATOR_NAMES.items()]
    )
    return _unpivot_indicators(wide_df).withColumn(
        "etl_time", timestamp_literal(run_time)
    )


def indicator_history(
    consultations: DataFrame, doctors: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Compute point-in-time indicators for each doctor snapshot from the data loaded by that date.

    Doctors and diseases are counted from the first load they appear in. Running totals over load
    dates replace one pass per snapshot, so the cost does not grow with the number of snapshots.
    """
    keys = ("dt", "doctor_id", "disease_name")
    visits = deduplicate_visits(parse_visits(consultations), keys).withColumn(
        "load", col("dt")
    )
    measures = count("*").alias("consultation_count"), F.min("load").alias("first_dt")
    totals = staged(aggregate_by_grain(visits, [[key] for key in keys], *measures))

    def get_first_load_dates(key: str) -> DataFrame:
        return totals.dropna(subset=key).select(key, "first_dt")

    def count_new_members(summary: str) -> DataFrame:
        by_load_date = get_first_load_dates(SUMMARY_KEYS[summary]).groupBy(
            col("first_dt").alias("dt")
        )
        return by_load_date.agg(count("*").alias(summary))

    active_doctors = get_first_load_dates("doctor_id")
    is_active = col("first_dt") <= col("dt")
    snapshot_summaries = ("hospital", "city", "department")
    snapshots = (
        doctors.join(active_doctors, "doctor_id", "left")
        .groupBy("dt", "hospital_id", "department")
        .agg(F.min("first_dt").alias("first_dt"))
        .join(hospitals, "hospital_id", "left")
        .groupBy("dt")
        .agg(
            lit(True).alias("is_snapshot"),
            *[
                count_distinct(when(is_active, col(SUMMARY_KEYS[summary]))).alias(
                    summary
                )
                for summary in snapshot_summaries
            ],
        )
    )
    load_counts = totals.dropna(subset="dt").select(
        "dt", col("consultation_count").alias("day")
    )

    # The timeline has at most four rows per calendar day, so an unpartitioned window is safe.
    timeline = stack(
        [
            snapshots,
            load_counts,
            count_new_members("doctor"),
            count_new_members("disease"),
        ]
    ).fillna(0)
    running_window = Window.orderBy("dt")
    values = [
        (
            col(summary)
            if summary in snapshot_summaries
            else F.sum(summary).over(running_window)
        ).alias(name)
        for summary, name in INDICATOR_NAMES.items()
    ]
    return _unpivot_indicators(
        timeline.select("dt", "is_snapshot", *values).filter("is_snapshot"), "dt"
    )


def _build_member_array(*summaries: str) -> Column:
    return array(
        *[
            struct(
                lit(summary).alias("summary"),
                col(SUMMARY_KEYS[summary]).cast("string").alias("member"),
            )
            for summary in summaries
        ]
    )


def _unpivot_indicators(wide_df: DataFrame, *id_cols: str) -> DataFrame:
    value_cols = list(INDICATOR_NAMES.values())
    return wide_df.unpivot(
        list(id_cols), value_cols, "indicator_name", "indicator_value"
    )
