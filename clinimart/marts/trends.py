"""Daily trend marts. Consultations without a valid date are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from clinimart.functions.measures import percent, sum_columns
from clinimart.marts.measures import mean_interactions
from clinimart.marts.snapshot import Snapshot

TREND_KEYS = ("consultation_date", "consultation_method")


def consultation_trend(snapshot: Snapshot) -> DataFrame:
    """Compute volume, mean interactions and gender percentages per day and consultation method."""
    return (
        snapshot.volume(*TREND_KEYS)
        .dropna(subset="consultation_date")
        .select(
            *TREND_KEYS,
            "consultation_count",
            mean_interactions(),
            percent("male_count", "consultation_count").alias("male_ratio"),
            percent("female_count", "consultation_count").alias("female_ratio"),
        )
    )


def patient_trend(snapshot: Snapshot) -> DataFrame:
    """Count consultations, new patients and returning patients per day.

    Visits are aggregated per patient and day first, so each window partition is bounded by the
    number of days.
    """
    day = col("consultation_date")
    has_patient_id = col("patient_id").isNotNull()
    return (
        snapshot.volume("patient_id", "consultation_date")
        .filter(day.isNotNull())
        .withColumn(
            "is_first", day == F.min(day).over(Window.partitionBy("patient_id"))
        )
        .groupBy(day)
        .agg(
            *sum_columns("consultation_count"),
            count_if(has_patient_id & col("is_first")).alias("new_patient_count"),
            count_if(has_patient_id & ~col("is_first")).alias("return_patient_count"),
        )
    )
