"""Treatment cost mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from clinimart.functions.measures import rounded_ratio, sum_columns
from clinimart.marts.diseases import DISEASE
from clinimart.marts.snapshot import GRAIN_COLUMN, Snapshot


def treatment_cost(snapshot: Snapshot) -> DataFrame:
    """Return average cost and satisfaction rate per ``scope``: 'disease', 'city' and 'overall'.

    Only costs in plain decimal notation are included. The city comes from the doctor's hospital and
    is null if either is unknown. A single pass aggregates by disease and by doctor. City and overall
    rows are rolled up from the doctor totals, which avoids joining individual consultations.
    """
    scopes = when(col(GRAIN_COLUMN) == 0, lit(["disease"])).otherwise(
        lit(["city", "overall"])
    )
    avg_cost = rounded_ratio(F.sum("cents_sum"), F.sum("costed_count") * 100)
    satisfaction_rate = rounded_ratio(
        F.sum("satisfied_count") * 100, F.sum("rated_count")
    )
    return (
        snapshot.volumes(DISEASE, ["doctor_id"])
        .join(snapshot.doctors, "doctor_id", "left")
        .join(snapshot.hospitals, "hospital_id", "left")
        .withColumn("scope", explode(scopes))
        .groupBy(
            "scope", *DISEASE, when(col("scope") == "city", col("city")).alias("city")
        )
        .agg(
            *sum_columns("consultation_count", "costed_count"),
            avg_cost.cast("decimal(10,2)").alias("avg_treatment_cost"),
            satisfaction_rate.cast("decimal(5,2)").alias("satisfaction_rate"),
        )
    )
