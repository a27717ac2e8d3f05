"""Approximate distinct patient counts per hospital, per city and overall."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, hll_union_agg, lit

from clinimart.functions.sketches import id_sketch, hll_union_estimate
from clinimart.marts.snapshot import Snapshot


def patient_reach(snapshot: Snapshot) -> DataFrame:
    """Estimate ``patient_count`` per ``scope`` and ``member``, with about 1% relative error.

    HyperLogLog sketches are built per doctor and merged at each coarser level. Duplicates don't
    affect a sketch, so the feed doesn't need to be deduplicated first.
    """
    hospitals = snapshot.hospitals.withColumn(
        "hospital", col("hospital_id").cast("string")
    )
    member_by_scope = create_map(
        lit("hospital"), "hospital", lit("city"), "city", lit("overall"), lit("all")
    )
    return (
        snapshot.visits.dropna(subset="patient_id")
        .groupBy("doctor_id")
        .agg(id_sketch("patient_id").alias("patients"))
        .join(snapshot.doctors, "doctor_id", "left")
        .groupBy("hospital_id")
        .agg(hll_union_agg("patients").alias("patients"))
        .join(hospitals, "hospital_id", "left")
        .select(explode(member_by_scope).alias("scope", "member"), "patients")
        .dropna(subset="member")
        .groupBy("scope", "member")
        .agg(hll_union_estimate("patients").alias("patient_count"))
    )
