"""A synthetic feed with duplicate rows, sized to span many small partitions."""

from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from clinimart.defaults import SNAPSHOT_DT
from tests.support import write_tables

NUM_CONSULTATIONS = 600
MAX_ROWS_PER_PARTITION = 200


def write_feed_with_duplicates(
    output_dir: Path, copied: int = NUM_CONSULTATIONS
) -> str:
    consultations = [
        {
            "consultation_id": n,
            "doctor_id": n % 41,
            "consultation_time": "2026-04-01 08:00:00",
            "consultation_method": "text",
            "disease_name": f"disease {n % 3}",
            "complaint": "cough",
            "dt": SNAPSHOT_DT,
        }
        for n in range(NUM_CONSULTATIONS)
    ]
    doctors = [
        {
            "doctor_id": n,
            "hospital_id": n,
            "department": f"ward {n % 2}",
            "dt": SNAPSHOT_DT,
        }
        for n in range(40)
    ]
    hospitals = [{"hospital_id": n, "city": f"city {n % 5}"} for n in range(39)]
    feed = consultations + consultations[:copied]
    tables = {"consultations": feed, "doctors": doctors, "hospitals": hospitals}
    return write_tables(output_dir, tables)


def get_partition_sizes(df: DataFrame) -> list[int]:
    return list(Counter(df.select(spark_partition_id()).collect()).values())


def assert_deduplicated_in_small_partitions(df: DataFrame) -> None:
    sizes = get_partition_sizes(df)
    assert (
        sum(sizes) == NUM_CONSULTATIONS and max(sizes) <= MAX_ROWS_PER_PARTITION
    ), sizes
