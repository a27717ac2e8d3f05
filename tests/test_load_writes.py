"""Test that loads write outcome partitions without a sort, even in an external SparkSession."""

from clinimart.collection.files import collect_files
from clinimart.session import OPEN_WRITERS_SETTING, enable_concurrent_writers
from clinimart.sources.folder import get_table_delivery
from tests.support import write_tables


def test_load_avoids_sort_on_partitioned_write(spark, warehouse, settings, tmp_path):
    def plan_has_sort() -> bool:
        [plan] = warehouse.sql(
            "EXPLAIN INSERT INTO t SELECT id, id % 2 FROM range(3)"
        ).first()
        return "Sort" in plan

    settings({OPEN_WRITERS_SETTING: "0"})
    spark.conf.unset(OPEN_WRITERS_SETTING)
    warehouse.sql(
        "CREATE TABLE t (id long, outcome long) USING parquet PARTITIONED BY (outcome)"
    )
    assert plan_has_sort()
    data_dir = write_tables(tmp_path, {"consultations": [{"consultation_id": 1}]})
    assert (
        collect_files(
            warehouse, get_table_delivery(data_dir, "consultations"), "feed"
        ).accepted
        == 1
    )
    assert not plan_has_sort()


def test_enable_concurrent_writers_preserves_explicit_setting(spark, settings):
    settings({OPEN_WRITERS_SETTING: "0"})
    enable_concurrent_writers(spark)
    assert spark.conf.get(OPEN_WRITERS_SETTING) == "0"
