import os
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from clinimart.paths import remove_own_folder
from clinimart.session import (
    checkpointed,
    clearing_scratch,
    run_in_parallel,
    get_shared_folder,
    staged,
)
from clinimart.sources.folder import ParquetFolder, register_tables
from clinimart.sources.journal import Journal
from clinimart.sources.ledger import IDS_PER_RANGE_BITS, Ledger
from clinimart.sources.relational import RelationalDatabase
from clinimart.sources.schemas import TABLE_COLUMNS, schema_of
from clinimart.sources.store import MissingTable
from clinimart.sources.warehouse import Warehouse
from clinimart.sync.exporting import export_tables
from clinimart.sync.inspection import census
from tests.support import (
    inject_failure,
    get_executed_plan,
    create_df,
    stopping_at,
    collect_sorted_tuples,
)


def test_declared_schemas_match_parquet_schemas(spark, sample_dir):
    folder = ParquetFolder(spark, sample_dir)
    assert folder.names() == sorted(
        path.stem for path in Path(sample_dir).glob("*.parquet")
    )
    for table in TABLE_COLUMNS:
        assert folder.schema_of(table) == schema_of(table)


def test_parquet_folder_supports_arbitrary_table_names_and_schemas(
    spark, warehouse, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "ads_x.parquet"))
    (tmp_path / "notes.txt").touch()
    folder = ParquetFolder(spark, str(tmp_path))
    assert collect_sorted_tuples(census(folder, pattern="ads_*")) == [
        ("ads_x", 3),
        ("total", 3),
    ]
    assert export_tables(folder, warehouse, prefix="copy_").succeeded
    register_tables(warehouse, folder.path, folder.names())
    assert (
        warehouse.count("copy_ads_x")
        == warehouse.sql("SELECT id FROM ads_x").count()
        == 3
    )


def test_missing_file_raises_missing_table(spark, warehouse, tmp_path):
    with pytest.raises(MissingTable):
        ParquetFolder(spark, str(tmp_path)).read("doctors")
    with pytest.raises(MissingTable):
        register_tables(warehouse, str(tmp_path), ["doctors"])


def test_register_tables_accepts_relative_path(spark, warehouse, awkward_dir):
    register_tables(warehouse, os.path.relpath(awkward_dir), ["doctors"])
    assert (
        warehouse.count("doctors")
        == ParquetFolder(spark, awkward_dir).count("doctors")
        > 0
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark, warehouse):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpointed(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir in staged(spark.range(3)).inputFiles()[0]
    assert checkpoint_dir in warehouse.location


def test_scratch_cleanup_removes_only_dirs_created_in_context(spark, tmp_path):
    existing_df = staged(spark.range(1))
    with clearing_scratch():
        database = Warehouse.scratch(spark).database
        (file,) = staged(spark.range(1).coalesce(1)).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).parent.exists() and existing_df.count() == 1
    assert not spark.catalog.databaseExists(database)
    with pytest.raises(KeyError):
        remove_own_folder(spark, str(tmp_path))


def test_job_deletes_only_its_own_expired_versions(spark, warehouse):
    for size in range(25):
        warehouse.swap("t", spark.range(size, numPartitions=1))
    retained_versions = warehouse.unused_versions("t")
    assert len(retained_versions) == 24
    zero_retention_warehouse = Warehouse(
        spark, warehouse.database, retention=timedelta(0)
    )
    for size in range(4):
        zero_retention_warehouse.swap("t", spark.range(size))
    assert (
        len(set(zero_retention_warehouse.unused_versions("t")) ^ set(retained_versions))
        == 2
    )
    assert warehouse.count("t") == 3


@pytest.mark.parametrize("method", ["recreate", "overwrite"])
def test_failed_or_aborted_replace_preserves_existing_rows(spark, target, method):
    def abort_write():
        raise RuntimeError("stopped")

    target.recreate("t", spark.range(160))
    with pytest.raises(Exception, match="stopped"):
        getattr(target, method)("t", inject_failure(spark.range(9), col("id") == 7))
    with pytest.raises(RuntimeError, match="stopped"):
        getattr(target.guarded(abort_write), method)("t", spark.range(9))
    assert target.names() == ["t"] and target.count("t") == 160


def test_externally_created_table_can_be_overwritten_and_recreated(spark, warehouse):
    spark.range(3).write.saveAsTable(f"{warehouse.database}.t")
    warehouse.overwrite("t", spark.range(2))
    assert warehouse.unused_versions("t") == [f"{warehouse.location}/t"]
    warehouse.recreate("t", create_df(spark, "name string", [("new",)]))
    assert collect_sorted_tuples(warehouse.read("t")) == [("new",)]


def test_failed_overwrite_preserves_partitioned_table(spark, warehouse):
    stored_df = warehouse.overwrite_partition("t", spark.range(8), "20240101")
    with pytest.raises(Exception, match="stopped"):
        warehouse.overwrite("t", inject_failure(stored_df, col("id") == 7))
    assert warehouse.count("t") == 8


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert Path(
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    ).is_dir()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_partition_overwrite_preserves_other_partition_files(
    spark, warehouse, settings, mode
):
    settings({"spark.sql.sources.partitionOverwriteMode": mode})
    df = create_df(spark, "a int, b string", [(1, "x")])
    warehouse.overwrite_partition("t", df, "20240101", then_by=["b"])
    files = warehouse.read("t").inputFiles()
    reordered_df = df.select("b", "a")
    for _ in range(2):
        stored_df = warehouse.overwrite_partition(
            "t", reordered_df, "20240102", then_by=["b"]
        )
        assert collect_sorted_tuples(stored_df) == [(1, "20240102", "x")]
    assert warehouse.overwrite_partition(
        "t", df.limit(0), "20240102", then_by=["b"]
    ).isEmpty()
    assert warehouse.read("t").inputFiles() == files


def test_swap_is_atomic_and_can_read_from_target_table(spark, tmp_path):
    warehouse = Warehouse.create(spark, "swapped", str(tmp_path / "with space"))
    warehouse.recreate("t", spark.range(8))
    with pytest.raises(Exception, match="stopped"):
        warehouse.swap("t", inject_failure(warehouse.read("t"), col("id") == 7))
    assert warehouse.count("t") == 8
    warehouse.swap("t", warehouse.read("t").filter("id < 2"))
    assert collect_sorted_tuples(warehouse.read("t")) == [(0,), (1,)]
    warehouse.recreate(
        "t", warehouse.read("t").select(col("id").cast("string").alias("name"))
    )
    assert collect_sorted_tuples(warehouse.read("t")) == [("0",), ("1",)]


def test_partitioned_tables_reject_destructive_writes(spark, warehouse):
    stored_df = warehouse.overwrite_partition("t", spark.range(2), "20240101")
    with pytest.raises(ValueError):
        warehouse.swap("t", stored_df)
    with pytest.raises(ValueError):
        warehouse.overwrite_partitions("t", stored_df, "dt")


def test_full_overwrite_leaves_no_stale_partitions(spark, warehouse, settings):
    df = spark.range(3).withColumn("part", col("id"))
    df.write.partitionBy("part").saveAsTable(f"{warehouse.database}.t")
    warehouse.overwrite("t", df.limit(2))
    assert warehouse.count("t") == 2
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    with pytest.raises(ValueError):
        warehouse.overwrite("t", df.limit(1))


def test_sql_preserves_current_database(spark, warehouse):
    warehouse.recreate("t", spark.range(2))
    assert warehouse.sql("SELECT * FROM t").count() == 2
    assert spark.catalog.currentDatabase() == "default"


def test_journal_supports_concurrent_writes(spark, warehouse):
    journal = Journal(warehouse, "log", "n int")
    assert journal.last("a/b 同步", "n") is None
    run_in_parallel(spark, lambda n: journal.write("a/b 同步", {"n": n}), range(8))
    assert collect_sorted_tuples(journal.entries("a/b 同步"), "n") == [
        (n,) for n in range(8)
    ]
    assert journal.last("a/b 同步", "n").n == 7
    assert warehouse.partition_values("log", "token") == ["entries"]


@pytest.mark.parametrize("small", [0, 100])
def test_ledger_replays_latest_batch_but_rejects_earlier_batches(
    spark, warehouse, monkeypatch, small
):
    monkeypatch.setattr("clinimart.sources.ledger.MAX_BROADCAST_KEYS", small)
    ledger = Ledger(warehouse, "ids", "id")
    ledger.write_unseen(0, spark.range(3))
    for _ in range(2):
        assert collect_sorted_tuples(
            ledger.write_unseen(1, spark.range(2, 5)), "id"
        ) == [(3,), (4,)]
    with pytest.raises(RuntimeError, match="ahead"):
        ledger.write_unseen(0, spark.range(9))
    assert ledger.read().count() == 5


def test_ledger_compacts_partitions_and_prunes_by_key_range(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("clinimart.sources.ledger.RECENT_BATCHES", 2)
    ledger = Ledger(warehouse, "ids", "id")
    ids = [(batch_id // 3 << IDS_PER_RANGE_BITS) + batch_id for batch_id in range(9)]
    for batch_id, new_id in enumerate(ids):
        batch_df = create_df(spark, "id long", [(new_id,), (ids[0],)])
        if batch_id == 4:
            with stopping_at(Warehouse, "append", after=True):
                ledger.write_unseen(batch_id, batch_df)
            assert warehouse.count("ids") == 4
        assert collect_sorted_tuples(ledger.write_unseen(batch_id, batch_df), "id") == [
            (new_id,)
        ]
    assert (
        collect_sorted_tuples(warehouse.read("ids"))
        == collect_sorted_tuples(ledger.read())
        == list(zip(ids, range(9)))
    )
    assert len(warehouse.partition_values("ids_recent", "batch_id")) == 2
    assert len(warehouse.partition_values("ids_history", "segment")) == 3
    pruned_df = ledger.before(9, create_df(spark, "id long", [(ids[0],)]))
    assert collect_sorted_tuples(pruned_df, "batch_id") == [
        (0,),
        (1,),
        (2,),
        (7,),
        (8,),
    ]


def test_values_round_trip_through_every_store(spark, target):
    schema = (
        "id bigint, `a b` string, price decimal(10,2), ok boolean, at timestamp_ntz"
    )
    df = create_df(
        spark,
        schema,
        [
            (
                2**40,
                'it\'s "问诊"\r\n😀',
                Decimal("0.10"),
                True,
                datetime(2026, 1, 2, 3, 4, 5, 6),
            ),
            (None, None, None, None, None),
            (1, "", Decimal("-99999999.99"), False, datetime(1969, 1, 1)),
        ],
    )
    target.recreate("visits", df)
    assert target.names() == ["visits"] and target.exists("VISITS")
    assert target.read("visits").dtypes == df.dtypes
    assert collect_sorted_tuples(target.read("visits")) == collect_sorted_tuples(df)
    with pytest.raises(MissingTable):
        target.read("absent")


def test_relational_reads_are_parallel_and_pushed_down(spark, database):
    database.recreate(
        "t", spark.range(100).withColumns({"n": col("id") % 7, "x": lit(1)})
    )
    filtered_df = database.scan("t", ["id"], "n > 5")
    assert filtered_df.rdd.getNumPartitions() == database.connections
    assert "n > 5], ReadSchema: struct<id:bigint>" in get_executed_plan(filtered_df)
    assert filtered_df.count() == 14
    partition_counts_df = (
        database.scan("t", ["id"], "id >= 80").groupBy(spark_partition_id()).count()
    )
    assert (
        all(size >= 9 for _, size in partition_counts_df.collect())
        and partition_counts_df.count() == 2
    )


def test_nested_values_are_written_to_database_as_json(spark, database):
    database.recreate("t", create_df(spark, "codes array<string>", [(["a", None],)]))
    assert collect_sorted_tuples(database.read("t")) == [('["a",null]',)]


def test_duplicate_rows_from_task_retry_are_not_committed(spark, database, monkeypatch):
    database.recreate("t", spark.range(2))
    original_send = RelationalDatabase._send
    duplicate_dfs = [spark.range(0), spark.range(5, 7)]

    def send_with_duplicates(self, df, staging_table):
        original_send(self, df.union(duplicate_dfs.pop()), staging_table)

    monkeypatch.setattr(RelationalDatabase, "_send", send_with_duplicates)
    database.append("t", spark.range(5, 8))
    assert collect_sorted_tuples(database.read("t")) == [(0,), (1,), (5,), (6,), (7,)]


def test_load_rejected_by_database_preserves_existing_rows(spark, database):
    database.tuned(text_length=3).recreate(
        "t", create_df(spark, "code string", [("old",), (None,)])
    )
    with pytest.raises(Exception, match="length 3"):
        database.overwrite(
            "t", create_df(spark, "code string", [("new",), ("too long",)])
        )
    assert collect_sorted_tuples(database.read("t")) == [(None,), ("old",)]
    assert database.names() == ["t"]
