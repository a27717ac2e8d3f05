from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from clinimart.collection import sql, stored_tasks, tasks
from clinimart.collection.files import collect_files
from clinimart.collection.incremental import (
    collect_increment,
    increment_history,
    write_increment,
)
from clinimart.collection.run_log import next_run, read_run_log
from clinimart.collection.stored_tasks import CollectionTask, TaskRunLog
from clinimart.collection.validation import LoadCounts
from clinimart.sources.deliveries import Delivery
from clinimart.sources.folder import load_table
from clinimart.sources.journal import Journal
from clinimart.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    create_df,
    stopping_at,
    collect_sorted_tuples,
)

SUMMARY_COLUMNS = (
    "status",
    "total_records",
    "success_records",
    "failed_records",
    "filtered_records",
)


@pytest.fixture
def csv_delivery(tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "a.csv").write_bytes(
        b'id,note,n\n1," a,""b""\\\r\nc ",5\n2,"",7\n3,x,\n4,y,0\nfive,z,1\n6,short\n'
    )
    (tmp_path / "b.csv").write_bytes("id,note,n\r\n7,问诊,9\r\n".encode())
    return Delivery(str(tmp_path), "CSV", "id long, note string, n int")


def test_csv_rows_are_loaded_filtered_or_quarantined(warehouse, csv_delivery):
    load_counts = collect_files(
        warehouse,
        csv_delivery,
        "t",
        condition="id <> 4",
        rules={"no_count": col("n").isNull()},
        derived={"twice": col("n") * 2},
        columns=["id", "note", "twice"],
    )
    assert load_counts == LoadCounts(accepted=3, rejected=3, filtered=1)
    assert collect_sorted_tuples(warehouse.read("t")) == [
        (1, ' a,"b"\\\r\nc ', 10, 1),
        (2, None, 14, 1),
        (7, "问诊", 18, 1),
    ]
    assert collect_sorted_tuples(
        warehouse.read("t_rejected"), "note", "reject_reason", "file_name"
    ) == [
        ("short", "unparsed", "a.csv"),
        ("x", "no_count", "a.csv"),
        ("z", "unparsed", "a.csv"),
    ]
    assert collect_sorted_tuples(read_run_log(warehouse, "t"), *SUMMARY_COLUMNS) == [
        ("completed", 6, 3, 3, 1)
    ]


def test_malformed_json_lines_are_rejected_with_raw_text(warehouse, tmp_path):
    # The malformed lines are synthetic test data.
    malformed = [
        '{"id": 3, "note": "cut',
        '{"id": "x", "note": "y"}',
        '{"id": 0}{"id": 1}',
        "null",
    ]
    lines = ['{"id": 1, "note": ""}', '{"id": 2}', *malformed, "", '{"id": 9}']
    (tmp_path / "a.json").write_text("\n".join(lines))
    delivery = Delivery(str(tmp_path), "json", "id long, note string")
    assert collect_files(warehouse, delivery, "t", "id < 3") == LoadCounts(2, 4, 1)
    assert collect_sorted_tuples(warehouse.read("t"), "id", "note") == [
        (1, ""),
        (2, None),
    ]
    assert collect_sorted_tuples(
        warehouse.read("t_rejected"), "raw_text", "file_name"
    ) == [(line, "a.json") for line in sorted(malformed)]


def test_load_overwrites_uncommitted_run_and_keeps_committed_run(
    warehouse, csv_delivery
):
    with stopping_at(Journal, "write"):
        collect_files(warehouse, csv_delivery, "t")
    collect_files(warehouse, csv_delivery, "t", "id = 1")
    collect_files(warehouse, csv_delivery, "t", "id = 2")
    assert collect_sorted_tuples(warehouse.read("t"), "id", "run_number") == [
        (1, 1),
        (2, 2),
    ]


def test_failed_run_is_logged(warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        collect_files(
            warehouse, Delivery(str(tmp_path / "absent"), "csv", "id long"), "t"
        )
    (record,) = read_run_log(warehouse, "t").collect()
    assert record.status == "failed" and "absent" in record.error_message


def test_crash_before_watermark_commit_does_not_lose_or_duplicate_rows(
    spark, warehouse
):
    timestamps = [datetime(2026, 3, 8, 2, 30, 0, micros) for micros in (1, 2, 2, 3)]

    def create_source_df(row_count):
        return create_df(
            spark, "at timestamp_ntz", [(ts,) for ts in timestamps[:row_count]]
        )

    collect_increment(warehouse, create_source_df(0), "at", "t")
    collect_increment(warehouse, create_source_df(1), "at", "t")
    write_increment(warehouse, create_source_df(3), "at", "t", next_run(warehouse, "t"))
    collect_increment(warehouse, create_source_df(4), "at", "t")
    collect_increment(warehouse, create_source_df(4), "at", "t")
    assert collect_sorted_tuples(warehouse.read("t"), "at") == collect_sorted_tuples(
        create_source_df(4)
    )
    assert collect_sorted_tuples(increment_history(warehouse, "at", "t")) == [
        (1, None, None, 0, 0),
        (2, None, timestamps[0], 1, 1),
        (3, timestamps[0], timestamps[3], 3, 4),
        (4, timestamps[3], timestamps[3], 0, 4),
    ]


def test_runs_are_counted_once_across_overlapping_and_interrupted_merges(
    spark, awkward_dir, warehouse
):
    runs_df = load_table(spark, awkward_dir, "collection_runs")
    tasks.merge_runs(warehouse, runs_df.filter("status = 'completed'"))
    with stopping_at(Warehouse, "swap"):
        tasks.merge_runs(warehouse, runs_df.filter("duration > 0"))
    tasks.merge_runs(warehouse, runs_df.filter("duration IS NULL"))
    tasks.merge_runs(warehouse, runs_df)
    assert_matches_sql(tasks.task_totals(warehouse), sql.MERGE_TASK_TOTALS, awkward_dir)


def test_run_and_its_records_are_counted_once_across_status_updates(spark, warehouse):
    run = {"run_id": 1, "task_id": 5, "total_records": 9}
    for statuses in (
        ["running"],
        ["completed", "running", "completed"],
        ["running"],
        ["completed"],
    ):
        updates = [run | {"status": status} for status in statuses]
        tasks.merge_runs(warehouse, create_df(spark, "collection_runs", updates))
    totals = collect_sorted_tuples(
        tasks.task_totals(warehouse), "status", "run_count", "total_records"
    )
    assert totals == [("completed", 1, 9)]


def test_null_watermark_rows_are_loaded_once_then_counted_as_skipped(spark, warehouse):
    values = [(None,), (None,), (1,), (None,), (2,)]
    runs = [
        collect_increment(
            warehouse, create_df(spark, "n int", values[:row_count]), "n", "t"
        )
        for row_count in (0, 2, 2, 3, 5)
    ]
    assert [(run.tally.accepted, run.passed_over) for run in runs] == [
        (0, 0),
        (2, 0),
        (0, 2),
        (1, 2),
        (1, 3),
    ]
    assert collect_sorted_tuples(warehouse.read("t"), "n") == [
        (None,),
        (None,),
        (1,),
        (2,),
    ]


def test_crlf_csv_load_preserves_embedded_line_breaks(warehouse, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'id,note\r\n1,"a\r\nb"\r\n2,"c\nd\re\r"\r\n3,f\r\n4,\r\n'
    )
    delivery = Delivery(str(tmp_path), "csv", "id int, note string", line_ends="crlf")
    assert collect_files(warehouse, delivery, "t") == LoadCounts(accepted=4)
    loaded_rows = collect_sorted_tuples(warehouse.read("t"), "id", "note")
    assert loaded_rows == [(1, "a\r\nb"), (2, "c\nd\re\r"), (3, "f"), (4, None)]


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "a.csv").write_text("id\n" + "".join(f"{n}\n" for n in range(5000)))
    df = Delivery(str(tmp_path), "csv", "id long", {"multiLine": "false"}).read(spark)
    assert df.rdd.getNumPartitions() > 4 and collect_sorted_tuples(df, "id") == [
        (n,) for n in range(5000)
    ]


def test_stored_tasks_cast_quarantine_log_and_isolate_failures(
    spark, warehouse, serving
):
    # The malformed costs are synthetic test data.
    serving.recreate(
        "fees",
        create_df(spark, "id int, cost string", [(0, "0"), (1, "2"), (2, "n/a")]),
    )
    task = CollectionTask(
        "fees", serving.database, "fees", "id", "paid", "id > 0", {"cost": "int"}
    )
    for definition in (
        task,
        replace(task, name="gone", source_table="absent", target_table="none"),
    ):
        stored_tasks.define_task(warehouse, definition)
    with pytest.raises(ValueError, match="already collects"):
        stored_tasks.define_task(warehouse, replace(task, name="rival"))

    assert stored_tasks.run_tasks(warehouse) == {"fees": "completed", "gone": "failed"}
    serving.append(
        "fees", create_df(spark, "id int, cost string", [(2, "7"), (3, " 4")])
    )
    stored_tasks.run_tasks(warehouse, ["fees"])
    assert collect_sorted_tuples(warehouse.read("paid"), "id", "cost") == [
        (1, 2),
        (3, 4),
    ]
    assert collect_sorted_tuples(
        warehouse.read("paid_rejected"), "cost", "reject_reason"
    ) == [("n/a", "cost")]

    log = TaskRunLog(warehouse)
    log.start("fees")
    assert stored_tasks.run_tasks(warehouse, ["fees"]) == {"fees": "refused"}
    columns = (
        "task_name",
        "run_number",
        "status",
        "mark_after",
        "task_total_records",
        "target_rows",
    )
    assert collect_sorted_tuples(log.runs(), *columns) == [
        ("fees", 1, "completed", "2", 2, 1),
        ("fees", 2, "completed", "3", 3, 2),
        ("fees", 3, "running", None, None, None),
        ("gone", 1, "failed", None, 0, 0),
    ]
    assert collect_sorted_tuples(log.entries("gone", 1, "ERROR"), "message") == [
        ("table absent doesn't exist",)
    ]
