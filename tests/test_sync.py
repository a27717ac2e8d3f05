import threading
import time
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, java_method, lit

from clinimart.operators.conforming import ValueConversionError, SchemaMismatchError
from clinimart.session import run_in_parallel
from clinimart.sources.attempts import TaskRunningError
from clinimart.sources.folder import load_table
from clinimart.sources.journal import Journal
from clinimart.sources.store import MissingTable
from clinimart.sync import exporting, importing, inspection, queries, reconciling, sql
from clinimart.sync.loading import LoadResult, copy_into, load_rows
from clinimart.sync.task_log import TaskLog
from clinimart.sync.tasks import SyncTask, run_sync
from tests.support import (
    assert_matches_sql,
    create_df,
    stopping_at,
    collect_sorted_tuples,
)

VISITS = [
    (1, 5, "20240101"),
    (2, None, "20240102"),
    (2, None, "20240102"),
    (3, 0, None),
]


@pytest.fixture
def source(spark, warehouse):
    warehouse.recreate("visits", create_df(spark, "id long, n int, dt string", VISITS))
    return warehouse


@pytest.fixture
def log(warehouse):
    return TaskLog(warehouse)


@pytest.fixture
def task(source, serving):
    return SyncTask("copy", source, "visits", serving, "visits")


def test_full_sync_overwrites_rows_and_preserves_schema(spark, task, target, log):
    existing_df = create_df(
        spark, "note string, count double, visit long", [("x", 1.0, 9)]
    )
    target.recreate("visits", existing_df)
    mapped_task = replace(
        task, target=target, mapping={"n": "count", "id": "visit", "ward": "w"}
    )
    for _ in range(2):
        assert run_sync(mapped_task, log) == "success"
    assert collect_sorted_tuples(target.read("visits"), "visit", "count", "note") == [
        (visit_id, count, None) for visit_id, count, _ in VISITS
    ]
    assert target.read("visits").dtypes[:2] == [("note", "string"), ("count", "double")]
    assert log.record(mapped_task.key)[:4] == (2, "success", 100, 4)
    assert log.record(mapped_task.key).error_message is None


def test_incremental_sync_appends_without_deduplicating(task, log):
    run_sync(replace(task, mode="incremental"), log)
    run_sync(replace(task, mode="incremental", condition="n > 0"), log)
    assert collect_sorted_tuples(task.target.read("visits")) == [VISITS[0], *VISITS]
    assert log.record(task.key).row_count == 1


@pytest.mark.parametrize(
    "fault", [{"condition": "nope > 0"}, {"source_table": "absent"}]
)
def test_invalid_task_fails_before_modifying_target(task, log, fault):
    run_sync(task, log)
    invalid_task = replace(task, **fault)
    with pytest.raises((AnalysisException, MissingTable)):
        run_sync(invalid_task, log)
    assert collect_sorted_tuples(task.target.read("visits")) == VISITS
    assert (
        log.record(invalid_task.key).status == "failed"
        and log.record(invalid_task.key).error_message
    )
    run_sync(task, log)
    assert log.record(task.key).error_message is None


def test_cancel_skips_remaining_slices_and_retry_succeeds(task, log):
    sliced_task = replace(task, slice_by="n", cuts=["3", "10"])

    def cancel_after_first_slice(progress):
        assert progress == 25
        with pytest.raises(TaskRunningError):
            run_sync(sliced_task, log)
        assert log.cancel(task.key)

    assert run_sync(sliced_task, log, cancel_after_first_slice) == "cancelled"
    assert not task.target.exists("visits")
    assert not log.cancel(task.key)
    assert run_sync(sliced_task, log) == "success"
    assert collect_sorted_tuples(task.target.read("visits")) == VISITS
    assert [entry[:4] for entry in log.entries(task.key).collect()] == [
        (1, "pending", 0, 0),
        (1, "running", 0, 0),
        (1, "running", 25, 3),
        (1, "cancelled", 25, 3),
        (2, "pending", 0, 0),
        (2, "running", 0, 0),
        (2, "running", 25, 3),
        (2, "running", 50, 4),
        (2, "running", 75, 4),
        (2, "success", 100, 4),
    ]


def test_cancel_interrupts_in_progress_write(task, log):
    def delay_and_schedule_cancel(df):
        threading.Timer(1, log.cancel, [task.key]).start()
        sleep_expr = java_method(
            lit("java.lang.Thread"), lit("sleep"), col("id") * 60_000
        )
        return df.coalesce(1).withColumn("pause", sleep_expr)

    start_time = time.monotonic()
    assert (
        run_sync(
            replace(task, prepare=delay_and_schedule_cancel), log, poll_seconds=0.2
        )
        == "cancelled"
    )
    assert time.monotonic() - start_time < 50
    assert run_sync(task, log) == "success"
    assert collect_sorted_tuples(task.target.read("visits")) == VISITS


@pytest.mark.parametrize("mode", ["full", "incremental"])
def test_cancelled_attempt_cannot_modify_target_after_retry(task, log, mode):
    task.target.recreate("visits", task.source.read("visits").limit(0))
    base_task = replace(task, mode=mode)

    def cancel_and_retry(df):
        assert log.cancel(task.key) and run_sync(base_task, log) == "success"
        return df.withColumn("n", lit(-1))

    assert run_sync(replace(base_task, prepare=cancel_and_retry), log) == "cancelled"
    assert collect_sorted_tuples(task.target.read("visits")) == VISITS
    assert collect_sorted_tuples(
        log.entries(task.key).filter("status = 'success'"), "attempts"
    ) == [(2,)]


def test_cancel_requires_force_once_commit_starts(log):
    log.commit("copy", log.start("copy"))
    assert not log.cancel("copy") and log.record("copy").status == "running"
    assert log.cancel("copy", force=True) and log.start("copy") == 2


def test_task_is_keyed_by_source_and_target_regardless_of_name(task, log):
    def assert_duplicate_task_rejected(df):
        with pytest.raises(TaskRunningError):
            run_sync(replace(task, name="other", target_table="VISITS"), log)
        return df

    run_sync(replace(task, prepare=assert_duplicate_task_rejected), log)
    run_sync(replace(task, name="second", target_table="elsewhere"), log)
    with pytest.raises(AnalysisException):
        run_sync(replace(task, name="renamed", condition="nope"), log)
    assert collect_sorted_tuples(
        log.tasks(), "list_position", "name", "status", "executions", "row_count"
    ) == [
        (1, "second", "success", 1, 4),
        (2, "renamed", "failed", 2, 0),
    ]
    assert log.find("copy") == log.find("renamed") == task.key
    entries = [
        (entry.level, entry.message) for entry in log.entries(task.key).collect()
    ]
    assert entries[0] == ("INFO", "task created") and entries[3] == (
        "INFO",
        "task reused",
    )
    assert [level for level, _ in entries] == ["INFO"] * 5 + ["ERROR"]


def test_only_one_concurrent_start_succeeds(spark, log):
    def try_start(_):
        with suppress(TaskRunningError):
            return log.start("copy")

    assert Counter(run_in_parallel(spark, try_start, range(4))) == {1: 1, None: 3}


def test_task_that_crashed_on_start_can_be_cancelled_and_restarted(log):
    with stopping_at(Journal, "write"):
        log.start("copy")
    with pytest.raises(TaskRunningError):
        log.start("copy")
    assert log.cancel("copy")
    assert log.start("copy") == 2


def test_dry_run_writes_nothing(spark, task, log):
    task.source.recreate("visits", spark.range(99))
    assert (
        replace(task, mapping={"id": "visit"}).dry_run().select("visit").count() == 10
    )
    assert task.target.names() == [] and log.record(task.key) is None


def test_invalid_task_config_is_rejected(task):
    for overrides in (
        {"mode": "merge"},
        {"target": task.source},
        {"cuts": [1]},
        {"batch_size": 0},
    ):
        with pytest.raises(ValueError):
            replace(task, **overrides)


def test_schema_evolution_adds_columns_and_preserves_existing_columns(spark, target):
    assert load_rows(
        target, "t", create_df(spark, "id long, a string", [(1, "x")])
    ) == LoadResult(1)
    assert load_rows(
        target, "t", create_df(spark, "b boolean, ID int", [(True, 2)])
    ) == LoadResult(1, ("b",))
    assert target.read("t").dtypes == [
        ("id", "bigint"),
        ("a", "string"),
        ("b", "boolean"),
    ]
    assert collect_sorted_tuples(target.read("t")) == [(1, "x", None), (2, None, True)]


def test_copy_fails_on_missing_target_table_or_columns(spark, source):
    df = create_df(spark, "id long, ward string, bed int", [(1, "x", 2)])
    with pytest.raises(MissingTable):
        copy_into(source, "absent", df)
    with pytest.raises(SchemaMismatchError, match="ward, bed"):
        copy_into(source, "visits", df)
    assert collect_sorted_tuples(source.read("visits")) == VISITS


def test_invalid_values_are_quarantined_or_fail_strict_import(spark, warehouse):
    warehouse.recreate("t", create_df(spark, "day date, cost decimal(10,2)", []))
    # The malformed values are synthetic test data.
    rows = [(" 1.5", "2024-01-01"), ("n/a", "soon"), ("", None), (None, None)]
    df = create_df(spark, "cost string, day string", rows)
    with pytest.raises(ValueConversionError):
        importing.import_typed(warehouse, "t", df, strict=True)
    assert warehouse.count("t") == 0

    result = importing.import_typed(warehouse, "t", df)
    assert (result.accepted, result.rejected) == (2, 2)
    assert collect_sorted_tuples(warehouse.read("t_rejected")) == [
        ("", None, "cost"),
        ("n/a", "soon", "day"),
    ]


def test_database_import_widens_types_and_truncates_timestamps(
    spark, database, warehouse
):
    timestamp = datetime(2026, 3, 1, 0, 0, 1, 999999)
    schema = (
        "id long, small smallint, price decimal(10,2), at timestamp_ntz, secret string"
    )
    database.recreate(
        "usage",
        create_df(spark, schema, [(1, 2, Decimal("0.10"), timestamp, "x"), (2,)]),
    )
    imported_df = importing.import_table(
        database,
        "usage",
        warehouse,
        None,
        ["id", "small", "price", "at"],
        "at >= '2026-03-01'",
    )
    assert [dtype for _, dtype in imported_df.dtypes] == [
        "bigint",
        "int",
        "decimal(10,2)",
        "timestamp_ntz",
    ]
    assert collect_sorted_tuples(imported_df) == [
        (1, 2, Decimal("0.10"), timestamp.replace(microsecond=0))
    ]
    assert collect_sorted_tuples(TaskLog(warehouse).tasks(), "name", "row_count") == [
        ("import_usage", 1)
    ]


def test_failed_export_does_not_block_other_tables(spark, source, target):
    source.recreate("ranks", spark.range(2))
    report = exporting.export_tables(source, target, ["absent", "visits"])
    assert not report.succeeded
    assert collect_sorted_tuples(report.statuses) == [
        (
            "absent",
            "failed",
            None,
            None,
            None,
            "MissingTable: table absent doesn't exist",
        ),
        ("visits", "success", "ads_visits", 4, 4, None),
    ]
    assert exporting.export_tables(source, target).succeeded
    assert target.names() == ["ads_ranks", "ads_visits"]
    assert collect_sorted_tuples(target.read("ads_visits")) == VISITS


def test_text_export_appends_unless_truncate_is_set(source, target):
    assert exporting.export_as_text(source, "visits", target).written_rows == 4
    exporting.export_as_text(source, "visits", target, "20240101", truncate=True)
    assert (
        exporting.export_as_text(source, "visits", target, "20240102").written_rows == 2
    )
    assert collect_sorted_tuples(target.read("visits"), "id", "n") == [
        ("1", "5"),
        ("2", None),
        ("2", None),
    ]
    with pytest.raises(MissingTable):
        exporting.export_as_text(source, "absent", target)


def test_clipped_export_sets_database_column_length(spark, warehouse, database):
    warehouse.recreate("notes", create_df(spark, "note string", [("abcdef",)]))
    exporting.export_clipped(warehouse, "notes", database, width=4)
    assert collect_sorted_tuples(database.read("ads_notes"), "note") == [("abcd",)]
    with pytest.raises(Exception, match="(?i)length 4"):
        database.append(
            "ads_notes", create_df(spark, "export_id long, note string", [(2, "abcde")])
        )


def test_clipped_audit_logs_have_unique_ids_and_match_reference_sql(spark, awkward_dir):
    exported_df = queries.export_clipped_text(spark, awkward_dir)
    assert_matches_sql(
        exported_df.drop("export_id"), sql.CLIPPED_AUDIT_TEXTS, awkward_dir
    )
    ids = [row.export_id for row in exported_df.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > 0


def test_query_export_supports_replace_append_and_fail_modes(source, target):
    def export(statement, mode):
        return exporting.export_query(source, statement, target, "out", mode)

    assert export(
        "SELECT dt FROM visits WHERE false", "fail"
    ) == exporting.ExportResult(0, 0)
    assert target.read("out").columns == ["dt"]
    count_query = "SELECT count(*) AS `row count` FROM visits"
    assert (
        export(count_query, "replace")
        == export(count_query, "append")
        == exporting.ExportResult(1, 1)
    )
    with pytest.raises(exporting.TableExistsError):
        export(count_query, "fail")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export("SELECT 1 / n AS share FROM visits", "replace")
    assert collect_sorted_tuples(target.read("out"), "row_count") == [(4,), (4,)]


def test_ad_hoc_sql_limits_rows_preserves_order_and_validates_input(source):
    rows = inspection.run_sql(
        source, "SELECT id FROM visits ORDER BY id DESC", 2
    ).collect()
    assert [row.id for row in rows] == [3, 2]
    for limit in (0, 1001):
        with pytest.raises(ValueError):
            inspection.run_sql(source, "SELECT 1", limit)
    with pytest.raises(AnalysisException):
        inspection.run_sql(source, "SELEC 1")


@pytest.mark.parametrize(
    "statement",
    [
        "SHOW TABLES",
        "describe visits",
        "-- note\nWITH v AS (FROM visits SELECT id) SELECT * FROM v;",
        "(SELECT id FROM visits) UNION (SELECT 1)",
    ],
)
def test_ad_hoc_sql_accepts_read_only_statements(source, statement):
    assert not inspection.run_sql(source, statement).isEmpty()


def test_ad_hoc_sql_rejects_writes_unless_allowed(source):
    for statement in (
        "DROP TABLE visits",
        "WITH v AS (TABLE visits) INSERT INTO visits TABLE v",
    ):
        with pytest.raises(AnalysisException):
            inspection.run_sql(source, statement)
    assert source.count("visits") == 4
    inspection.run_sql(source, "TRUNCATE TABLE visits", allow_writes=True)
    assert source.count("visits") == 0


def test_preview_returns_subset_of_source_rows(spark, awkward_dir):
    source_df = load_table(spark, awkward_dir, "consultations")
    preview_df = queries.table_preview(spark, awkward_dir)
    assert preview_df.schema == source_df.schema and preview_df.count() == 50
    assert Counter(preview_df.collect()) <= Counter(source_df.collect())


def test_census_filters_tables_by_pattern(source):
    assert collect_sorted_tuples(inspection.census(source, pattern="VIS*")) == [
        ("total", 4),
        ("visits", 4),
    ]
    assert collect_sorted_tuples(inspection.census(source, pattern="ads_*")) == [
        ("total", 0)
    ]


def test_reconciliation_distinguishes_empty_from_missing_tables(spark, source, target):
    for store, table, size in [(source, "a", 0), (target, "a", 0), (source, "b", 0)]:
        store.recreate(table, spark.range(size))
    for table in ("c", "visits"):
        target.recreate(table, spark.range(1))
    assert collect_sorted_tuples(reconciling.reconcile(source, target)) == [
        ("a", 0, 0, 0, "match"),
        ("b", 0, None, None, "missing_target"),
        ("c", None, 1, None, "missing_source"),
        ("visits", 4, 1, -3, "mismatch"),
    ]


def test_unchanged_export_reconciles(source, target):
    exporting.export_tables(source, target)
    assert collect_sorted_tuples(reconciling.reconcile_pairs(source, target)) == [
        ("visits", "ads_visits", 4, 4, 0, 0, "match")
    ]


@pytest.mark.parametrize(
    ("columns", "rows", "unmatched"),
    [
        (
            "dt string, N long, id long",
            [(dt, n, visit_id) for visit_id, n, dt in VISITS],
            0,
        ),
        ("id long, n int, dt string", [VISITS[0], *VISITS[:2], VISITS[3]], 1),
        ("id long, n int, dt string", [*VISITS[:3], (3, 0, "")], 1),
        ("id long, n int", [visit[:2] for visit in VISITS], 3),
    ],
)
def test_content_reconciliation_detects_mismatches_with_equal_row_counts(
    spark, source, serving, columns, rows, unmatched
):
    serving.recreate("mirror", create_df(spark, columns, rows))
    assert collect_sorted_tuples(
        reconciling.reconcile_pairs(source, serving, pairs={"visits": "mirror"})
    ) == [
        (
            "visits",
            "mirror",
            4,
            4,
            unmatched,
            unmatched,
            "mismatch" if unmatched else "match",
        )
    ]
