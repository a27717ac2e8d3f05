import pytest
from pyspark.sql.functions import col, lit

from clinimart.defaults import NIGHTLY_RUN_TIME, SNAPSHOT_DT
from clinimart.marts import sql as marts_sql
from clinimart.marts import tables
from clinimart.marts.snapshot import Snapshot
from clinimart.operators.conforming import SchemaMismatchError
from clinimart.plans import daily_run, trend_refresh
from clinimart.plans import sql as plans_sql
from clinimart.plans.mart_refresh import refresh_marts
from clinimart.plans.overview_job import run_overview_job
from clinimart.plans.queries import daily_warehouse_run
from clinimart.session import OPEN_WRITERS_SETTING
from clinimart.sources.folder import (
    ParquetFolder,
    register_tables,
    load_table,
    get_table_delivery,
)
from clinimart.sources.store import RowCountMismatchError, MissingTable
from clinimart.sources.warehouse import Warehouse
from tests.feeds import assert_deduplicated_in_small_partitions
from tests.support import assert_matches_sql, inject_failure, collect_sorted_tuples

MART_STATEMENTS = {
    tables.CITY_COMPARISON: marts_sql.CITY_COMPARISON,
    tables.CONSULTATION_TREND: marts_sql.CONSULTATION_TREND,
    tables.DEPARTMENT_SERVICE: marts_sql.DEPARTMENT_SERVICE,
    tables.DISEASE_ANALYSIS: marts_sql.DISEASE_ANALYSIS,
    tables.DOCTOR_RANKING: marts_sql.DOCTOR_RANKING,
    tables.DOCTOR_TITLE: marts_sql.DOCTOR_TITLE,
    tables.HOSPITAL_LEVEL: marts_sql.HOSPITAL_LEVEL,
    tables.HOSPITAL_RANKING: marts_sql.HOSPITAL_RANKING,
    tables.OVERVIEW: plans_sql.OVERVIEW_SNAPSHOT_JOB,
    tables.PRICE_RANGE: marts_sql.PRICE_RANGE,
    tables.REGION_RESOURCE: marts_sql.REGION_RESOURCE,
    tables.SATISFACTION: marts_sql.SATISFACTION,
}


@pytest.fixture
def run(spark, awkward_dir, warehouse, serving):
    feed = get_table_delivery(awkward_dir, "consultations")
    dimension_source = ParquetFolder(spark, awkward_dir)
    return daily_run.DailyRun(feed, dimension_source, warehouse, serving, SNAPSHOT_DT)


def test_failed_refresh_recovers_on_rerun(spark, awkward_dir, warehouse, monkeypatch):
    source = ParquetFolder(spark, awkward_dir)
    build = tables.BUILDERS[tables.DOCTOR_RANKING]
    previous_snapshot = Snapshot.load(spark, awkward_dir, "20260411")
    previous_rows = collect_sorted_tuples(
        tables.store_mart(warehouse, previous_snapshot, tables.DOCTOR_RANKING)
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setitem(
            tables.BUILDERS,
            tables.DOCTOR_RANKING,
            lambda snapshot: inject_failure(
                build(snapshot), col("consultation_count") == 0
            ),
        )
        refresh_marts(source, warehouse, SNAPSHOT_DT, NIGHTLY_RUN_TIME)

    counts_df = refresh_marts(source, warehouse, SNAPSHOT_DT, NIGHTLY_RUN_TIME)
    assert_matches_sql(counts_df, plans_sql.FULL_MART_REFRESH, awkward_dir)
    for mart, statement in MART_STATEMENTS.items():
        assert_matches_sql(warehouse.scan(mart, dt=SNAPSHOT_DT), statement, awkward_dir)
    assert (
        collect_sorted_tuples(warehouse.scan(tables.DOCTOR_RANKING, dt="20260411"))
        == previous_rows
    )


def test_refresh_validates_schemas_before_writing(
    spark, awkward_dir, warehouse, serving
):
    source = register_tables(serving, awkward_dir, ["consultations", "doctors"])
    hospitals_df = load_table(spark, awkward_dir, "hospitals")
    source.recreate(
        "hospitals", hospitals_df.drop("city").withColumn("bed_count", lit("many"))
    )
    with pytest.raises(SchemaMismatchError, match="city string, bed_count int"):
        refresh_marts(source, warehouse, SNAPSHOT_DT, NIGHTLY_RUN_TIME)
    assert warehouse.names() == []


def test_overview_job_is_idempotent(spark, awkward_dir, warehouse, target):
    tables.store_summaries(warehouse, Snapshot.load(spark, awkward_dir, SNAPSHOT_DT))
    for _ in range(2):
        run_overview_job(warehouse, target, SNAPSHOT_DT, NIGHTLY_RUN_TIME)
    assert_matches_sql(
        target.read(tables.OVERVIEW), plans_sql.OVERVIEW_SNAPSHOT_JOB, awkward_dir
    )


def test_overview_job_does_not_publish_without_summaries(warehouse, serving):
    with pytest.raises(MissingTable):
        run_overview_job(warehouse, serving, SNAPSHOT_DT, NIGHTLY_RUN_TIME)
    with pytest.raises(ValueError):
        run_overview_job(warehouse, serving, "2026-04-13", NIGHTLY_RUN_TIME)
    assert serving.names() == []


def test_incremental_merge_handles_late_repeated_and_unordered_loads(
    spark, awkward_dir, warehouse
):
    feed_df = load_table(spark, awkward_dir, "consultations")
    trend_refresh.merge_load(warehouse, feed_df.filter("gender = 'M'"), "20260413")
    trend_refresh.merge_loads(warehouse, feed_df.filter("dt <> '20260413'"))
    for dt in ("20260413", "20250101", "19990101"):
        trend_refresh.merge_load(warehouse, feed_df, dt)
    trend_df = trend_refresh.read_current_trend(warehouse)
    assert_matches_sql(trend_df, plans_sql.INCREMENTAL_TREND_REFRESH, awkward_dir)


def test_daily_run_resumes_after_last_completed_step(run, awkward_dir):
    run.prepare(until="detail")
    assert not run.warehouse.exists(tables.HOSPITAL_RANKING)
    detail_files = run.warehouse.read(daily_run.DETAIL_TABLE).inputFiles()

    assert_matches_sql(run.run(), plans_sql.DAILY_WAREHOUSE_RUN, awkward_dir)
    assert run.warehouse.read(daily_run.DETAIL_TABLE).inputFiles() == detail_files
    reasons_df = (
        run.warehouse.read(daily_run.QUARANTINE_TABLE)
        .select("reject_reason")
        .distinct()
    )
    assert collect_sorted_tuples(reasons_df) == [("bad_time",)]

    assert_matches_sql(run.run(), plans_sql.DAILY_WAREHOUSE_RUN, awkward_dir)
    assert run.warehouse.read(daily_run.DETAIL_TABLE).inputFiles() != detail_files


def test_daily_run_does_not_publish_on_row_count_mismatch(run):
    run.prepare()
    schema = run.warehouse.read(tables.HOSPITAL_RANKING).schema
    empty_df = run.warehouse.spark.createDataFrame([], schema)
    run.warehouse.overwrite_partition(tables.HOSPITAL_RANKING, empty_df, SNAPSHOT_DT)
    with pytest.raises(RowCountMismatchError):
        run.run()
    assert run.serving.names() == []


def test_daily_run_ingests_without_sort_and_deduplicates_in_bounded_partitions(
    spark, many_tasks_dir, settings, monkeypatch
):
    written_dfs = {}
    max_writers = {}
    overwrite = Warehouse.overwrite_partition

    def spy_overwrite(warehouse, table, df, *args, **kwargs):
        written_dfs[table], max_writers[table] = df, int(
            spark.conf.get(OPEN_WRITERS_SETTING)
        )
        return overwrite(warehouse, table, df, *args, **kwargs)

    settings({OPEN_WRITERS_SETTING: "0"})
    spark.conf.unset(OPEN_WRITERS_SETTING)
    monkeypatch.setattr(Warehouse, "overwrite_partition", spy_overwrite)
    counts_df = daily_warehouse_run(spark, many_tasks_dir)
    assert_matches_sql(counts_df, plans_sql.DAILY_WAREHOUSE_RUN, many_tasks_dir)
    assert max_writers[daily_run.LANDING_TABLE] > 2
    assert_deduplicated_in_small_partitions(written_dfs[daily_run.DETAIL_TABLE])
