"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, least, lit, timestamp_seconds, when

from clinimart.cli.reading import discover_queries
from clinimart.marts import diseases, sql, tables
from clinimart.marts.snapshot import Snapshot, aggregate_feed_volume
from clinimart.reports.departments import department_service
from clinimart.security.rate_limits import LOGIN_LIMIT, check_requests
from clinimart.sources.folder import load_table
from tests.support import assert_matches_sql, get_executed_plan

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir, as_on_a_cluster, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_executed_plan(QUERIES[name](spark, sample_dir))


def get_scanned_columns(plan: str, table: str) -> list[set[str]]:
    read_schemas = re.findall(rf"/{table}\.parquet\].*ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "consultation_trend_report",
            {"consultation_time", "consultation_method", "gender", "interactions"},
        ),
        ("department_service_report", {"doctor_id"}),
        ("hospital_ranking_page", {"doctor_id"}),
        ("doctor_ranking_page", {"doctor_id", "interactions"}),
        ("disease_breakdown", {"disease_category", "disease_name"}),
    ],
)
def test_reports_scan_feed_once_with_column_pruning(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name), "consultations") == [
        {"consultation_id", *columns}
    ]


@pytest.mark.parametrize(
    "name",
    ["full_mart_refresh", "admin_home_page", "dashboard_chart_series", "overview_wide"],
)
def test_multi_output_jobs_scan_feed_once_and_materialize_only_aggregates(
    spark, sample_dir, monkeypatch, name
):
    feed_scans, df_class = [], type(spark.range(0))

    def record_scans(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        feed_scans.extend([df] * plan.count("Aggregate [consultation_id"))
        return df

    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_scans(df))))
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_scans(df)))
    record_scans(QUERIES[name](spark, sample_dir))
    (aggregated_df,) = feed_scans
    assert "consultation_count" in aggregated_df.columns


def test_deduplication_uses_partial_hash_aggregate_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        aggregate_feed_volume(
            load_table(spark, sample_dir, "consultations"), "disease_name"
        )
    )
    map_side_plan = plan.split("Exchange hashpartitioning(consultation_id")[1]
    assert "HashAggregate" in map_side_plan and "SortAggregate" not in plan


@pytest.mark.parametrize(
    "name", ["login_activity_daily", "resource_usage", "source_usage_stats"]
)
def test_time_filters_are_pushed_down_to_scan(plan_of, name):
    assert "GreaterThanOrEqual(created_at" in plan_of(name)


@pytest.mark.parametrize(
    "name", ["metric_history", "usage_history", "doctors_by_title"]
)
def test_top_n_per_key_applies_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "admin_home_counters",
        "effective_permissions",
        "overview_wide",
        "run_details",
        "visible_menus",
    ],
)
def test_joins_avoid_broadcasts_cartesian_products_and_python_udfs(plan_of, name):
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan_of(name))


def test_reports_on_stored_marts_use_partition_pruning(spark, sample_dir, warehouse):
    tables.store_mart(
        warehouse, Snapshot.load(spark, sample_dir), tables.DEPARTMENT_SERVICE
    )
    plan = get_executed_plan(
        department_service(warehouse.read(tables.DEPARTMENT_SERVICE))
    )
    assert re.search(r"PartitionFilters: \[.*= 20260413", plan)


def test_rate_limit_uses_skew_join_for_same_timestamp_burst(
    spark, as_on_a_cluster, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    burst_df = spark.range(40_000, numPartitions=4).select(
        col("id").alias("log_id"),
        when(col("id") > 9, "192.0.2.1").otherwise("192.0.2.2").alias("ip_address"),
        timestamp_seconds(least("id", lit(10)))
        .cast("timestamp_ntz")
        .alias("created_at"),
    )
    assert "skew=true" in get_executed_plan(check_requests(burst_df, LOGIN_LIMIT))


def test_disease_mart_counts_hospitals_before_sort_aggregate(
    spark, warehouse, many_tasks_dir, monkeypatch
):
    snapshot = Snapshot.load(spark, many_tasks_dir).shared(
        (*diseases.DISEASE, "doctor_id")
    )
    mart_df = tables.store_mart(warehouse, snapshot, tables.DISEASE_ANALYSIS)
    assert_matches_sql(mart_df, sql.DISEASE_ANALYSIS, many_tasks_dir)
    stub_columns = {"consultation_ratio": lit(0), "ranking": lit(0)}
    monkeypatch.setattr(
        diseases, "ranked_shares", lambda df, *_: df.withColumns(stub_columns)
    )
    plan = get_executed_plan(diseases.disease_analysis(snapshot))
    assert "min_by" in plan and not re.search("SortAggregate.*hospital_id", plan)
