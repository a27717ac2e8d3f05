"""Test that streaming results match batch results despite out-of-order data and failures."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinimart.defaults import NOW
from clinimart.marts.snapshot import aggregate_feed_volume
from clinimart.monitoring.metrics import ENTITY_KEYS
from clinimart.monitoring.queries import latest_metrics
from clinimart.security import sql as security_sql
from clinimart.security.lockouts import DEFAULT_POLICY, extract_login_outcomes
from clinimart.security.rate_limits import RateLimit
from clinimart.sources.deliveries import Delivery
from clinimart.sources.folder import load_table, get_table_path
from clinimart.sources.schemas import TABLE_COLUMNS
from clinimart.sources.warehouse import Warehouse
from clinimart.streaming import consultations, lockouts, metrics, rate_limits
from tests.brute_force import compute_expected_verdicts, compute_expected_request_counts
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    create_df,
    stopping_at,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def short_memory(monkeypatch):
    """Lower the recent-batch limit so that every stream has to read the history table."""
    monkeypatch.setattr("clinimart.sources.ledger.RECENT_BATCHES", 2)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write each batch as a file in the source directory, then run the stream to completion."""

    def run(start_stream, table, *batches, **options):
        for rows in batches:
            filename = f"{len(list(tmp_path.iterdir()))}.parquet"
            pq.write_table(
                create_arrow_table(TABLE_COLUMNS[table], rows), tmp_path / filename
            )
        source = Delivery(str(tmp_path), "parquet", TABLE_COLUMNS[table])
        start_stream(
            source.stream(spark, files_per_batch=1), warehouse, **options
        ).awaitTermination()

    return run


@pytest.fixture
def stream_roughly(deliver, awkward_dir):
    """Stream a table in random order, with an empty batch and a failure injected after a write."""

    def run(start_stream, table, last_write_method):
        rows = pq.read_table(get_table_path(awkward_dir, table)).to_pylist()
        random.Random(1).shuffle(rows)
        deliver(start_stream, table, rows[0::3])
        with stopping_at(Warehouse, last_write_method, after=True):
            deliver(start_stream, table, rows[1::3])
        deliver(start_stream, table, [], rows[2::3])

    return run


def test_each_record_is_stored_exactly_once(
    spark, warehouse, awkward_dir, stream_roughly, deliver
):
    stream_roughly(consultations.collect_once, "consultations", "overwrite_partition")
    stored_df = consultations.read_collected_records(warehouse)
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        load_table(spark, awkward_dir, "consultations").distinct()
    )

    files = stored_df.inputFiles()
    deliver(consultations.collect_once, "consultations")
    assert consultations.read_collected_records(warehouse).inputFiles() == files


def test_stream_with_trigger_interval_keeps_ingesting_new_files(
    spark, warehouse, tmp_path
):
    source = Delivery(str(tmp_path), "parquet", "id long")
    query = consultations.collect_once(
        source.stream(spark), warehouse, "1 second", "ids", "id"
    )
    try:
        for size in (2, 5):
            spark.range(size).coalesce(1).write.parquet(source.path, "append")
            query.processAllAvailable()
            assert warehouse.count("ids") == size
    finally:
        query.stop()


def test_daily_totals_count_each_consultation_once(
    spark, warehouse, awkward_dir, stream_roughly
):
    stream_roughly(consultations.keep_daily_totals, "consultations", "swap")
    volume_df = aggregate_feed_volume(
        load_table(spark, awkward_dir, "consultations"), "consultation_date"
    )
    daily_counts = collect_sorted_tuples(
        volume_df.select("consultation_date", "consultation_count").dropna()
    )
    assert collect_sorted_tuples(
        consultations.daily_totals(warehouse, dashboard_days=2)
    ) == [(*row, row in daily_counts[-2:]) for row in daily_counts]


def test_late_sample_does_not_overwrite_newer_sample(
    spark, warehouse, awkward_dir, stream_roughly
):
    stream_roughly(metrics.keep_latest_metrics, "metric_samples", "swap")
    stored_df = metrics.latest_metrics(warehouse)
    key_columns = (*ENTITY_KEYS, "sample_id", "sampled_at")
    assert collect_sorted_tuples(stored_df, *key_columns) == collect_sorted_tuples(
        latest_metrics(spark, awkward_dir), *key_columns
    )
    counts_df = (
        load_table(spark, awkward_dir, "metric_samples").groupBy(*ENTITY_KEYS).count()
    )
    assert collect_sorted_tuples(
        stored_df, *ENTITY_KEYS, "sample_count"
    ) == collect_sorted_tuples(counts_df)


def test_streaming_violations_match_batch_results(
    warehouse, awkward_dir, stream_roughly
):
    stream_roughly(rate_limits.flag_violations, "audit_logs", "overwrite_partition")
    stored_df = rate_limits.read_violations(warehouse)
    assert not stored_df.isEmpty()
    assert_matches_sql(stored_df, security_sql.REQUEST_RATE_VIOLATIONS, awkward_dir)


def test_streaming_lockouts_match_batch_results(warehouse, awkward_dir, stream_roughly):
    stream_roughly(lockouts.detect_lockouts, "audit_logs", "overwrite_partitions")
    assert not lockouts.read_locks(warehouse).isEmpty()
    assert_matches_sql(
        lockouts.read_locks(warehouse), security_sql.LOGIN_LOCKOUTS, awkward_dir
    )


def test_late_requests_increase_stored_counts_across_midnight(warehouse, deliver):
    rng = random.Random(2)
    limit = RateLimit(12)
    start_time = NOW.replace(hour=23, minute=50)
    requests = [
        {
            "log_id": log_id,
            "ip_address": rng.choice(["192.0.2.1", "192.0.2.1", "192.0.2.2"]),
            "created_at": start_time + timedelta(seconds=rng.randrange(1200)),
        }
        for log_id in range(400)
    ]
    for batch in (requests[:390], requests[390:397], requests[397:]):
        deliver(rate_limits.flag_violations, "audit_logs", batch, limit=limit)
    expected = [
        item
        for item in compute_expected_request_counts(requests, limit.window).items()
        if item[1] > 12
    ]
    assert (
        collect_sorted_tuples(
            rate_limits.read_violations(warehouse), "log_id", "request_count"
        )
        == expected
    )


def outcome(log_id, offset_seconds, failed=True, username="ann"):
    return {
        "log_id": log_id,
        "user_id": 1,
        "username": username,
        "action_type": "LOGIN_FAILED" if failed else "LOGIN",
        "created_at": NOW + timedelta(seconds=offset_seconds),
        "failed": failed,
    }


def test_late_successful_login_retracts_lockout(warehouse, deliver):
    deliver(
        lockouts.detect_lockouts, "audit_logs", [outcome(n, 10 * n) for n in range(5)]
    )
    assert collect_sorted_tuples(lockouts.read_locks(warehouse), "log_id") == [(4,)]
    deliver(lockouts.detect_lockouts, "audit_logs", [outcome(9, 15, failed=False)])
    assert lockouts.read_locks(warehouse).isEmpty()


def test_lockouts_persist_across_batches_that_reprocess_only_recent_outcomes(
    warehouse, deliver
):
    rng = random.Random(4)
    rows = [
        outcome(n, 20 * n, rng.random() < 0.93, rng.choice("aaab")) for n in range(800)
    ]
    out_of_order_rows = sorted(
        rows, key=lambda row: row["log_id"] + rng.choice([0] * 20 + [90])
    )
    for start in range(0, 800, 200):
        deliver(
            lockouts.detect_lockouts,
            "audit_logs",
            out_of_order_rows[start : start + 200],
        )
    expected = [
        (v[0], v[4])
        for v in compute_expected_verdicts(rows, DEFAULT_POLICY)
        if v[1] == "locked"
    ]
    assert (
        collect_sorted_tuples(lockouts.read_locks(warehouse), "log_id", "locked_until")
        == expected
    )
    last_batch_df = warehouse.read(lockouts.VERDICTS_TABLE).filter("batch_id = 3")
    assert last_batch_df.agg(F.min("log_id")).first()[0] > 400


def test_very_late_outcome_rewrites_only_its_date_partition(spark, warehouse):
    seconds_per_day = 86_400
    sustained_failures = [outcome(n, 7 * n - 9 * seconds_per_day) for n in range(1500)]
    failure_bursts = [
        [outcome(2000 + 5 * d + n, n - d * seconds_per_day) for n in range(5)]
        for d in (5, 3, 1)
    ]
    late_batches = [
        [outcome(3000, 2 - 5 * seconds_per_day, False)],
        [outcome(3001, 20 - 9 * seconds_per_day, False)],
    ]
    rows, files = [], []
    for batch_id, batch in enumerate(
        [sustained_failures, *failure_bursts, *late_batches]
    ):
        outcomes_df = extract_login_outcomes(create_df(spark, "audit_logs", batch))
        lockouts.replay_batch(warehouse, DEFAULT_POLICY, outcomes_df, batch_id)
        rows += batch
        verdicts = compute_expected_verdicts(rows, DEFAULT_POLICY)
        expected = [(verdict[0],) for verdict in verdicts if verdict[1] == "locked"]
        assert (
            collect_sorted_tuples(lockouts.read_locks(warehouse), "log_id") == expected
        )
        files.append(set(warehouse.read(lockouts.LOCKS_TABLE).inputFiles()))
    assert (
        len(files[-3]) == 4
        and len(files[-3] & files[-2]) == len(files[-2] & files[-1]) == 3
    )
