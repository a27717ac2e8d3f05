import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from clinimart.security.episodes import LockoutPolicy
from clinimart.security.lockouts import DEFAULT_POLICY, replay_logins
from clinimart.security.rate_limits import (
    RateLimit,
    check_requests,
    find_rejected_requests,
    extract_requests,
)
from tests.brute_force import compute_expected_verdicts, compute_expected_request_counts
from tests.support import create_df, collect_sorted_tuples

# Ten minutes before daylight saving time starts in the session time zone.
START = datetime(2026, 3, 8, 1, 50)
OUTCOME_SCHEMA = (
    "log_id long, username string, created_at timestamp_ntz, failed boolean"
)
VERDICT_COLUMNS = ("log_id", "verdict", "attempts", "retry_delay", "locked_until")


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def replay_failed_logins(spark, *offset_seconds):
    rows = [
        (log_id, "ann", at(offset), True)
        for log_id, offset in enumerate(offset_seconds)
    ]
    return [
        row[1:]
        for row in collect_sorted_tuples(
            replay_logins(create_df(spark, OUTCOME_SCHEMA, rows)), *VERDICT_COLUMNS
        )
    ]


def test_fifth_failure_locks_account_until_lockout_expires(spark):
    assert replay_failed_logins(spark, 0, 10, 20, 30, 40, 939.5, 940) == [
        ("failed", 1, 2, None),
        ("failed", 2, 4, None),
        ("failed", 3, 8, None),
        ("failed", 4, 16, None),
        ("locked", 5, 32, at(940)),
        ("blocked", 5, 1, at(940)),
        ("failed", 1, 2, None),
    ]


def test_failure_counter_ttl_starts_at_first_failure(spark):
    assert [row[1] for row in replay_failed_logins(spark, 0, 100, 200, 290, 300)] == [
        1,
        2,
        3,
        4,
        1,
    ]


@pytest.mark.parametrize(
    ("size", "steps", "failure_rate", "blocks", "policy"),
    [
        (3000, [0, 1, 2, 5], 1.0, 9, DEFAULT_POLICY),
        (3000, [0, 0.25, 0.000001], 0.99, 12, DEFAULT_POLICY),
        (3000, [0, 20, 60, 100, 300, 900], 0.85, 16, DEFAULT_POLICY),
        (600, [100], 1.0, 7, DEFAULT_POLICY),
        (90, [0, 30, 60], 0.9, 60, DEFAULT_POLICY),
        (900, [0, 1, 5, 10], 0.8, 25, LockoutPolicy(8, 100, 10)),
        (400, [0, 5, 10], 0.5, 15, LockoutPolicy(1, 5, 20)),
    ],
)
def test_partitioned_replay_matches_sequential_replay(
    spark, settings, size, steps, failure_rate, blocks, policy
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(size)
    elapsed_seconds = 0.0
    outcomes = []
    for log_id in rng.sample(range(size), size):
        elapsed_seconds += rng.choice(steps)
        outcomes.append(
            {
                "log_id": log_id,
                "username": rng.choice(
                    ["hot"] * 12 + ["warm"] * 3 + ["ann", "Hot", "zed"]
                ),
                "created_at": at(elapsed_seconds),
                "failed": rng.random() < failure_rate,
            }
        )
    verdicts_df = replay_logins(
        create_df(spark, OUTCOME_SCHEMA, outcomes), policy, blocks
    )
    assert collect_sorted_tuples(
        verdicts_df, *VERDICT_COLUMNS
    ) == compute_expected_verdicts(outcomes, policy)


def test_replay_splits_hot_account_across_partitions(spark):
    outcomes_df = create_df(
        spark, OUTCOME_SCHEMA, [(n, "hot", START, True) for n in range(4000)]
    )
    verdicts_df = replay_logins(outcomes_df, blocks=4).withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(count for _, count in verdicts_df.groupBy("task").count().collect()) < 1500
    )
    assert verdicts_df.filter("verdict = 'locked'").count() == 1


def test_sliding_window_excludes_request_at_lower_bound(spark):
    rows = [
        {"log_id": second, "ip_address": "192.0.2.1", "created_at": at(second)}
        for second in (0, 30, 60, 61)
    ]
    checked_df = check_requests(
        extract_requests(create_df(spark, "audit_logs", rows)), RateLimit(2)
    )
    assert [row[3:] for row in collect_sorted_tuples(checked_df)] == [
        (1, False),
        (2, False),
        (2, False),
        (3, True),
    ]


@pytest.mark.parametrize("seconds", [1, 7, 60])
def test_sliding_window_counts_match_brute_force(spark, seconds):
    rng = random.Random(seconds)
    limit = RateLimit(3, timedelta(seconds=seconds))
    requests = [
        {
            "log_id": log_id,
            "ip_address": rng.choice(["192.0.2.1"] * 4 + [" "]),
            "created_at": at(
                rng.randrange(40 * seconds) + rng.choice([0, 0, 0.000001, 0.5])
            ),
        }
        for log_id in range(700)
    ]
    checked_df = check_requests(
        extract_requests(create_df(spark, "audit_logs", requests)), limit
    )
    counts = dict(collect_sorted_tuples(checked_df, "log_id", "request_count"))
    assert counts == compute_expected_request_counts(requests, limit.window)


@pytest.mark.parametrize("max_requests", [0, 4, 5])
def test_time_bucket_prefilter_keeps_all_violations(spark, max_requests):
    rng = random.Random(max_requests)
    limit = RateLimit(max_requests)
    requests = [
        {
            "log_id": log_id,
            "ip_address": "192.0.2.1",
            "created_at": at(rng.randrange(20_000)),
        }
        for log_id in range(800)
    ]
    expected_counts = compute_expected_request_counts(requests, limit.window).items()
    rejected_df = find_rejected_requests(
        extract_requests(create_df(spark, "audit_logs", requests)), limit
    )
    assert collect_sorted_tuples(rejected_df, "log_id", "request_count") == [
        (log_id, count) for log_id, count in expected_counts if count > max_requests
    ]
