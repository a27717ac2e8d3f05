from datetime import timedelta

import pytest

from clinimart.admin import activity, home
from clinimart.defaults import NOW
from clinimart.monitoring import datasources, metrics
from tests.support import create_df, collect_sorted_tuples


def login(user_id, minutes_ago):
    created_at = NOW - timedelta(minutes=minutes_ago)
    return {"user_id": user_id, "action_type": "Login", "created_at": created_at}


def session(user_id, expired_at=None):
    return {"user_id": user_id, "is_active": True, "expired_at": expired_at}


@pytest.mark.parametrize(
    ("today", "yesterday", "change"),
    [(0, 0, 0), (3, 0, 100), (2, 3, -33.33), (31, 32, -3.13)],
)
def test_active_users_day_over_day_change(spark, today, yesterday, change):
    rows = [login(n, 5) for n in range(today)] + [
        login(n, 1440) for n in range(yesterday)
    ]
    result_df = activity.active_users_change(
        create_df(spark, "audit_logs", rows * 2), NOW
    )
    assert collect_sorted_tuples(result_df) == [(today, yesterday, change)]


@pytest.mark.parametrize(
    ("period", "limit", "days"),
    [("day", 7, 7), ("week", 99, 90), ("month", 2, 62), ("month", 12, 365)],
)
def test_daily_chart_lookback_days(period, limit, days):
    assert activity.chart_days(period, limit) == days


@pytest.mark.parametrize(
    ("logs", "sessions", "active_today", "online_users"),
    [
        ([], [], 1, 0),
        ([login(1, 45), login(2, 46), login(None, 1), login(3, -1)], [], 2, 1),
        ([login(1, 1)], [session(7), session(7), session(8), session(9)], 1, 3),
        ([login(1, 1)], [session(7, NOW), session(8, NOW)], 1, 1),
    ],
)
def test_home_counters_use_fallback_only_when_zero(
    spark, logs, sessions, active_today, online_users
):
    users = [
        {"is_deleted": deleted, "last_login": NOW} for deleted in (False, True, None)
    ]
    counters_df = home.home_counters(
        create_df(spark, "app_users", users),
        create_df(spark, "audit_logs", logs),
        create_df(spark, "device_sessions", sessions),
        NOW,
    )
    assert collect_sorted_tuples(counters_df) == [(1, active_today, online_users, 0)]


def test_memory_usage_falls_back_to_database_metrics(spark):
    samples = [
        {
            "entity_kind": "cluster",
            "entity_id": 1,
            "cpu_usage": 0.25,
            "created_at": NOW,
        },
        {
            "entity_kind": "database",
            "entity_id": 1,
            "memory_percent": 50.1,
            "created_at": NOW,
        },
        {"entity_kind": "database", "entity_id": 1, "created_at": NOW},
    ]
    usage_df = metrics.resource_usage(create_df(spark, "metric_samples", samples), NOW)
    assert collect_sorted_tuples(usage_df) == [(1, 1, 3, 0.3, 25.1, 0.0)]


def test_source_search_options(spark):
    rows = [
        {
            "datasource_id": n,
            "is_active": True,
            "is_connected": is_connected,
            "host": "db.invalid",
        }
        for n, is_connected in enumerate([True, None, False])
    ]

    def search(**options):
        result_df = datasources.search_sources(
            create_df(spark, "datasources", rows), **options
        )
        return collect_sorted_tuples(result_df, "datasource_id", "total")

    assert search(connected=True) == [(0, 1)]
    assert search(keyword=" ", skip=1, limit=1) == [(1, 3)]
    assert search(keyword="DB.", connected=False) == [(1, 2), (2, 2)]
