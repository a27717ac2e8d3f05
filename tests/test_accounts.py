import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from clinimart.accounts import queries, roles, sessions, sql, users
from clinimart.defaults import NOW
from clinimart.operators.paging import Page
from clinimart.sources.folder import load_table, get_table_path
from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force import compute_expected_sessions
from tests.support import (
    assert_same_rows,
    create_df,
    run_queries_concurrently,
    run_duckdb,
    collect_sorted_tuples,
    write_tables,
)

SESSION_COLUMNS = (
    *sessions.SESSION_KEY,
    *sessions.DEVICE_KEY,
    "last_active_at",
    "is_active",
)


@pytest.mark.parametrize("seed", [2, 3, 4])
def test_access_queries_match_sql_on_generated_tables(spark, tmp_path, seed):
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed))
    queries_by_sql = {
        sql.VISIBLE_MENUS: queries.visible_menus,
        sql.PERMISSION_AUDIT: queries.permission_audit,
        sql.BACKFILL_ROLES: queries.backfill_roles,
    }
    for statement, future in run_queries_concurrently(
        spark, queries_by_sql, data_dir
    ).items():
        assert_same_rows(future.result(), run_duckdb(statement, data_dir))


def test_audit_allows_all_users_when_no_permissions_are_required(spark, awkward_dir):
    audit_df = queries.permission_audit(spark, awkward_dir, required_permissions=())
    assert set(
        collect_sorted_tuples(audit_df, "allowed_all", "allowed_any", "missing_codes")
    ) == {(True, True, "")}


def test_role_backfill_uses_existing_roles_and_is_idempotent(spark, warehouse):
    user_rows = [
        {"user_id": 1, "is_superuser": True, "role_codes": [None]},
        {"user_id": 2, "role_codes": []},
        {"user_id": 3, "role_codes": ["unknown", "unknown"]},
    ]
    roles_df = create_df(
        spark, "app_roles", [{"role_code": "admin"}, {"role_code": "guest"}]
    )
    for _ in range(2):
        user_roles_df = roles.backfill_roles(
            warehouse, create_df(spark, "app_users", user_rows), roles_df
        )
        assert collect_sorted_tuples(user_roles_df) == [
            (1, "admin", True),
            (2, "guest", True),
            (3, "unknown", False),
        ]


def test_role_backfill_keeps_only_explicit_roles_for_new_user(spark, warehouse):
    roles_df = create_df(
        spark, "app_roles", [{"role_code": "admin"}, {"role_code": "guest"}]
    )
    first_user = {"user_id": 1, "is_staff": True, "role_codes": []}
    for user_rows in (
        [first_user],
        [first_user, {"user_id": 2, "is_staff": True, "role_codes": ["guest"]}],
    ):
        user_roles_df = roles.backfill_roles(
            warehouse, create_df(spark, "app_users", user_rows), roles_df
        )
    assert collect_sorted_tuples(user_roles_df) == [
        (1, "admin", True),
        (2, "guest", False),
    ]


def test_user_search_options(spark):
    defaults = {"is_deleted": False, "is_superuser": False}
    rows = [
        defaults | {"user_id": n, "is_active": n > 0, "is_staff": n == 4}
        for n in range(5)
    ]

    def search(**options):
        result_df = users.search_users(create_df(spark, "app_users", rows), **options)
        return collect_sorted_tuples(result_df, "user_id", "total")

    assert search(status="inactive") == [(0, 1)]
    assert search(tier="staff") == [(4, 1)]
    assert search(page=Page(2, 3)) == [(3, 5), (4, 5)]


def test_merge_last_login_is_idempotent(spark, awkward_dir, warehouse):
    users_df, logs_df = (
        load_table(spark, awkward_dir, name) for name in ("app_users", "audit_logs")
    )
    warehouse.recreate("app_users", users_df)
    first = users.merge_last_login(warehouse, logs_df).orderBy("user_id").collect()
    second = users.merge_last_login(warehouse, logs_df).orderBy("user_id").collect()
    assert any(row.changed for row in first) and not any(row.changed for row in second)
    assert [row[:-1] for row in first] == [row[:-1] for row in second]
    other_columns_df = users_df.drop("last_login", "last_login_ip")
    assert other_columns_df.exceptAll(
        warehouse.scan("app_users", other_columns_df.columns)
    ).isEmpty()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_active_sessions_match_reference_implementation(spark, request, folder):
    folder = request.getfixturevalue(folder)
    existing_sessions, logs = (
        pq.read_table(get_table_path(folder, name)).to_pylist()
        for name in ("device_sessions", "audit_logs")
    )
    expected = [
        row[:-1]
        for row in compute_expected_sessions(existing_sessions, logs, [NOW.date()])
        if row[-1]
    ]
    assert (
        collect_sorted_tuples(queries.upsert_device_sessions(spark, folder)) == expected
    )


def test_apply_logins_preserves_revoked_sessions_and_is_idempotent(spark, warehouse):
    rng = random.Random(7)
    devices = ["a", "a", "a", "b", "b", "c", "", None]
    existing_sessions = [
        {
            "session_id": session_id,
            "user_id": rng.randrange(25),
            "device_fingerprint": rng.choice(devices),
            "is_active": rng.choice([True, True, False, None]),
            "last_active_at": None,
        }
        for session_id in range(90)
    ]
    logs = [
        {
            "log_id": log_id,
            "user_id": rng.choice([0, rng.randrange(30)]),
            "action_type": "LOGIN",
            "device_fingerprint": rng.choice(devices),
            "created_at": NOW - timedelta(rng.randrange(2), rng.randrange(20) * 15),
        }
        for log_id in range(200)
    ]
    days = [NOW.date() - timedelta(1), NOW.date()]
    sessions.store_sessions(
        warehouse, create_df(spark, "device_sessions", existing_sessions)
    )
    early_logs = [
        login for login in logs if login["created_at"] < NOW - timedelta(1, 150)
    ]
    sessions.apply_logins(
        warehouse, create_df(spark, "audit_logs", early_logs), days[0]
    )
    for day in (*days, *days):
        sessions_df = sessions.apply_logins(
            warehouse, create_df(spark, "audit_logs", logs), day
        )
    assert collect_sorted_tuples(
        sessions_df, *SESSION_COLUMNS
    ) == compute_expected_sessions(existing_sessions, logs, days)

    late_login = logs[0] | {
        "log_id": 999,
        "user_id": 0,
        "created_at": NOW - timedelta(0, 3600),
    }
    all_logs_df = create_df(spark, "audit_logs", [*logs, late_login])
    assert collect_sorted_tuples(
        sessions.apply_logins(warehouse, all_logs_df, days[1])
    ) == collect_sorted_tuples(sessions_df)
    assert collect_sorted_tuples(
        sessions.late_logins(warehouse, all_logs_df, days[1]), "log_id"
    ) == [(999,)]
