"""Predefined account jobs and reports that load their tables from a data directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clinimart.accounts import menus, roles, sessions, users
from clinimart.defaults import NOW
from clinimart.operators.paging import list_latest_records
from clinimart.sources.folder import load_table
from clinimart.sources.warehouse import Warehouse


def user_summary(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Count non-deleted accounts: total, active, and logged in during the last week."""
    return users.user_summary(load_table(spark, data_dir, "app_users"), now)


def search_users(spark: SparkSession, data_dir: str, text: str = "lan") -> DataFrame:
    """Return the first page of active accounts matching ``text`` for each tier."""
    accounts = load_table(spark, data_dir, "app_users")
    return users.search_users(accounts, text, "active", page_per_tier=True)


def recent_users(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the ten most recent sign-ups from the last week."""
    return users.recent_users(*_load_users_and_roles(spark, data_dir), now)


def masked_user_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the accounts with PII masked."""
    return users.export_masked(
        load_table(spark, data_dir, "app_users"), Warehouse.scratch(spark)
    )


def merge_last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest logins from the audit log into a scratch copy of the accounts."""
    warehouse = Warehouse.scratch(spark)
    warehouse.swap("app_users", load_table(spark, data_dir, "app_users"))
    merged = users.merge_last_login(
        warehouse, load_table(spark, data_dir, "audit_logs")
    )
    return merged.select(
        "user_id", "username", "last_login", "last_login_ip", "changed"
    )


def enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each session with client details parsed from its request headers."""
    return sessions.enrich_sessions(load_table(spark, data_dir, "device_sessions"))


def sessions_to_evict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session to evict for each user with three or more active sessions."""
    return sessions.sessions_to_evict(load_table(spark, data_dir, "device_sessions"))


def recent_devices(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the first page of each user's active device sessions, most recently used first."""
    latest_sessions = list_latest_records(
        load_table(spark, data_dir, "device_sessions"),
        "session_id",
        "last_active_at",
        per=["user_id"],
        equals={"is_active": True},
        limit=limit,
    )
    return latest_sessions.select(
        "user_id", "list_position", "session_id", "device_fingerprint", "last_active_at"
    )


def upsert_device_sessions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Upsert today's logins into a scratch copy of the sessions and return the active sessions."""
    warehouse = Warehouse.scratch(spark)
    sessions.store_sessions(warehouse, load_table(spark, data_dir, "device_sessions"))
    state = sessions.apply_logins(
        warehouse, load_table(spark, data_dir, "audit_logs"), now.date()
    )
    active_sessions = state.filter("is_active")
    return active_sessions.select(
        *sessions.SESSION_KEY, *sessions.DEVICE_KEY, "last_active_at"
    )


def primary_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's primary role."""
    return roles.primary_roles(*_load_users_and_roles(spark, data_dir))


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's effective permissions."""
    return roles.effective_permissions(*_load_users_and_roles(spark, data_dir))


def permission_audit(
    spark: SparkSession,
    data_dir: str,
    required_permissions: Sequence[str] = ("sync:execute", "sync:view"),
    required_roles: Sequence[str] = ("admin",),
) -> DataFrame:
    """Check each user for the required permissions and roles (by default, those to run syncs)."""
    tables = _load_users_and_roles(spark, data_dir)
    return roles.permission_audit(*tables, required_permissions, required_roles)


def backfill_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all role assignments, with a default role for users who have none."""
    return roles.backfill_roles(
        Warehouse.scratch(spark), *_load_users_and_roles(spark, data_dir)
    )


def menu_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each menu with itself and all of its descendants."""
    return menus.menu_descendants(load_table(spark, data_dir, "menus"))


def menu_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened menu hierarchy, including menus unreachable from any root."""
    return menus.menu_tree(load_table(spark, data_dir, "menus"))


def visible_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menus visible to each user."""
    all_menus = load_table(spark, data_dir, "menus")
    return menus.visible_menus(*_load_users_and_roles(spark, data_dir), all_menus)


def _load_users_and_roles(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, table) for table in ("app_users", "app_roles")]
