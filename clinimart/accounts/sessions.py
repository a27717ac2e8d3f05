"""Device session enrichment, eviction and incremental upserts from login events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from clinimart.functions import clients
from clinimart.functions.audit import is_login_success
from clinimart.functions.dates import in_date_range
from clinimart.functions.text import not_empty
from clinimart.operators.joins import salted_join
from clinimart.operators.ranking import sort_into_blocks
from clinimart.operators.totals import stack
from clinimart.operators.windows import with_lag_or_lead
from clinimart.session import checkpointed
from clinimart.sources.warehouse import Warehouse

SESSION_STATE = "session_state"
APPLIED_LOGINS = "applied_logins"
LOGIN_ORDER_TYPE = "struct<created_at: timestamp_ntz, log_id: bigint>"
SESSION_KEY = ("origin", "origin_id")
SESSION_LIFETIME = timedelta(days=7)
DEVICE_KEY = ("user_id", "device_fingerprint")


def enrich_sessions(sessions: DataFrame) -> DataFrame:
    """Derive each session's client IP, location category, browser, OS and device type."""
    client_ip = clients.client_ip("forwarded_for", "real_ip", "peer_ip")
    return sessions.select(
        "session_id",
        "user_id",
        client_ip.alias("client_ip"),
        clients.classify_location(client_ip).alias("login_location"),
        clients.browser("user_agent").alias("browser"),
        clients.operating_system("user_agent").alias("os"),
        clients.device_type("user_agent").alias("device_type"),
    )


def sessions_to_evict(sessions: DataFrame, max_sessions: int = 3) -> DataFrame:
    """Return the least recently used active session for each user at or above the limit."""
    lru_session = F.min(struct("last_active_at", "session_id"))
    return (
        sessions.filter("is_active")
        .groupBy("user_id")
        .agg(lru_session.alias("stalest"), count("*").alias("active_sessions"))
        .filter(col("active_sessions") >= max_sessions)
        .select(
            "user_id", "stalest.session_id", "stalest.last_active_at", "active_sessions"
        )
    )


def store_sessions(warehouse: Warehouse, sessions: DataFrame) -> None:
    """Initialize the session state table that :func:`apply_logins` maintains.

    Sessions are keyed by origin: 'stored' with the session id, or 'login' with the id of the
    log row that created the session. ``applied_until`` is the user's watermark (last applied
    login) as of the session's last update.
    """
    state = sessions.withColumnRenamed("session_id", "origin_id").withColumns(
        {"origin": lit("stored"), "applied_until": lit(None).cast(LOGIN_ORDER_TYPE)}
    )
    warehouse.swap(SESSION_STATE, state)


def apply_logins(warehouse: Warehouse, logs: DataFrame, day: date) -> DataFrame:
    """Upsert a day's successful logins into the session state table and return the full table.

    A login from a device with an active session refreshes that session. Any other login revokes
    all of the user's sessions and creates a new one. Only logins after the user's watermark are
    applied, so a day can be rerun or processed incrementally; see :func:`late_logins`.
    """
    sessions = warehouse.read(SESSION_STATE)
    logins = checkpointed(
        _get_daily_logins(day, logs, sessions).filter("is_due").drop("is_due")
    )
    if not logins.isEmpty():
        login_ids = logins.select("log_id", lit(day).alias("login_date"))
        warehouse.define(APPLIED_LOGINS, login_ids.schema, ["login_date"])
        warehouse.append(APPLIED_LOGINS, login_ids)
        warehouse.swap(SESSION_STATE, _merge_logins_into_sessions(sessions, logins))
    return warehouse.read(SESSION_STATE)


def late_logins(warehouse: Warehouse, logs: DataFrame, day: date) -> DataFrame:
    """Return a day's late-arriving logins, skipped because the user's watermark was past them."""
    behind_watermark = (
        _get_daily_logins(day, logs, warehouse.read(SESSION_STATE))
        .filter("NOT is_due")
        .drop("is_due")
    )
    if not warehouse.exists(APPLIED_LOGINS):
        return behind_watermark
    applied_logins = warehouse.read(APPLIED_LOGINS).filter(col("login_date") == day)
    return behind_watermark.join(applied_logins, "log_id", "left_anti")


def _get_daily_logins(day: date, logs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the day's successful logins; ``is_due`` flags those after the user's watermark."""
    updated_sessions = sessions.dropna(subset="applied_until")
    watermarks = updated_sessions.groupBy("user_id").agg(
        F.max("applied_until").alias("mark")
    )
    logins = logs.filter(is_login_success() & in_date_range("created_at", day, day))
    is_after_watermark = struct("created_at", "log_id") > col("mark")
    return (
        salted_join(logins, watermarks, "user_id", "log_id", "left")
        .withColumn("is_due", col("mark").isNull() | is_after_watermark)
        .select(
            "log_id", *DEVICE_KEY, "created_at", "user_agent", "ip_address", "is_due"
        )
    )


def _merge_logins_into_sessions(sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """Merge logins without a sequential replay by splitting at each user's first new-device login.

    A device is new if it has no active session. Logins before the split refresh stored sessions.
    From the split on, the user has one active session and each device change starts a new one.
    """
    is_active = col("is_active").eqNullSafe(True)
    login_order = struct("created_at", "log_id")
    active_devices = (
        sessions.filter(is_active & not_empty("device_fingerprint"))
        .groupBy(*DEVICE_KEY)
        .agg(F.min(struct(*SESSION_KEY)).alias("session"))
    )
    device_switches = checkpointed(
        logins.groupBy(*DEVICE_KEY)
        .agg(F.min(login_order).alias("first"), F.max(login_order).alias("last"))
        .join(active_devices, list(DEVICE_KEY), "left")
        .groupBy("user_id")
        .agg(
            F.min(when(col("session").isNull(), col("first"))).alias("switch"),
            F.max("last").alias("last_login"),
        )
    )
    logins_with_switch = salted_join(
        logins, device_switches, "user_id", "log_id", "left"
    )
    refreshes = (
        logins_with_switch.filter(
            col("switch").isNull() | (login_order < col("switch"))
        )
        .groupBy(*DEVICE_KEY)
        .agg(F.max("created_at").alias("refreshed_at"))
        .join(active_devices, list(DEVICE_KEY))
        .select("session.*", "refreshed_at")
    )
    updated_sessions = (
        salted_join(
            sessions.filter(is_active), device_switches, "user_id", "origin_id", "left"
        )
        .join(refreshes, list(SESSION_KEY), "left")
        .withColumns(
            {
                "is_active": col("switch").isNull(),
                "last_active_at": coalesce("refreshed_at", "last_active_at"),
                "applied_until": coalesce("last_login", "applied_until"),
            }
        )
        .select(*sessions.columns)
    )
    new_sessions = _sessionize_logins(
        logins_with_switch.filter(login_order >= col("switch"))
    )
    return stack([sessions.filter(~is_active), updated_sessions, new_sessions])


def _sessionize_logins(logins: DataFrame) -> DataFrame:
    """Group consecutive same-device logins into sessions; only each user's latest stays active."""
    order_by = ("created_at", "log_id")
    login = struct("device_fingerprint", "created_at")
    is_same_device = not_empty("device_fingerprint") & (
        col("device_fingerprint") == col("previous.device_fingerprint")
    )
    selected_cols = (*DEVICE_KEY, *order_by, "user_agent", "ip_address", "last_login")
    blocks = sort_into_blocks(logins.select(*selected_cols), ["user_id", *order_by])
    with_previous = with_lag_or_lead(blocks, "user_id", order_by, login, "previous")
    session_starts = with_previous.filter(~is_same_device.eqNullSafe(True))
    # A session's last login is the one just before the next session starts.
    session_bounds = with_lag_or_lead(
        session_starts,
        "user_id",
        order_by,
        col("previous.created_at"),
        "used_until",
        following=True,
    )
    return session_bounds.select(
        lit("login").alias("origin"),
        col("log_id").alias("origin_id"),
        *DEVICE_KEY,
        "user_agent",
        col("ip_address").alias("peer_ip"),
        col("used_until").isNull().alias("is_active"),
        coalesce("used_until", "last_login.created_at").alias("last_active_at"),
        (col("created_at") + lit(SESSION_LIFETIME)).alias("expired_at"),
        "created_at",
        col("last_login").alias("applied_until"),
    )
