"""Account counts, search, PII masking and updates. Null flags match neither true nor false."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, when

from clinimart.accounts.roles import primary_roles
from clinimart.arguments import validate_range, validate_choice
from clinimart.functions.audit import is_login_success
from clinimart.functions.conversions import cast_to_string
from clinimart.functions.dates import within_last
from clinimart.functions.text import any_contains, first_matching_label
from clinimart.operators.columns import mask_columns
from clinimart.operators.paging import FIRST_PAGE, Page, paginate, paginate_per_key
from clinimart.operators.ranking import top_n
from clinimart.session import checkpointed, staged
from clinimart.sources.store import TableStore
from clinimart.sources.warehouse import Warehouse

TIERS = ("super", "staff", "normal")
PII_FIELDS = ("username", "email", "phone", "last_login_ip", "real_name")


def user_summary(users: DataFrame, now: datetime) -> DataFrame:
    """Count non-deleted accounts: total, active, and logged in during the last seven days."""
    return _exclude_deleted(users).agg(
        count("*").alias("total_users"),
        count_if("is_active").alias("active_users"),
        count_if(within_last("last_login", timedelta(7), now)).alias("recent_logins"),
    )


def search_users(
    users: DataFrame,
    text: str | None = None,
    status: str | None = None,
    tier: str | None = None,
    page: Page = FIRST_PAGE,
    page_per_tier: bool = False,
) -> DataFrame:
    """Return a page of matching accounts ordered by id, or one page per tier.

    ``text`` is searched for in username, phone and email; ``status`` is 'active' or 'inactive'.
    """
    is_superuser = col("is_superuser")
    is_staff = col("is_staff")
    tier_conditions = {
        "super": is_superuser,
        "staff": ~is_superuser & is_staff,
        "normal": ~is_superuser & ~is_staff,
    }
    matches = _exclude_deleted(users).withColumn(
        "tier", first_matching_label(tier_conditions)
    )
    if text:
        matches = matches.filter(any_contains(["username", "phone", "email"], text))
    if status:
        status_filter = validate_choice("status", status, ("active", "inactive"))
        matches = matches.filter(col("is_active") == (status_filter == "active"))
    if tier:
        matches = matches.filter(col("tier") == validate_choice("tier", tier, TIERS))
    if page_per_tier:
        paginated = paginate_per_key(
            matches, "tier", ["user_id"], page, "list_position"
        )
    else:
        paginated = paginate(matches, ["user_id"], page, "list_position")
    return paginated.select(
        "tier", "list_position", "user_id", "username", "email", "phone", "total"
    )


def recent_users(
    users: DataFrame, roles: DataFrame, now: datetime, days: int = 7, limit: int = 10
) -> DataFrame:
    """Return the latest sign-ups with real name and primary role, joining roles after the limit."""
    lookback = timedelta(validate_range("days", days, 1))
    recent_signups = _exclude_deleted(users).filter(
        within_last("date_joined", lookback, now)
    )
    order_by = [desc("date_joined"), desc("user_id")]
    latest_users = checkpointed(top_n(recent_signups, order_by, limit, "list_position"))
    return latest_users.join(primary_roles(latest_users, roles), "user_id").select(
        "list_position",
        "user_id",
        "username",
        "user_profile.real_name",
        "role_code",
        "role_name",
        cast_to_string(col("date_joined"), users.schema["date_joined"].dataType).alias(
            "date_joined"
        ),
        "is_active",
    )


def export_masked(
    users: DataFrame, target: TableStore, table: str = "masked_users"
) -> DataFrame:
    """Write and return a copy with PII masked. Only allowlisted columns are exported."""
    selected = users.withColumn("real_name", col("user_profile.real_name")).select(
        "user_id", *PII_FIELDS, "is_active", "date_joined"
    )
    target.recreate(table, mask_columns(selected, PII_FIELDS))
    return target.read(table)


def merge_last_login(
    warehouse: Warehouse, logs: DataFrame, table: str = "app_users"
) -> DataFrame:
    """Update each stored account's last login to its latest login in the audit log, if newer.

    The table is replaced atomically and returned with a ``changed`` flag, which isn't stored.
    """
    accounts = warehouse.read(table)
    latest_logins = (
        logs.filter(is_login_success() & col("created_at").isNotNull())
        .groupBy("user_id")
        .agg(F.max(struct("created_at", "log_id", "ip_address")).alias("login"))
    )
    is_stale = col("last_login").isNull() | (
        col("last_login") < col("login.created_at")
    )
    updates = staged(
        accounts.join(latest_logins, "user_id")
        .filter(is_stale)
        .select("user_id", "login")
    )
    has_update = col("login").isNotNull()
    merged = accounts.join(updates, "user_id", "left").withColumns(
        {
            target_col: when(has_update, col("login")[source_field]).otherwise(
                col(target_col)
            )
            for target_col, source_field in (
                ("last_login", "created_at"),
                ("last_login_ip", "ip_address"),
            )
        }
    )
    warehouse.swap(table, merged)
    with_updates = warehouse.read(table).join(updates, "user_id", "left")
    return with_updates.withColumn("changed", has_update).drop("login")


def _exclude_deleted(users: DataFrame) -> DataFrame:
    return users.filter(~col("is_deleted"))
