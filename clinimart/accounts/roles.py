"""Batch resolution of user roles and permissions.

Codes missing from the role table are ignored. An inactive role still grants its active
permissions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    lit,
    nullifzero,
    size,
    struct,
    when,
)

from clinimart.operators.joins import balanced_cross_join, salted_join
from clinimart.operators.totals import stack
from clinimart.sources.warehouse import Warehouse

# System roles in priority order, and the fallback role shown for users without one.
SYSTEM_ROLES = ("superadmin", "admin", "user", "guest")
GUEST_CODE, GUEST_NAME = "guest", "访客"

# Users with either of these permissions bypass every permission check.
EXEMPTING_PERMISSIONS = ("admins:manage", "admins:view")

USER_ROLES = "user_roles"


def user_role_pairs(users: DataFrame) -> DataFrame:
    """Return the distinct (user_id, role_code) pairs."""
    codes = array_distinct(array_compact("role_codes"))
    return users.select("user_id", explode(codes).alias("role_code"))


def role_permission_pairs(roles: DataFrame) -> DataFrame:
    """Return the distinct (role_code, permission_code) pairs for active permissions."""
    return roles.select(
        "role_code", explode(_active_permission_codes()).alias("permission_code")
    )


def non_superusers(users: DataFrame) -> DataFrame:
    """Return users whose ``is_superuser`` flag is false or null."""
    return users.filter(~col("is_superuser").eqNullSafe(True))


def grant_all_to_superusers(
    users: DataFrame, items: DataFrame, item_col: str
) -> DataFrame:
    """Cross join superusers with all items."""
    return balanced_cross_join(
        users.filter("is_superuser").select("user_id"), items.select(item_col)
    )


def primary_roles(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Return each user's primary role (highest system role, else first by code) and role count."""
    position = array_position(lit(list(SYSTEM_ROLES)), col("role_code"))
    priority = coalesce(nullifzero(position), lit(len(SYSTEM_ROLES) + 1))
    ranked = roles.select(
        "role_code", struct(priority, "role_code", "role_name").alias("role")
    )
    primary_role = F.min("role")
    return (
        _with_roles(users, ranked)
        .groupBy("user_id")
        .agg(
            coalesce(primary_role["role_code"], lit(GUEST_CODE)).alias("role_code"),
            coalesce(primary_role["role_name"], lit(GUEST_NAME)).alias("role_name"),
            count("role").alias("role_count"),
        )
    )


def effective_permissions(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Return distinct (user_id, permission_code) pairs; superusers get every active permission."""
    grants = role_permission_pairs(roles)
    user_roles = user_role_pairs(non_superusers(users))
    user_permissions = salted_join(
        user_roles, grants, "role_code", "user_id", multiplies=True
    )
    all_permissions = grants.select("permission_code").distinct()
    return stack(
        [
            user_permissions.select("user_id", "permission_code").distinct(),
            grant_all_to_superusers(users, all_permissions, "permission_code"),
        ]
    )


def permission_audit(
    users: DataFrame,
    roles: DataFrame,
    required_permissions: Sequence[str],
    required_roles: Sequence[str] = (),
) -> DataFrame:
    """Check whether each user has all or any of the required permissions, and any required role.

    Superusers and users with an exempting permission pass every permission check; 'superadmin'
    passes every role check. Each role is filtered to the relevant codes before the join to users.
    """
    required_codes = lit(list(dict.fromkeys(required_permissions))).cast(
        "array<string>"
    )
    exempting_codes = lit(list(EXEMPTING_PERMISSIONS))
    role_grants = roles.select(
        "role_code",
        array_intersect(
            concat(required_codes, exempting_codes), _active_permission_codes()
        ).alias("codes"),
        col("role_code").isin("superadmin", *required_roles).alias("passes"),
    )
    user_grants = (
        _with_roles(users, role_grants)
        .groupBy("user_id", "is_superuser")
        .agg(
            flatten(collect_set("codes")).alias("held"),
            bool_or("passes").alias("passes"),
        )
    )
    is_exempt = col("is_superuser").eqNullSafe(True) | arrays_overlap(
        "held", exempting_codes
    )
    missing_codes = array_except(
        required_codes, when(is_exempt, required_codes).otherwise(col("held"))
    )
    has_all_permissions = size(missing_codes) == 0
    return user_grants.select(
        "user_id",
        has_all_permissions.alias("allowed_all"),
        (has_all_permissions | (size(missing_codes) < size(required_codes))).alias(
            "allowed_any"
        ),
        array_join(missing_codes, ",").alias("missing_codes"),
        col("passes").eqNullSafe(True).alias("role_allowed"),
    )


def backfill_roles(
    warehouse: Warehouse, users: DataFrame, roles: DataFrame
) -> DataFrame:
    """Assign a default role to each user without one, and return the stored assignments.

    Each run appends any explicit assignments that aren't stored yet before applying defaults.
    """
    explicit_roles = user_role_pairs(users).withColumn("added", lit(False))
    warehouse.define(USER_ROLES, explicit_roles.schema)
    stored_roles = warehouse.read(USER_ROLES)
    warehouse.append(
        USER_ROLES,
        explicit_roles.join(stored_roles, ["user_id", "role_code"], "left_anti"),
    )
    system_roles = roles.filter(col("role_code").isin(*SYSTEM_ROLES))
    available_codes = system_roles.agg(collect_set("role_code")).first()[0]

    def get_first_available(*codes: str) -> Column:
        return lit(
            next((code for code in codes if code in available_codes), None)
        ).cast("string")

    default_role = (
        when(col("is_superuser"), get_first_available("superadmin", "admin"))
        .when(col("is_staff"), get_first_available("admin"))
        .otherwise(get_first_available("user", "guest"))
    )
    default_assignments = users.join(
        warehouse.read(USER_ROLES), "user_id", "left_anti"
    ).select("user_id", default_role.alias("role_code"), lit(True).alias("added"))
    warehouse.append(USER_ROLES, default_assignments.dropna(subset="role_code"))
    return warehouse.read(USER_ROLES)


def _active_permission_codes() -> Column:
    active_grants = F.filter("role_permissions", lambda grant: grant["is_active"])
    return array_distinct(array_compact(active_grants["code"]))


def _with_roles(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Left join users to roles: one row per user and distinct role, keeping users with no role."""
    user_roles = users.withColumn(
        "role_code", explode_outer(array_distinct("role_codes"))
    )
    return salted_join(user_roles, roles, "role_code", "user_id", "left")
