"""Menu hierarchy traversal and per-user menu visibility."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit, posexplode

from clinimart.accounts.roles import (
    grant_all_to_superusers,
    user_role_pairs,
    non_superusers,
    role_permission_pairs,
)
from clinimart.operators.hierarchy import (
    build_lineages,
    build_root_paths,
    with_ancestors,
)
from clinimart.operators.joins import salted_join
from clinimart.operators.ranking import with_row_number
from clinimart.operators.totals import stack
from clinimart.session import checkpointed

PATH_SEPARATOR = " > "


def menu_descendants(menus: DataFrame) -> DataFrame:
    """Pair each menu (``root_id``) with itself and each descendant, at the minimum depth.

    Deleting the root cascades to these menus, and the root must not be moved under any of them.
    """
    ancestors = posexplode("lineage").alias("depth", "root_id")
    pairs = build_lineages(menus, "menu_id", "parent_id").select("menu_id", ancestors)
    return pairs.select("root_id", "menu_id", "depth")


def menu_tree(menus: DataFrame) -> DataFrame:
    """Return each menu's root, depth, path and sibling position.

    Menus unreachable from a root, due to a cycle or a missing parent, get only a sibling position.
    """
    paths = build_root_paths(menus, "menu_id", "parent_id", "menu_name", PATH_SEPARATOR)
    edges = menus.select("menu_id", "parent_id", "sort_order")
    ranked = with_row_number(
        edges, ["sort_order", "menu_id"], "sibling_position", ["parent_id"]
    )
    return ranked.join(paths, "menu_id", "left").select(
        "menu_id",
        "root_id",
        "depth",
        col("path").alias("menu_path"),
        "sibling_position",
    )


def visible_menus(users: DataFrame, roles: DataFrame, menus: DataFrame) -> DataFrame:
    """Return the distinct visible (user_id, menu_id) pairs. Superusers see all active menus.

    Other users see the active menus granted to their active roles or, if there are none, those
    requiring a permission they hold. Ancestors are included, stopping at the first inactive one.
    They are resolved once per role or permission in use, before the join to users fans out.
    """
    active_menus = menus.filter("is_active")
    menu_keys = stack(
        [
            _with_access_key(
                active_menus.withColumn("role_code", explode("role_codes")),
                "role_code",
                "menu_id",
            ),
            _with_access_key(active_menus, "permission_code", "menu_id"),
        ]
    )
    user_keys = checkpointed(_user_access_keys(users, roles, active_menus))
    granted_menus = menu_keys.join(
        user_keys.select("key").distinct(), "key", "left_semi"
    )
    menus_with_ancestors = with_ancestors(
        granted_menus, active_menus, "menu_id", "parent_id"
    )
    joined = salted_join(
        user_keys, menus_with_ancestors, "key", "user_id", multiplies=True
    )
    user_menus = joined.select("user_id", "menu_id").distinct()
    return stack([user_menus, grant_all_to_superusers(users, active_menus, "menu_id")])


def _user_access_keys(
    users: DataFrame, roles: DataFrame, active_menus: DataFrame
) -> DataFrame:
    """Return each non-superuser's access keys: menu-granting roles, or permissions if none."""
    menu_roles = active_menus.select(
        explode("role_codes").alias("role_code")
    ).distinct()
    granting_roles = roles.filter("is_active").join(
        menu_roles, "role_code", "left_semi"
    )
    user_roles = user_role_pairs(non_superusers(users))
    by_role = user_roles.join(
        checkpointed(granting_roles.select("role_code")), "role_code", "left_semi"
    )
    unmatched_user_roles = checkpointed(
        user_roles.join(by_role, "user_id", "left_anti")
    )
    by_permission = salted_join(
        unmatched_user_roles,
        role_permission_pairs(roles),
        "role_code",
        "user_id",
        multiplies=True,
    )
    return stack(
        [
            _with_access_key(by_role, "role_code", "user_id"),
            _with_access_key(by_permission, "permission_code", "user_id"),
        ]
    )


def _with_access_key(df: DataFrame, code_col: str, id_col: str) -> DataFrame:
    """Build a join key, prefixed with the column name so role and permission codes can't collide."""
    key = concat(lit(f"{code_col}="), code_col).alias("key")
    return df.dropna(subset=code_col).select(key, id_col)
