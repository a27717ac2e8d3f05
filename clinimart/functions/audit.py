"""Predicates that classify audit log rows.

A login attempt writes two rows: LOGIN without a user, then either LOGIN with the user or
LOGIN_FAILED. Actions may be logged in upper or lower case, so matching is case-insensitive.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from clinimart.functions.text import contains_ignore_case, equals_ignore_case


def is_login_like(condition: str | None = None) -> Column:
    """Match login attempts, successes, failures and new-device notices.

    If given, the SQL predicate ``condition`` overrides the default match.
    """
    return (
        expr(condition) if condition else contains_ignore_case("action_type", "login")
    )


def is_login_attempt() -> Column:
    return equals_ignore_case("action_type", "LOGIN") & col("user_id").isNull()


def is_login_success() -> Column:
    return equals_ignore_case("action_type", "LOGIN") & col("user_id").isNotNull()


def is_login_failure() -> Column:
    return equals_ignore_case("action_type", "LOGIN_FAILED")


def is_alert() -> Column:
    return equals_ignore_case("status", "failed", "error")
