"""Predefined login security queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from clinimart.functions.audit import is_login_attempt
from clinimart.security.lockouts import (
    extract_lockouts,
    extract_login_outcomes,
    replay_logins,
)
from clinimart.security.rate_limits import (
    LOGIN_LIMIT,
    REQUEST_LIMIT,
    check_requests,
    find_rejected_requests,
    extract_requests,
)
from clinimart.sources.folder import load_table


def login_rate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every login attempt against the limit of 10 per minute per IP address."""
    attempts_df = load_table(spark, data_dir, "audit_logs").filter(is_login_attempt())
    return check_requests(extract_requests(attempts_df), LOGIN_LIMIT)


def request_rate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests in the audit log that exceed 100 per minute per IP address."""
    requests_df = extract_requests(load_table(spark, data_dir, "audit_logs"))
    return find_rejected_requests(requests_df, REQUEST_LIMIT)


def login_attempt_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and retry delay for every login outcome."""
    outcomes_df = extract_login_outcomes(
        load_table(spark, data_dir, "audit_logs")
    ).drop("ip_address")
    return replay_logins(outcomes_df).select(
        "log_id", "username", "verdict", "attempts", "retry_delay", "locked_until"
    )


def login_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all account lockouts derived from the full audit log."""
    return extract_lockouts(
        replay_logins(extract_login_outcomes(load_table(spark, data_dir, "audit_logs")))
    )
