"""Distributed replay of the account lockout rules over login outcomes.

The rules are sequential, and one account under attack can heavily skew the log. Outcomes are
therefore sorted into equal-sized blocks regardless of account. For the few accounts that span a
block boundary, each block is summarized for every possible entry state; chaining these summaries
gives the actual state at each boundary. All blocks are then replayed in parallel.
"""

from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    explode,
    lead,
    least,
    lit,
    when,
)

from clinimart.functions.audit import is_login_failure, is_login_success
from clinimart.functions.dates import seconds_between
from clinimart.functions.names import ColumnLike
from clinimart.functions.text import not_empty
from clinimart.operators.joins import get_shuffle_partitions
from clinimart.operators.ranking import BLOCK_COLUMN, sort_into_blocks
from clinimart.security import episodes
from clinimart.security.episodes import LockoutPolicy

cloudpickle.register_pickle_by_value(episodes)

DEFAULT_POLICY = LockoutPolicy()
MAX_BLOCK_ROWS = 2_000_000
OUTCOME_COLUMNS = ("log_id", "username", "ip_address", "created_at", "failed")
SUMMARY_SCHEMA = """
    username string, next_block int, times array<bigint>, failed array<boolean>,
    exits array<array<bigint>>"""


def extract_login_outcomes(logs_df: DataFrame) -> DataFrame:
    """Return the login successes and failures that have a username and a timestamp."""
    has_outcome = is_login_failure() | is_login_success()
    return (
        logs_df.filter(
            has_outcome & not_empty("username") & col("created_at").isNotNull()
        )
        .withColumn("failed", is_login_failure())
        .select(*OUTCOME_COLUMNS)
    )


def replay_logins(
    outcomes_df: DataFrame,
    policy: LockoutPolicy = DEFAULT_POLICY,
    blocks: int | None = None,
) -> DataFrame:
    """Assign each outcome a ``verdict``: ok, failed, locked, or blocked (during a lockout).

    Also adds the ``attempts`` count, the ``retry_delay`` in seconds, ``locked_until``, and
    ``episode_at``, the time at which the account's current failure counter started.
    """
    blocks = blocks or _estimate_block_count(outcomes_df)
    sorted_df = sort_into_blocks(
        outcomes_df, ["username", "created_at", "log_id"], blocks
    )
    entry_states = _compute_block_entry_states(sorted_df, policy)
    timestamp_type = outcomes_df.schema["created_at"].dataType.simpleString()
    positions_df = sorted_df.mapInArrow(
        lambda batches: episodes.assign_episode_positions(
            batches, BLOCK_COLUMN, entry_states, policy
        ),
        f"{sorted_df.schema.toDDL()}, place bigint, episode_at {timestamp_type}, locked_at {timestamp_type}",
    )

    position = col("place")
    is_blocked = col("place") > policy.max_attempts
    verdict = (
        when(is_blocked, "blocked")
        .when(~col("failed"), "ok")
        .when(position == policy.max_attempts, "locked")
        .otherwise("failed")
    )
    is_denied = verdict != "ok"
    locked_until = when(
        is_denied, col("locked_at") + lit(timedelta(seconds=policy.lock_seconds))
    )
    retry_delay = (
        when(is_blocked, ceil(seconds_between("created_at", locked_until)))
        .when(is_denied, least(F.pow(2, position), lit(policy.max_delay_seconds)))
        .otherwise(0)
    )
    attempts = when(is_denied, least(position, lit(policy.max_attempts))).otherwise(0)
    return positions_df.select(
        *outcomes_df.columns,
        verdict.alias("verdict"),
        attempts.cast("int").alias("attempts"),
        retry_delay.cast("int").alias("retry_delay"),
        locked_until.alias("locked_until"),
        "episode_at",
    )


def extract_lockouts(verdicts_df: DataFrame) -> DataFrame:
    """Return one row per lockout, identified by the failed login that triggered it."""
    return verdicts_df.filter(col("verdict") == "locked").select(lockout_columns())


def lockout_columns() -> list[ColumnLike]:
    return [
        "log_id",
        "username",
        "ip_address",
        col("episode_at").alias("first_failure_at"),
        col("created_at").alias("locked_at"),
        "locked_until",
    ]


def _estimate_block_count(outcomes_df: DataFrame) -> int | None:
    """Return the block count needed to fit task memory, or None if Spark's default is enough."""
    required_blocks = outcomes_df.count() // MAX_BLOCK_ROWS + 1
    return (
        required_blocks
        if required_blocks > get_shuffle_partitions(outcomes_df.sparkSession)
        else None
    )


def _compute_block_entry_states(
    sorted_df: DataFrame, policy: LockoutPolicy
) -> dict[int, list[int]]:
    """Return the entry state of each block whose first account continues from an earlier block.

    At most one small row per block is broadcast or collected to the driver.
    """
    boundary_usernames = array_distinct(array(F.min("username"), F.max("username")))
    spanning_accounts_df = (
        sorted_df.groupBy(BLOCK_COLUMN)
        .agg(boundary_usernames.alias("names"))
        .select(BLOCK_COLUMN, explode("names").alias("username"))
        .withColumn(
            "next_block",
            lead(BLOCK_COLUMN).over(
                Window.partitionBy("username").orderBy(BLOCK_COLUMN)
            ),
        )
        .dropna(subset="next_block")
    )
    states_df = (
        sorted_df.join(broadcast(spanning_accounts_df), [BLOCK_COLUMN, "username"])
        .select("username", "next_block", "created_at", "log_id", "failed")
        .groupBy("next_block")
        .applyInArrow(
            lambda outcomes: episodes.summarize_block(outcomes, policy), SUMMARY_SCHEMA
        )
        .repartition("username")
        .sortWithinPartitions("next_block")
        .mapInArrow(
            lambda summaries: episodes.propagate_block_states(summaries, policy),
            "next_block int, state array<bigint>",
        )
    )
    return dict(states_df.collect())
