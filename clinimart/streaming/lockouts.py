"""Account lockout detection on the audit stream."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    sequence,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from clinimart.functions.dates import timestamp_literal, time_bucket
from clinimart.operators.ranking import latest_per_key
from clinimart.operators.totals import stack
from clinimart.security.episodes import LockoutPolicy
from clinimart.security.lockouts import (
    DEFAULT_POLICY,
    OUTCOME_COLUMNS,
    lockout_columns,
    extract_login_outcomes,
    replay_logins,
)
from clinimart.session import checkpointed
from clinimart.sources.ledger import BATCH_COLUMN, Ledger, event_day
from clinimart.sources.warehouse import Warehouse
from clinimart.streaming.batches import get_affected_dates, start_micro_batches

VERDICTS_TABLE = "login_verdicts"
LOCKS_TABLE = "account_locks"
LOCK_DATE_COLUMN = "lock_date"
LOOKAHEAD_SLICES = 3


def detect_lockouts(
    stream: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    policy: LockoutPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Write account locks as they are detected; late outcomes can add, move or retract locks."""
    process_batch = partial(replay_batch, warehouse, policy)
    return start_micro_batches(
        extract_login_outcomes(stream), warehouse, LOCKS_TABLE, process_batch, interval
    )


def replay_batch(
    warehouse: Warehouse, policy: LockoutPolicy, batch: DataFrame, batch_id: int
) -> None:
    """Replay a micro-batch with the history it can affect, and write new or changed verdicts."""
    ledger = Ledger(warehouse, VERDICTS_TABLE, "created_at", event_day)
    if (history_df := ledger.before(batch_id)) is None:
        changes_df = replay_logins(batch, policy).withColumn("was_locked", lit(False))
    else:
        bounded_df = (
            _compute_bounded_changes(ledger, batch, batch_id, policy)
            if ledger.has_history()
            else None
        )
        changes_df = bounded_df or _compute_verdict_changes(
            batch, _get_open_episode_outcomes(history_df, batch, policy), policy
        )
    _rebuild_daily_partitions(warehouse, ledger, ledger.write(batch_id, changes_df))


def read_locks(warehouse: Warehouse) -> DataFrame:
    """Return the locks written by :func:`detect_lockouts`, excluding those marked ``withdrawn``."""
    return (
        warehouse.read(LOCKS_TABLE)
        .filter("NOT withdrawn")
        .drop("withdrawn", LOCK_DATE_COLUMN)
    )


def _compute_verdict_changes(
    batch: DataFrame, reopened_df: DataFrame, policy: LockoutPolicy
) -> DataFrame:
    decision = struct("verdict", "attempts", "locked_until", "episode_at")
    previous_df = reopened_df.select(*OUTCOME_COLUMNS, decision.alias("was"))
    changes_df = replay_logins(stack([batch, previous_df]), policy).filter(
        ~decision.eqNullSafe(col("was"))
    )
    return changes_df.withColumn(
        "was_locked", col("was.verdict").eqNullSafe("locked")
    ).drop("was")


def _compute_bounded_changes(
    ledger: Ledger, batch: DataFrame, batch_id: int, policy: LockoutPolicy
) -> DataFrame | None:
    """Replay only episodes starting near a new outcome; return None if changes may extend further.

    Time is bucketed by the maximum episode duration. A change can only affect episodes that start
    in its own bucket or the next, so the replay is complete if it covered both for every change.
    """
    max_duration = _get_max_episode_duration(policy)

    def explode_buckets(
        outcomes_df: DataFrame, start_offset: int, end_offset: int
    ) -> DataFrame:
        bucket = time_bucket("created_at", max_duration)
        nearby_bucket = explode(sequence(bucket + start_offset, bucket + end_offset))
        return outcomes_df.select("username", nearby_bucket.alias("at"))

    covered_buckets_df = checkpointed(
        explode_buckets(batch, -1, LOOKAHEAD_SLICES).distinct()
    )
    history_df = ledger.before(
        batch_id, get_affected_dates(batch, (LOOKAHEAD_SLICES + 2) * max_duration)
    )
    versions_df = history_df.withColumn(
        "at", time_bucket("created_at", max_duration)
    ).join(
        explode_buckets(batch, -1, LOOKAHEAD_SLICES + 1),
        ["username", "at"],
        "left_semi",
    )
    reopened_df = (
        latest_per_key(versions_df, ["log_id"], [BATCH_COLUMN])
        .withColumn("at", time_bucket("episode_at", max_duration))
        .join(covered_buckets_df, ["username", "at"], "left_semi")
    )
    changes_df = checkpointed(_compute_verdict_changes(batch, reopened_df, policy))
    uncovered_buckets_df = explode_buckets(changes_df, 0, 1).join(
        covered_buckets_df, ["username", "at"], "left_anti"
    )
    return changes_df if uncovered_buckets_df.isEmpty() else None


def _get_open_episode_outcomes(
    history_df: DataFrame, batch: DataFrame, policy: LockoutPolicy
) -> DataFrame:
    """Return stored outcomes of episodes that may not have ended before an account's new logins."""
    cutoff = F.min("created_at") - lit(_get_max_episode_duration(policy))
    account_cutoffs_df = checkpointed(
        batch.groupBy("username").agg(cutoff.alias("since"))
    )
    min_cutoff = account_cutoffs_df.agg(F.min("since")).first()[0]
    if min_cutoff is None:
        return history_df.limit(0)
    versions_df = (
        history_df.filter(col("created_at") >= timestamp_literal(min_cutoff))
        .join(account_cutoffs_df, "username")
        .filter(col("created_at") >= col("since"))
    )
    latest_df = latest_per_key(versions_df, ["log_id"], [BATCH_COLUMN])
    return latest_df.filter(col("episode_at") >= col("since"))


def _get_max_episode_duration(policy: LockoutPolicy) -> timedelta:
    return timedelta(seconds=policy.window_seconds + policy.lock_seconds)


def _rebuild_daily_partitions(
    warehouse: Warehouse, ledger: Ledger, changes_df: DataFrame
) -> None:
    """Rebuild only partitions with changed locks, from the ledger so interruptions lose no data."""
    lock_date = to_date("created_at")
    is_locked = col("verdict") == "locked"
    affects_lock = is_locked | col("was_locked")
    columns = [
        *lockout_columns(),
        (~is_locked).alias("withdrawn"),
        lock_date.alias(LOCK_DATE_COLUMN),
    ]
    warehouse.define(
        LOCKS_TABLE,
        changes_df.select(columns).schema,
        [LOCK_DATE_COLUMN],
        overwrite_mode="dynamic",
    )
    if (
        affected_dates := changes_df.filter(affects_lock)
        .agg(collect_set(lock_date))
        .first()[0]
    ):
        versions_df = ledger.read(changes_df.filter(affects_lock)).filter(
            affects_lock & lock_date.isin(affected_dates)
        )
        latest_df = latest_per_key(versions_df, ["log_id"], [BATCH_COLUMN]).select(
            columns
        )
        warehouse.overwrite_partitions(
            LOCKS_TABLE, latest_df.hint("rebalance", LOCK_DATE_COLUMN), LOCK_DATE_COLUMN
        )
