"""Executor-side logic for the lockout replay, applied to one sorted block of login outcomes.

An account's history is a sequence of episodes, each starting with the failure counter at zero.
An episode is a single success, a run of failures ended by a success or by counter expiry, or a
run of failures that triggers a lockout plus all attempts blocked by it. An episode's end depends
only on its start, so the only ``state`` carried forward to later rows is the list of failure
timestamps in the most recent episode.

This module imports nothing from the package, so it can be pickled by value for executors.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MICROSECONDS = 1_000_000
STATE_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class LockoutPolicy:
    """``max_attempts`` failures within ``window_seconds`` of the first one lock the account."""

    max_attempts: int = 5
    window_seconds: int = 300
    lock_seconds: int = 900
    max_delay_seconds: int = 60

    def __post_init__(self) -> None:
        if min(self.max_attempts, self.window_seconds, self.lock_seconds) < 1:
            raise ValueError("attempts, window and lock must be positive")


def find_episode_ends(
    times: np.ndarray, failed: np.ndarray, policy: LockoutPolicy
) -> np.ndarray:
    """Return, for each row, the exclusive end index of an episode starting at that row."""
    indices = np.arange(len(times))
    next_success_idx = np.minimum.accumulate(
        np.where(failed, len(times), indices)[::-1]
    )[::-1]
    expiry_idx = np.searchsorted(times, times + policy.window_seconds * MICROSECONDS)
    run_end_idx = np.minimum(next_success_idx, expiry_idx)
    locked_at = times.take(indices + policy.max_attempts - 1, mode="clip")
    unlock_idx = np.searchsorted(times, locked_at + policy.lock_seconds * MICROSECONDS)
    return np.where(
        run_end_idx - indices >= policy.max_attempts,
        unlock_idx,
        np.maximum(run_end_idx, indices + 1),
    )


def summarize_block(outcomes: pa.Table, policy: LockoutPolicy) -> pa.Table:
    """Summarize one account's rows in a block as candidate entry rows and their exit states.

    An episode carried over from the previous block ends either within the first few rows or at
    the first row of a distinct timestamp, bounded by the expiry of a lockout starting in those rows.
    """
    sorted_outcomes = outcomes.sort_by(
        [("created_at", "ascending"), ("log_id", "ascending")]
    )
    times, failed = _to_numpy_arrays(sorted_outcomes)
    indices = np.arange(len(times))
    ends = find_episode_ends(times, failed, policy)
    last_start = np.where(ends < len(times), ends, indices)
    while not np.array_equal(advanced_start := last_start[last_start], last_start):
        last_start = advanced_start
    latest_unlock_time = (
        times[: policy.max_attempts][-1] + policy.lock_seconds * MICROSECONDS
    )
    is_unlock_candidate = (np.diff(times, prepend=times[0]) > 0) & (
        indices <= np.searchsorted(times, latest_unlock_time)
    )
    entry_indices = np.flatnonzero(
        (indices < policy.max_attempts) | is_unlock_candidate
    )
    exit_states = [
        _get_episode_state(times, failed, start, policy)
        for start in last_start[entry_indices]
    ]
    return pa.table(
        {
            "username": outcomes["username"][:1],
            "next_block": outcomes["next_block"][:1],
            "times": [times[entry_indices]],
            "failed": [failed[entry_indices]],
            "exits": pa.array([exit_states], pa.list_(STATE_TYPE)),
        }
    )


def propagate_block_states(
    summaries: Iterator[pa.RecordBatch], policy: LockoutPolicy
) -> Iterator[pa.RecordBatch]:
    """Scan the summaries in block order and yield the entry state of each following block."""
    prev_username, state = None, []
    for batch in summaries:
        states = []
        for row_idx in range(len(batch)):
            (block,) = batch.slice(row_idx, 1).to_pylist()
            state = state if block["username"] == prev_username else []
            times = np.array(state + block["times"])
            failed = np.array([True] * len(state) + block["failed"])
            entry_idx = (
                find_episode_ends(times, failed, policy)[0] - len(state) if state else 0
            )
            ends_in_block = entry_idx < len(block["exits"])
            state = (
                block["exits"][entry_idx]
                if ends_in_block
                else _get_episode_state(times, failed, 0, policy)
            )
            prev_username = block["username"]
            states.append(state)
        yield batch.select(["next_block"]).append_column(
            "state", pa.array(states, STATE_TYPE)
        )


def assign_episode_positions(
    batches: Iterator[pa.RecordBatch],
    block_column: str,
    entry_states: Mapping[int, list[int]],
    policy: LockoutPolicy,
) -> Iterator[pa.RecordBatch]:
    """Add each row's episode position (``place``), episode start time and lockout time, if any."""
    max_gap = max(policy.window_seconds, policy.lock_seconds) * MICROSECONDS
    prev_username, state = None, []
    for batch in filter(len, batches):
        usernames = batch["username"]
        if prev_username is None:
            state = entry_states.get(batch[block_column][0].as_py(), [])
        elif prev_username != usernames[0]:
            state = []
        batch_times, batch_failed = _to_numpy_arrays(batch)
        times = np.concatenate([np.array(state, np.int64), batch_times])
        failed = np.concatenate([np.ones(len(state), bool), batch_failed])

        # Insert an episode-ending gap between accounts to process the batch as a single timeline.
        gaps = np.minimum(np.diff(times, prepend=times[0]), max_gap)
        is_new_account = pc.not_equal(usernames[1:], usernames[:-1]).to_numpy(
            zero_copy_only=False
        )
        gaps[len(state) + 1 :][is_new_account] = max_gap
        ends = find_episode_ends(np.cumsum(gaps), failed, policy).tolist()
        starts = [0]
        while ends[starts[-1]] < len(times):
            starts.append(ends[starts[-1]])

        start = np.repeat(starts, np.diff(starts, append=len(times)))[len(state) :]
        position = np.arange(len(state), len(times)) - start + 1
        locked_at = times.take(start + policy.max_attempts - 1, mode="clip")
        timestamp_type = batch["created_at"].type
        yield (
            batch.append_column("place", pa.array(position))
            .append_column("episode_at", pa.array(times[start], timestamp_type))
            .append_column(
                "locked_at",
                pa.array(
                    locked_at, timestamp_type, mask=position < policy.max_attempts
                ),
            )
        )
        prev_username = usernames[-1]
        state = _get_episode_state(times, failed, starts[-1], policy)


def _to_numpy_arrays(
    outcomes: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(outcomes["created_at"].cast(pa.int64())), np.asarray(
        outcomes["failed"]
    )


def _get_episode_state(
    times: np.ndarray, failed: np.ndarray, start: int, policy: LockoutPolicy
) -> list[int]:
    return times[start : start + policy.max_attempts].tolist() if failed[start] else []
