"""Test that chained block summaries restore an account's state for any split of its history."""

from datetime import timedelta
from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clinimart.defaults import NOW
from clinimart.security.episodes import (
    LockoutPolicy,
    propagate_block_states,
    assign_episode_positions,
    summarize_block,
)
from tests.brute_force import compute_expected_verdicts

POLICIES = st.builds(
    LockoutPolicy, st.integers(1, 5), st.integers(1, 6), st.integers(1, 12)
)
GAPS = st.sampled_from([0, 0, 0.000001, 0.5, 1, 1, 2, 5, 12])
RARELY_TRUE = st.sampled_from([False] * 7 + [True])


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    POLICIES,
    st.lists(st.tuples(GAPS, RARELY_TRUE, RARELY_TRUE), min_size=30, max_size=90),
)
def test_verdicts_match_reference_implementation_for_any_block_split(policy, steps):
    gaps, successes, split_flags = zip(*steps)
    events = [
        {
            "log_id": n,
            "username": "ann",
            "created_at": NOW + timedelta(0, offset),
            "failed": not ok,
        }
        for n, (offset, ok) in enumerate(zip(accumulate(gaps), successes))
    ]
    boundaries = sorted(
        {0, len(steps), *[n for n, is_split in enumerate(split_flags) if is_split]}
    )
    blocks = [
        pa.Table.from_pylist(
            [row | {"block": start, "next_block": end} for row in events[start:end]]
        )
        for start, end in pairwise(boundaries)
    ]
    summaries = pa.concat_tables(summarize_block(block, policy) for block in blocks)
    propagated_states = pa.Table.from_batches(
        propagate_block_states(iter(summaries.to_batches()), policy)
    )
    initial_states = {
        row["next_block"]: row["state"] for row in propagated_states.to_pylist()
    }
    positions = [
        position
        for block in blocks
        for batch in assign_episode_positions(
            iter(block.to_batches(3)), "block", initial_states, policy
        )
        for position in batch["place"].to_pylist()
    ]

    expected = compute_expected_verdicts(events, policy)
    for position, (_, verdict, attempts, _, _) in zip(positions, expected, strict=True):
        assert (
            position > attempts
            if verdict == "blocked"
            else position == max(attempts, 1)
        )
