"""Sequential reference implementations used to verify the distributed jobs."""

import math
from collections import defaultdict
from datetime import date, timedelta

from clinimart.security.episodes import LockoutPolicy


def compute_expected_verdicts(
    attempts: list[dict], policy: LockoutPolicy
) -> list[tuple]:
    """Replay login attempts against the lockout policy.

    Return sorted (log_id, verdict, attempts, retry_delay, locked_until) tuples.
    """
    failures_by_user = defaultdict(list)
    locked_until = {}
    verdicts = []
    for row in sorted(attempts, key=lambda row: (row["created_at"], row["log_id"])):
        username = row["username"]
        event_time = row["created_at"]
        failures = failures_by_user[username]
        if failures and event_time - failures[0] >= timedelta(
            seconds=policy.window_seconds
        ):
            failures.clear()
        if username in locked_until and event_time < locked_until[username]:
            remaining = math.ceil((locked_until[username] - event_time).total_seconds())
            verdict = (
                "blocked",
                policy.max_attempts,
                remaining,
                locked_until[username],
            )
        elif not row["failed"]:
            failures.clear()
            verdict = ("ok", 0, 0, None)
        else:
            failures.append(event_time)
            delay = min(2 ** len(failures), policy.max_delay_seconds)
            verdict = ("failed", len(failures), delay, None)
            if len(failures) == policy.max_attempts:
                locked_until[username] = event_time + timedelta(
                    seconds=policy.lock_seconds
                )
                verdict = ("locked", len(failures), delay, locked_until[username])
                failures.clear()
        verdicts.append((row["log_id"], *verdict))
    return sorted(verdicts)


def compute_expected_request_counts(
    requests: list[dict], window: timedelta
) -> dict[int, int]:
    return {
        request["log_id"]: sum(
            other["ip_address"] == request["ip_address"]
            and request["created_at"] - window
            < other["created_at"]
            <= request["created_at"]
            for other in requests
        )
        for request in requests
    }


def compute_expected_sessions(
    sessions: list[dict], logs: list[dict], days: list[date]
) -> list[tuple]:
    """Replay the logins from ``days`` on top of the stored sessions.

    Return sorted (origin, origin_id, user_id, device_fingerprint, last_active_at, is_active)
    tuples.
    """
    all_sessions = [
        session | {"key": ("stored", session["session_id"])} for session in sessions
    ]
    active_by_user = defaultdict(list)
    for session in sorted(all_sessions, key=lambda session: session["key"]):
        if session["is_active"]:
            active_by_user[session["user_id"]].append(session)
    logins = [
        row
        for row in logs
        if row["action_type"].upper() == "LOGIN"
        and row["user_id"] is not None
        and row["created_at"] is not None
        and row["created_at"].date() in days
    ]
    for login in sorted(logins, key=lambda row: (row["created_at"], row["log_id"])):
        active, device = active_by_user[login["user_id"]], login["device_fingerprint"]
        match = next(
            (s for s in active if device and s["device_fingerprint"] == device), None
        )
        if match is None:
            for session in active:
                session["is_active"] = False
            all_sessions.append(
                match := login | {"key": ("login", login["log_id"]), "is_active": True}
            )
            active[:] = [match]
        match["last_active_at"] = login["created_at"]
    return sorted(
        (
            *s["key"],
            s["user_id"],
            s["device_fingerprint"],
            s["last_active_at"],
            s["is_active"],
        )
        for s in all_sessions
    )
