"""Argument validation that runs before any Spark job starts."""

from collections.abc import Collection
from datetime import datetime


def validate_range(
    name: str, value: int, minimum: int, maximum: int | None = None
) -> int:
    if value < minimum or (maximum is not None and value > maximum):
        allowed = (
            f"at least {minimum}" if maximum is None else f"from {minimum} to {maximum}"
        )
        raise ValueError(f"{name} must be {allowed}, got {value}")
    return value


def validate_choice(name: str, value: str, allowed: Collection[str]) -> str:
    """Return ``value`` trimmed and lowercased, raising ValueError if it is not in ``allowed``."""
    normalized = value.strip().lower()
    if normalized not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}, got {value!r}")
    return normalized


def validate_choices(
    name: str, values: str | Collection[str], allowed: Collection[str]
) -> list[str]:
    """Validate, normalize and deduplicate one or more choices, preserving their order."""
    choices = [values] if isinstance(values, str) else values
    if not choices:
        raise ValueError(f"{name} must name at least one of {', '.join(allowed)}")
    return list(
        dict.fromkeys(validate_choice(name, choice, allowed) for choice in choices)
    )


def validate_snapshot_date(dt: str) -> str:
    """Return ``dt``, raising ValueError unless it is a valid date in yyyyMMdd format."""
    try:
        is_valid = datetime.strptime(dt, "%Y%m%d").strftime("%Y%m%d") == dt
    except ValueError:
        is_valid = False
    if not is_valid:
        raise ValueError(f"dt must be a day written as yyyyMMdd, got {dt!r}")
    return dt
