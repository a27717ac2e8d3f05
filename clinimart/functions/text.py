"""Predicates and cleaning helpers for string columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, lower, rpad, trim, when

from clinimart.functions.names import ColumnLike, column


def not_empty(text: ColumnLike) -> Column:
    """Check that the text has at least one character, counting spaces."""
    return column(text) != ""


def not_blank(text: ColumnLike) -> Column:
    """Check that the text has at least one non-space character."""
    return trim(text) != ""


def default_if_empty(text: ColumnLike, default: Column | str) -> Column:
    """Replace null and empty strings with ``default``. Space-only strings are preserved."""
    return when(not_empty(text), column(text)).otherwise(default)


def equals_ignore_case(text: ColumnLike, *values: str) -> Column:
    return lower(text).isin([value.lower() for value in values])


def contains_ignore_case(text: ColumnLike, substring: str) -> Column:
    """Match a substring case-insensitively, treating ``%`` and ``_`` as literals."""
    return lower(text).contains(substring.lower())


def any_contains(columns: Sequence[ColumnLike], substring: str) -> Column:
    return reduce(or_, [contains_ignore_case(text, substring) for text in columns])


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))


def first_substring_label(text: ColumnLike, labels: Mapping[str, str]) -> Column:
    """Return the label for the first key of ``labels`` found in the text, or null if none match."""
    return coalesce(
        *[
            when(column(text).contains(substring), label)
            for substring, label in labels.items()
        ]
    )


def mask_text(text: ColumnLike, prefix_len: int = 3) -> Column:
    """Mask all but the first ``prefix_len`` characters with asterisks.

    Values of at most ``prefix_len`` characters are fully masked.
    """
    value = coalesce(column(text), lit(""))
    prefix = when(
        length(value) > prefix_len, F.substring(value, 1, prefix_len)
    ).otherwise("")
    return rpad(prefix, length(value), "*")
