"""Ratios, means and binning. Sums stay exact and are divided only once, as the final step."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from clinimart.functions.names import ColumnLike, column


def zero_if_null(value: ColumnLike) -> Column:
    return coalesce(column(value), lit(0))


def finite_or_zero(value: ColumnLike) -> Column:
    """Replace null, NaN and infinite values with zero."""
    return when(F.abs(value) < float("inf"), column(value)).otherwise(0.0)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(column(numerator) * 100.0, denominator)


def rounded_ratio(dividend: ColumnLike, divisor: ColumnLike, scale: int = 2) -> Column:
    """Divide two integers and round half away from zero, using decimals to avoid float error."""
    dtype = "decimal(20,0)"
    return F.round(
        try_divide(column(dividend).cast(dtype), column(divisor).cast(dtype)), scale
    )


def decimal_mean(total: ColumnLike, count: ColumnLike) -> Column:
    """Return the unrounded mean of scale-2 decimals; mathematically equal means compare equal.

    Spark's ``avg`` rounds these decimals to six places. Scaling to integers before dividing
    leaves a single, correctly rounded floating-point operation.
    """
    return try_divide((column(total) * 100).cast("double"), column(count) * 100)


def weighted_mean(value: ColumnLike, weight: ColumnLike) -> Column:
    """Compute a weighted mean in which null values count as 0 and keep their weight.

    Returns null if the total weight is zero or null.
    """
    return try_divide(
        F.sum(zero_if_null(value).cast("double") * zero_if_null(weight)), F.sum(weight)
    )


def band(value: ColumnLike, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the value's bin label. ``edges`` must be ascending; lower bounds are inclusive."""
    *lower, highest = labels
    cases = [
        when(column(value) < edge, label)
        for edge, label in zip(edges, lower, strict=True)
    ]
    return coalesce(*cases, when(column(value).isNotNull(), highest))
