"""Split a DataFrame into value ranges using predicates that can be pushed down to the source."""

from collections.abc import Sequence
from itertools import product
from operator import floordiv, truediv
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from clinimart.functions.conversions import TIMESTAMP_TYPES
from clinimart.functions.names import named

# Supported split column types, ordered from most to least likely to be a key.
SPLITTABLE_TYPES = (
    (IntegerType, LongType),
    (DateType, *TIMESTAMP_TYPES),
    (NumericType,),
)
LAST_CODE_POINT_BEFORE_SURROGATES = 0xD7FF


def choose_split_column(schema: StructType) -> str | None:
    """Return the first integer column, falling back to date or timestamp, then any numeric type."""
    candidates = product(SPLITTABLE_TYPES, schema)
    return next(
        (
            field.name
            for types, field in candidates
            if isinstance(field.dataType, types)
        ),
        None,
    )


def compute_split_points(
    df: DataFrame, split_column: str, num_ranges: int
) -> list[object]:
    """Return sorted points that split a numeric, time or string column into equal-width ranges."""
    data_type = df.schema[split_column].dataType
    column = named(split_column)
    bounds = [F.min(column), F.max(column)]
    low, high = df.agg(array(*bounds)).toArrow()[0][0].as_py()
    if low is None or low == high:
        return []
    if isinstance(data_type, StringType):
        prefix = commonprefix([low, high])
        code_points = (ord(bound[len(prefix) :][:1] or " ") for bound in (low, high))
        first, last = (
            min(code, LAST_CODE_POINT_BEFORE_SURROGATES) for code in code_points
        )
        return [
            prefix + chr(code)
            for code in _interpolate_split_points(first, last + 1, num_ranges)
        ]
    return _interpolate_split_points(low, high, num_ranges)


def _interpolate_split_points(low, high, num_ranges: int) -> list:
    divide = floordiv if isinstance(low, int) else truediv
    return sorted(
        {low + divide((high - low) * step, num_ranges) for step in range(1, num_ranges)}
    )


def split_by_ranges(
    df: DataFrame, split_column: str, split_points: Sequence[object]
) -> list[DataFrame]:
    """Split ``df`` into ``len(split_points) + 1`` ranges, with nulls in the first.

    Each row goes to the first range whose upper bound exceeds its value, so it appears in exactly
    one range even if the source uses a different collation.
    """
    column = named(split_column)
    data_type = df.schema[split_column].dataType
    splits = []
    for split_point in split_points:
        bound = typed_literal(split_point, data_type)
        splits.append(df.filter(column.isNull() | (column < bound)))
        df = df.filter(column >= bound)
    return [*splits, df]


def typed_literal(value: object, data_type: DataType) -> Column:
    """Build a literal by casting from string, so timezone-naive timestamps are not shifted."""
    return lit(str(value)).cast(data_type)
