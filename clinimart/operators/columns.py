"""Row-level projections and filters. None of these transformations shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring
from pyspark.sql.types import DecimalType, NumericType

from clinimart.functions.conversions import cast_to_string
from clinimart.functions.measures import zero_if_null
from clinimart.functions.names import named
from clinimart.functions.text import mask_text, not_blank, default_if_empty


def map_columns(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    """Select and rename the mapped columns in source order. An empty mapping keeps all columns."""
    if not mapping:
        return df
    mapped_columns = [name for name in df.columns if name in mapping]
    if not mapped_columns:
        raise ValueError(
            f"the mapping names none of the columns {', '.join(df.columns)}"
        )
    return df.select([named(name).alias(mapping[name]) for name in mapped_columns])


def stringify_columns(df: DataFrame, max_length: int | None = None) -> DataFrame:
    """Cast every column to string, truncating to the target's ``max_length`` if given."""
    exprs = {
        field.name: cast_to_string(named(field.name), field.dataType)
        for field in df.schema
    }
    if max_length is not None:
        exprs = {name: substring(expr, 1, max_length) for name, expr in exprs.items()}
    return df.select([expr.alias(name) for name, expr in exprs.items()])


def mask_columns(
    df: DataFrame, columns: Sequence[str], visible_chars: int = 3
) -> DataFrame:
    return df.withColumns({name: mask_text(name, visible_chars) for name in columns})


def swap_columns(df: DataFrame, first: str, second: str) -> DataFrame:
    return df.withColumns({first: col(second), second: col(first)})


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null, empty or only spaces. Remaining keys are not trimmed."""
    return df.filter(not_blank(key))


def fill_missing_labels(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: default_if_empty(name, label) for name, label in defaults.items()}
    )


def fill_null_measures(df: DataFrame) -> DataFrame:
    """Fill numeric nulls with 0 and cast decimals to double for reporting. Skips ID columns."""
    exprs = {}
    for field in df.schema:
        if isinstance(field.dataType, NumericType) and not field.name.endswith("_id"):
            target_type = (
                "double" if isinstance(field.dataType, DecimalType) else field.dataType
            )
            exprs[field.name] = zero_if_null(field.name).cast(target_type)
    return df.withColumns(exprs)


def apply_equality_filters(
    df: DataFrame, filters: Mapping[str, object] | None
) -> DataFrame:
    """Apply optional equality filters; a value of None means no filter on that column."""
    for name, value in (filters or {}).items():
        if value is not None:
            df = df.filter(named(name) == value)
    return df
