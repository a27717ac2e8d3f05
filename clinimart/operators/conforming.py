"""Conform DataFrames to a target schema, matching columns by name."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from clinimart.functions.conversions import try_convert, is_same_type
from clinimart.functions.names import named
from clinimart.functions.text import first_matching_label


class SchemaMismatchError(ValueError):
    """A table doesn't have the columns or types that a job needs."""


class ValueConversionError(ValueError):
    """A value can't be converted to the type of its target column."""


def find_extra_fields(source: StructType, target: StructType) -> list[StructField]:
    """Return the source fields missing from the target. Names are case-insensitive, as in SQL."""
    target_names = {name.lower() for name in target.names}
    return [field for field in source if field.name.lower() not in target_names]


def validate_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaMismatchError`` if an expected column is missing or has a different type."""
    types = {field.name: field.dataType for field in actual}
    mismatches = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in expected
        if field.name not in types
        or not is_same_type(types[field.name], field.dataType)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table} lacks the columns {', '.join(mismatches)}")


def conform_to_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Reorder and cast columns to match ``target``. Missing columns and invalid values are null."""
    if extra_fields := find_extra_fields(df.schema, target):
        names = ", ".join(field.name for field in extra_fields)
        raise SchemaMismatchError(f"the target lacks the columns {names}")
    exprs = {
        field.name: converted
        for _, field, converted in _iter_conversions(df.schema, target)
    }
    return df.select(
        [
            exprs.get(field.name, lit(None).cast(field.dataType)).alias(field.name)
            for field in target
        ]
    )


def first_unconvertible_column(source: StructType, target: StructType) -> Column:
    """Return the name of the first target column whose value can't be converted, or null."""
    return first_matching_label(_build_failure_conditions(source, target))


def validate_convertible(df: DataFrame, target: StructType) -> None:
    """Raise if any value can't be converted. Scans only the columns whose type changes, if any."""
    if conditions := _build_failure_conditions(df.schema, target):
        if (
            failure := df.select(first_matching_label(conditions).alias("name"))
            .dropna()
            .first()
        ):
            raise ValueConversionError(
                f"column {failure.name} holds a value that doesn't fit the target's type"
            )


def _build_failure_conditions(
    source: StructType, target: StructType
) -> dict[str, Column]:
    return {
        target_field.name: named(source_field.name).isNotNull() & converted.isNull()
        for source_field, target_field, converted in _iter_conversions(source, target)
        if not is_same_type(source_field.dataType, target_field.dataType)
    }


def _iter_conversions(
    source: StructType, target: StructType
) -> Iterator[tuple[StructField, StructField, Column]]:
    source_fields = {field.name.lower(): field for field in source}
    for target_field in target:
        if source_field := source_fields.get(target_field.name.lower()):
            yield source_field, target_field, try_convert(
                named(source_field.name), source_field.dataType, target_field.dataType
            )
