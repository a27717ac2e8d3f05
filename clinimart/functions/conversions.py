"""Convert loosely typed source values to strict target types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lower,
    regexp_extract,
    substring_index,
    to_json,
    trim,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from clinimart.functions.dates import parse_strict_date, truncate_to_seconds
from clinimart.functions.names import ColumnLike

# Strings parsed as false in a boolean column; any other string is true.
FALSE_STRINGS = ("0", "false", "f", "no", "n", "off", "")

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
NESTED_TYPES = (ArrayType, MapType, StructType)


def parse_boolean(text: ColumnLike) -> Column:
    return ~lower(trim(text)).isin(*FALSE_STRINGS)


def parse_decimal(text: ColumnLike, target_type: DecimalType) -> Column:
    """Parse plain decimal notation that fits the type without rounding; otherwise return null."""
    integer_digits = target_type.precision - target_type.scale
    integer_pattern = f"[0-9]{{1,{integer_digits}}}" if integer_digits else "0"
    fraction_pattern = (
        rf"(\.[0-9]{{1,{target_type.scale}}})?" if target_type.scale else ""
    )
    trimmed = trim(text)
    return when(
        trimmed.rlike(rf"^-?{integer_pattern}{fraction_pattern}\z"),
        trimmed.try_cast(target_type),
    )


def parse_integer(text: ColumnLike, target_type: IntegralType) -> Column:
    """Parse plain decimal notation, truncating toward zero; return null if invalid."""
    return regexp_extract(trim(text), r"^([-+]?[0-9]+)(\.[0-9]+)?\z", 1).try_cast(
        target_type
    )


def cast_to_string(value: Column, source_type: DataType) -> Column:
    """Cast a value to string: timestamps in whole seconds, nested types as JSON, binary as hex."""
    if isinstance(source_type, TIMESTAMP_TYPES):
        return substring_index(value.cast("string"), ".", 1)
    if isinstance(source_type, NESTED_TYPES):
        return to_json(value)
    if isinstance(source_type, BinaryType):
        return lower(F.hex(value))
    return value.cast("string")


def try_convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value to the target type, returning null for null or unconvertible input."""
    if is_same_type(source_type, target_type):
        return value
    if isinstance(target_type, StringType):
        return cast_to_string(value, source_type)
    if isinstance(source_type, StringType):
        return _parse_string(value, target_type)
    if isinstance(target_type, BooleanType) and isinstance(source_type, NumericType):
        return (value >= 1) | (value <= -1)
    return value.try_cast(target_type)


def is_same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types are equal, ignoring nested nullability."""
    return left.simpleString() == right.simpleString()


def _parse_string(text: Column, target_type: DataType) -> Column:
    if isinstance(target_type, BooleanType):
        return parse_boolean(text)
    if isinstance(target_type, DecimalType):
        return parse_decimal(text, target_type)
    if isinstance(target_type, IntegralType):
        return parse_integer(text, target_type)
    if isinstance(target_type, DateType):
        return parse_strict_date(trim(text))
    if isinstance(target_type, TIMESTAMP_TYPES):
        return truncate_to_seconds(text.try_cast(target_type))
    if isinstance(target_type, NESTED_TYPES):
        return try_parse_json(text).try_cast(target_type)
    return text.try_cast(target_type)
