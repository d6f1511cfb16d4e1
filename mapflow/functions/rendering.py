"""Format typed values as strings for reports and staging tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    instr,
    lit,
    regexp_replace,
    rint,
    rpad,
    substring_index,
    to_json,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from mapflow.functions.casts import plain_text
from mapflow.functions.text import trimmed
from mapflow.functions.types import NUMBER_TYPE

NULL_TEXT = "(null)"


def render_value(value: Column, data_type: DataType) -> Column:
    """Format a value for reports: ISO dates, numbers without exponent or trailing zeros, nulls as ``(null)``."""
    text = plain_text(value)
    if isinstance(data_type, (FloatType, DoubleType)):
        text = coalesce(
            _strip_trailing_zeros(plain_text(text.try_cast(NUMBER_TYPE))), text
        )
    elif isinstance(data_type, DecimalType) and data_type.scale > 0:
        text = _strip_trailing_zeros(text)
    return coalesce(text, lit(NULL_TEXT))


def render_key(key: Column, key_type: StructType) -> Column:
    """Format a struct of key columns as ``a=1 | b=(null)``."""
    parts = (
        concat(lit(f"{field.name}="), render_value(key[field.name], field.dataType))
        for field in key_type
    )
    return concat_ws(" | ", *parts)


def render_cell(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a staging string that casts back cleanly. Null becomes the empty string."""
    match data_type:
        case DoubleType():
            return _format_float(value)
        case FloatType():
            return _format_float(plain_text(value).cast("double"))
        case StringType():
            text = trimmed(value)
        case BooleanType():
            text = upper(plain_text(value))
        case TimestampType() | TimestampNTZType():
            text = _format_timestamp(value)
        case BinaryType():
            text = F.hex(value)
        case ArrayType() | MapType() | StructType():
            text = to_json(value)
        case _:
            text = plain_text(value)
    return coalesce(text, lit(""))


def _strip_trailing_zeros(decimal_text: Column) -> Column:
    return regexp_replace(decimal_text, r"\.?0*\z", "")


def _format_timestamp(value: Column) -> Column:
    """Format a timestamp, omitting the time at midnight and padding any fractional seconds to six digits."""
    text = plain_text(value)
    return (
        when(text.endswith(" 00:00:00"), substring_index(text, " ", 1))
        .when(text.contains("."), rpad(text, instr(text, ".") + 6, "0"))
        .otherwise(text)
    )


def _format_float(value: Column) -> Column:
    """Format whole doubles as exact integers and others in their shortest round-trip representation.

    JVM formatting is the shortest only up to 15 digits and is not exact for very large
    values. Only those values are formatted in Python; the rest are passed to the UDF as nulls.
    """

    @arrow_udf(StringType())
    def format_float_udf(values: pa.Array) -> pa.Array:
        if values.null_count == len(values):
            return pa.nulls(len(values), pa.string())
        formatted = [
            x if x is None else str(int(x)) if x.is_integer() else repr(x)
            for x in values.to_pylist()
        ]
        return pa.array(formatted, pa.string())

    text = plain_text(value)
    jvm_formatted = (
        when(value.isNull(), "")
        .when(
            (F.abs(value) < 9e18) & (value == rint(value)),
            plain_text(value.cast("bigint")),
        )
        .when(text.rlike("^-?[0-9.]{3,16}$"), text)
    )
    return coalesce(
        jvm_formatted, format_float_udf(when(jvm_formatted.isNull(), value))
    )
