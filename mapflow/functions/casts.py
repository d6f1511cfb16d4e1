"""Casts from staged strings to target types.

Every cast takes trimmed text and returns null for invalid input, so a malformed value never fails
a job. Input is validated with a regex before it reaches Spark's more lenient parser, which also
keeps the results independent of the session's ANSI mode, time zone and date parser policy.

Each cast references its argument several times, so pass a column computed in an earlier step.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    find_in_set,
    lit,
    lower,
    regexp_replace,
    replace,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from mapflow.functions.columns import case_when, null
from mapflow.functions.text import WHITE_SPACE_CLASS
from mapflow.functions.types import NUMBER_TYPE, TypeKind, SqlType

# Accepted boolean values and date and timestamp formats. Date formats are tried in order.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")
DATE_FORMATS = ("Y-m-d", "d/m/Y", "m/d/Y", "d-m-Y", "Y/m/d", "d Mon Y", "d Month Y")
TIMESTAMP_FORMATS = ("Y-m-d H:M:S", "Y-m-dTH:M:S", "Y-m-d H:M", "Y-m-d")
MONTHS = "january february march april may june july august september october november december".split()

_SHORT_MONTHS = [month[:3] for month in MONTHS]
_FIELD_PATTERNS = {
    "Month": f"(?<m>(?i:{'|'.join(MONTHS)}))",
    "Mon": f"(?<m>(?i:{'|'.join(_SHORT_MONTHS)}))",
    "Y": r"(?<y>(?!0000)\d{4})",
    "m": "(?<m>0?[1-9]|1[0-2])",
    "d": r"(?<d>\d\d?)",
    "H": r"(?:[01]?\d|2[0-3])",
    "M": r"[0-5]?\d",
    "S": r"[0-5]?\d",
    "T": "[Tt]",
    " ": f"[{WHITE_SPACE_CLASS}]+",
}

_INTEGRAL_TYPE = "decimal(20,0)"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"^{_MANTISSA}(?:[eE][+-]?0*\d{{1,5}})?\z"
# Zero or underflowing values that Spark's decimal parser rejects or parses slowly, e.g. 0e999 and 1e-999999.
_ZERO_OR_UNDERFLOW = (
    rf"^(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_MANTISSA}[eE]-0*+\d{{6,}})\z"
)


def number(text: Column) -> Column:
    """Parse a decimal with magnitude below 10^20 and a scale of 18. Underscores are ignored."""
    cleaned = replace(text, lit("_"))
    parsed = when(cleaned.rlike(_NUMBER), cleaned.try_cast(NUMBER_TYPE))
    zero = when(cleaned.rlike(_ZERO_OR_UNDERFLOW), lit(0).cast(NUMBER_TYPE))
    return coalesce(parsed, zero)


def is_integral(value: Column) -> Column:
    """Check whether a :func:`number` has no fractional part. Rounding is far cheaper than decimal modulo."""
    return value == value.try_cast(_INTEGRAL_TYPE)


def whole_number(text: Column) -> Column:
    """Parse an integer. ``7.0`` and ``1e3`` are accepted; ``7.5`` returns null instead of being rounded."""
    value = number(text)
    return when(is_integral(value), value.cast(_INTEGRAL_TYPE))


def boolean(text: Column) -> Column:
    """Parse a boolean from ``TRUE_VALUES`` or ``FALSE_VALUES``, ignoring case."""
    lowered = lower(text)
    return when(lowered.isin(*TRUE_VALUES), True).when(
        lowered.isin(*FALSE_VALUES), False
    )


def matches_format(text: Column, *formats: str) -> Column:
    """Check whether the text fully matches any given date or timestamp format, even if the date is invalid."""
    non_capturing_patterns = (re.sub(r"\?<\w>", "?:", _pattern(fmt)) for fmt in formats)
    return text.rlike(f"^(?:{'|'.join(non_capturing_patterns)})")


def date(text: Column) -> Column:
    """Parse a date using the first matching format in ``DATE_FORMATS``.

    Only ``d/m/Y`` and ``m/d/Y`` are ambiguous, and only when both fields are valid months. Both
    interpretations are then valid dates, so it is safe to use the first matching pattern.
    """
    branches = (
        (matches_format(text, fmt), _normalize_date_text(text, fmt))
        for fmt in DATE_FORMATS
    )
    return case_when(branches, null("string")).try_cast("date")


def date_format_index(text: Column) -> Column:
    """Return the 1-based index of the format that :func:`date` uses to parse the text."""
    formats = enumerate(DATE_FORMATS, 1)
    return case_when(
        ((matches_format(text, fmt), index) for index, fmt in formats), null("int")
    )


def timestamp(text: Column) -> Column:
    """Parse a timestamp in one of ``TIMESTAMP_FORMATS``, with no time zone or fractional seconds."""
    normalized = regexp_replace(text, f"[Tt{WHITE_SPACE_CLASS}]+", " ")
    return when(
        matches_format(text, *TIMESTAMP_FORMATS), normalized.try_cast("timestamp_ntz")
    )


def cast_text(text: Column, target_type: SqlType) -> Column:
    """Cast text to a target type. Numbers keep their full scale; see :func:`cast_to_storage_type`."""
    match target_type.kind:
        case TypeKind.INTEGER:
            return whole_number(text)
        case TypeKind.DECIMAL:
            return number(text)
        case TypeKind.FLOAT:
            return number(text).cast(target_type.stored)
        case TypeKind.BOOLEAN:
            return boolean(text)
        case TypeKind.DATE:
            return date(text)
        case TypeKind.TIMESTAMP:
            return timestamp(text)
    return text


def cast_value(value: Column, source_type: DataType, target_type: SqlType) -> Column:
    """Cast a typed value, such as a lookup result, directly within its type family or otherwise via string."""
    if isinstance(source_type, StringType):
        return cast_text(value, target_type)
    if isinstance(source_type, IntegralType) and target_type.kind is TypeKind.INTEGER:
        return value
    is_temporal = isinstance(source_type, (DateType, TimestampType, TimestampNTZType))
    if is_temporal and target_type.kind in (TypeKind.DATE, TypeKind.TIMESTAMP):
        return value.cast(target_type.stored)
    return cast_text(plain_text(value), target_type)


def cast_to_storage_type(value: Column, target_type: SqlType) -> Column:
    """Cast a parsed value to its storage type. Numbers round half away from zero and become null on overflow."""
    return value.try_cast(target_type.stored) if target_type.is_numeric else value


def plain_text(value: Column) -> Column:
    """Cast a value to string. Unlike ``cast``, ``try_cast`` never formats decimals in scientific notation."""
    return value.try_cast("string")


def _pattern(fmt: str) -> str:
    """Convert a format to a regex with the named groups ``y``, ``m`` and ``d``."""
    regex = re.sub(
        "|".join(_FIELD_PATTERNS), lambda match: _FIELD_PATTERNS[match[0]], fmt
    )
    return rf"^{regex}\z"


def _normalize_date_text(text: Column, fmt: str) -> Column:
    """Normalize a date string from the given format to year-month-day."""

    def reformat(template: str) -> Column:
        return regexp_replace(text, _pattern(fmt), template)

    if fmt == "Y-m-d":
        return text
    if "Mon" not in fmt:
        return reformat("${y}-${m}-${d}")
    month = find_in_set(
        lower(substring(reformat("${m}"), 1, 3)), lit(",".join(_SHORT_MONTHS))
    )
    return replace(reformat("${y}-?-${d}"), lit("?"), month.cast("string"))
