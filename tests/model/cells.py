"""Trim, cast and format individual cell values using the Python standard library."""

import re
from datetime import date, datetime, time
from decimal import ROUND_HALF_UP, Context, Decimal

EXACT_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP, Emax=10**12, Emin=-(10**12))
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

# Accepted date and timestamp formats, in strptime syntax.
DATE_FORMATS = (
    "%Y-%m-%d",
    "%d/%m/%Y",
    "%m/%d/%Y",
    "%d-%m-%Y",
    "%Y/%m/%d",
    "%d %b %Y",
    "%d %B %Y",
)
TIMESTAMP_FORMATS = (
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%d",
)
BOOLEANS = {
    **dict.fromkeys("true t yes y 1".split(), True),
    **dict.fromkeys("false f no n 0".split(), False),
}


def trim(cell):
    return (cell or "").strip() or None


def fold(cell):
    return trim(cell) and trim(cell).lower()


def code(cell):
    return trim(cell) and trim(cell).upper()


def round_decimal(value, scale):
    return (
        None
        if value is None
        else Decimal(value).quantize(Decimal(10) ** -scale, context=EXACT_CONTEXT)
    )


def total(values, empty=None):
    result = None
    for value in values:
        if value is not None:
            result = EXACT_CONTEXT.add(result or 0, value)
    return empty if result is None else result


def subtract_exact(left, right):
    return (
        None if left is None or right is None else EXACT_CONTEXT.subtract(left, right)
    )


def number(cell):
    text = (trim(cell) or "").replace("_", "")
    if not NUMBER_PATTERN.fullmatch(text) or Decimal(text).copy_abs() >= 10**20:
        return None
    return round_decimal(Decimal(text) or 0, 18)


def whole(cell):
    value = number(cell)
    return int(value) if value is not None and value == int(value) else None


def ledger_units(cell):
    value = round_decimal(number(cell), 4)
    return value if value is not None and value.copy_abs() < 10**16 else None


def boolean(cell):
    return BOOLEANS.get(fold(cell))


def parse_with_formats(cell, formats):
    """Return the parsed datetime for each format, or None where parsing fails.

    Non-ASCII digits and space-padded days are rejected explicitly because strptime accepts them.
    """
    text = " ".join((cell or "").split())

    def try_parse(fmt):
        try:
            return (
                datetime.strptime(text, fmt)
                if text.isascii() and not re.search("[-/] ", text)
                else None
            )
        except ValueError:
            return None

    return [try_parse(fmt) for fmt in formats]


def day(cell):
    return next(
        (parsed.date() for parsed in parse_with_formats(cell, DATE_FORMATS) if parsed),
        None,
    )


def moment(cell):
    return next(filter(None, parse_with_formats(cell, TIMESTAMP_FORMATS)), None)


def cast(cell, sql_type):
    parsers = {
        "bigint": whole,
        "integer": whole,
        "numeric": number,
        "boolean": boolean,
        "date": day,
        "timestamp": moment,
    }
    return parsers.get(sql_type.partition("(")[0], trim)(cell)


def format_value(value):
    if value is None:
        return "(null)"
    return (
        format(value.normalize(EXACT_CONTEXT) if value else Decimal(0), "f")
        if isinstance(value, Decimal)
        else str(value)
    )


def staged_text(value):
    match value:
        case None:
            return ""
        case bool():
            return str(value).upper()
        case float():
            return str(int(value)) if value.is_integer() else repr(value)
        case datetime():
            return str(value.date() if value.time() == time() else value)
        case date() | int():
            return str(value)
    return value.strip()


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
