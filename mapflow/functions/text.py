"""String helpers for staged data: trimming, blank checks and case normalization for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    least,
    lit,
    lower,
    substring,
    upper,
    when,
)

# Unicode whitespace, plus the ASCII separator control characters U+001C to U+001F.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for low, high in _WHITE_SPACE_RANGES for code in range(low, high + 1)
)
WHITE_SPACE_CLASS = "".join(
    rf"\x{{{low:x}}}-\x{{{high:x}}}" for low, high in _WHITE_SPACE_RANGES
)


def trimmed(cell: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty.

    Nearly all cells begin and end with a visible ASCII character. Checking those two bytes is
    several times cheaper than searching the whitespace set, so it serves as a fast path.
    """
    utf8 = cell.cast("binary")
    boundary_bytes = substring(utf8, 1, 1), substring(utf8, -1, 1)
    has_visible_ascii_ends = (least(*boundary_bytes) > b"\x20") & (
        greatest(*boundary_bytes) < b"\x80"
    )
    stripped = btrim(cell, lit(WHITE_SPACE))
    return when(has_visible_ascii_ends, cell).when(stripped != "", stripped)


def folded(cell: Column) -> Column:
    """Normalize a lookup key by trimming and lowercasing it. Blank values become null."""
    return lower(trimmed(cell))


def coded(cell: Column) -> Column:
    """Normalize a value map code by trimming and uppercasing it. Blank values become null."""
    return upper(trimmed(cell))


def is_filled(cell: Column) -> Column:
    """Return true unless the cell is null, empty or only whitespace."""
    return trimmed(cell).isNotNull()


def trim_setting(text: str | None) -> str | None:
    """Trim a mapping configuration value using the same rules as :func:`trimmed`."""
    return (text or "").strip(WHITE_SPACE) or None
