"""Parse and serialize CSV text with comma delimiters, CRLF or LF line endings, and RFC 4180 quoting.

Spark's CSV reader requires one schema for all files and cannot split files with multiline cells,
so source files are parsed with these expressions instead. Every quote opens or closes a quoted
section; an escaped (doubled) quote closes and reopens it, so splitting needs no special case.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    exists,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from mapflow.functions.text import is_filled

# Possessive quantifiers keep matching linear and non-recursive, regardless of cell length.
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n|\z))++'
_CELL_AND_COMMA = r'((?:"[^"]*+"|[^",]++)*+),'
_NEEDS_QUOTES = r'^\z|[",\r\n]'


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip any byte order mark. Return null for invalid UTF-8."""
    has_bom = substring(content, 1, len(BOM_UTF8)) == BOM_UTF8
    without_bom = when(has_bom, substr(content, lit(len(BOM_UTF8) + 1))).otherwise(
        content
    )
    return try_validate_utf8(without_bom.cast("string"))


def has_unbalanced_quotes(text: Column) -> Column:
    """Check whether the text contains an odd number of double quotes."""
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    return quote_count % 2 == 1


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines. Quotes must be balanced."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a record into cells. An empty cell becomes null if unquoted, or an empty string if quoted."""
    quote_aware_cells = regexp_extract_all(
        concat(record, lit(",")), lit(_CELL_AND_COMMA), 1
    )
    raw_cells = when(record.contains('"'), quote_aware_cells).otherwise(
        split(record, ",")
    )
    return transform(raw_cells, _unquote)


def has_content(cells: Column) -> Column:
    """Check whether any cell is non-blank."""
    return exists(cells, is_filled)


def join_cells(cells: Column) -> Column:
    """Serialize cells as a CSV record that round-trips through :func:`split_cells`."""
    return array_join(transform(cells, _quote_if_needed), ",", null_replacement="")


def _unquote(piece: Column) -> Column:
    unquoted = replace(substring(piece, 2, length(piece) - 2), lit('""'), lit('"'))
    return when(piece.startswith('"') & piece.endswith('"'), unquoted).when(
        piece != "", piece
    )


def _quote_if_needed(cell: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(cell, quote, lit('""')), quote)
    return when(cell.rlike(_NEEDS_QUOTES), quoted).otherwise(cell)
