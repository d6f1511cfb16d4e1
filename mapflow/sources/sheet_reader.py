"""Parse XLSX worksheets into rows, the only workbook ingestion step with no built-in Spark function.

This module is pickled by value and runs on executors, so it imports nothing from the package.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import batched
from lzma import LZMAError
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

ROW_SCHEMA = """
    file_path string, fault string, sheet_no int, sheet_name string,
    sheet_row bigint, row_above bigint, cells array<string>
"""

_ARROW_TYPES = {
    "file_path": pa.string(),
    "fault": pa.string(),
    "sheet_no": pa.int32(),
    "sheet_name": pa.string(),
    "sheet_row": pa.int64(),
    "row_above": pa.int64(),
    "cells": pa.list_(pa.string()),
}
_ROWS_PER_BATCH = 4096
# Workbooks are read from memory, so even an OSError indicates corruption: the bzip2 decoder raises it.
_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    struct.error,
    OSError,
    EOFError,
    RuntimeError,
)
_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError, OverflowError)

# Built-in XLSX date and time format IDs, and the literals and modifiers to ignore in custom formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_FORMAT_DECORATION = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')


def read_batches(
    files: Iterable[pa.RecordBatch], sheet: str | int | None
) -> Iterator[pa.RecordBatch]:
    """Parse (file_path, file_bytes) batches into the stored rows of ``sheet``, or of all sheets if it is None.

    Each sheet starts with an empty row 0. ``row_above`` is the previous stored row number. A row with a ``fault``
    marks a workbook that cannot be parsed (``unreadable``) or lacks the requested sheet (``unknown_sheet``).
    """

    def parse_workbook(content: bytes) -> Iterator[tuple]:
        try:
            workbook = _Workbook(content)
            if not workbook.sheets(sheet):
                yield "unknown_sheet", None, None, None, None, None
            for sheet_no, sheet_name in workbook.sheets(sheet):
                yield None, sheet_no, sheet_name, 0, 0, []
                yield from (
                    (None, sheet_no, sheet_name, *row)
                    for row in workbook.rows(sheet_name)
                )
        except (*_ARCHIVE_ERRORS, *_CONTENT_ERRORS):
            yield "unreadable", None, None, None, None, None

    def iter_rows() -> Iterator[tuple]:
        for batch in files:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                yield from ((path, *row) for row in parse_workbook(content.as_py()))

    for chunk in batched(iter_rows(), _ROWS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], pa.schema(_ARROW_TYPES)
        )


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        root = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        targets = {
            rel.get("Id"): rel.attrib["Target"]
            for rel in self._part("xl/_rels/workbook.xml.rels")
        }
        tabs = {
            tab.get("name"): targets[_relationship_id(tab)]
            for tab in root.iterfind("{*}sheets/{*}sheet")
        }
        self._sheets = {
            name: target
            for name, target in tabs.items()
            if "chartsheets/" not in target
        }
        if not self._sheets:
            raise ValueError("there is no worksheet")
        self._strings = [
            _extract_text(item)
            for item in self._part("xl/sharedStrings.xml").iterfind("{*}si")
        ]
        self._date_styles = _date_styles(self._part("xl/styles.xml"))
        uses_1904_epoch = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def sheets(self, sheet: str | int | None = None) -> list[tuple[int, str]]:
        """Return (number, name) for all sheets in tab order, or for ``sheet``, matched by name and then by number."""
        tabs = list(enumerate(self._sheets, 1))
        if sheet is None:
            return tabs
        return [tab for tab in tabs if tab[1] == sheet] or [
            tab for tab in tabs if str(tab[0]) == str(sheet)
        ]

    def rows(self, sheet: str) -> Iterator[tuple[int, int, list[str]]]:
        target, row_no = self._sheets[sheet], 0
        for _, element in ElementTree.iterparse(
            self._archive.open(posixpath.join("/xl", target).lstrip("/"))
        ):
            if element.tag.rpartition("}")[2] != "row":
                continue
            prev_row_no = row_no
            row_no = int(element.get("r", row_no + 1))
            if row_no <= prev_row_no:
                raise ValueError("rows are out of order")
            cells: list[str] = []
            for cell in element.iterfind("{*}c"):
                cells += [""] * (_column_index(cell.get("r", "")) - len(cells))
                cells.append(self._cell_text(cell))
            yield row_no, prev_row_no, cells
            element.clear()

    def _part(self, name: str) -> Element:
        return (
            ElementTree.fromstring(self._archive.read(name))
            if name in self._archive.namelist()
            else Element("none")
        )

    def _cell_text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.iterfind("{*}is")))
        if not value:
            return ""
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value in ("1", "true") else "FALSE"
        if cell_type == "d":
            return _format_datetime(datetime.fromisoformat(value))
        if cell_type != "n":
            return value
        if int(cell.get("s", 0)) in self._date_styles:
            try:
                return _format_datetime(
                    self._day_zero + timedelta(seconds=round(float(value) * 86_400))
                )
            except OverflowError:
                return _format_number(value)
        return _format_number(value)


def _relationship_id(sheet_element: Element) -> str | None:
    return next(
        (value for name, value in sheet_element.items() if name.endswith("}id")), None
    )


def _extract_text(item: Element) -> str:
    """Extract plain or rich text without phonetic hints, decoding control character escapes such as ``_x000D_``."""
    text = "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: Element) -> set[int]:
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        if re.search(
            "(?i)[dmyhs]",
            _FORMAT_DECORATION.sub("", custom_format.get("formatCode", "")),
        ):
            date_format_ids.add(int(custom_format.attrib["numFmtId"]))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _column_index(cell_ref: str) -> int:
    """Return the zero-based column index (0 for ``A7``, 26 for ``AA7``), or -1 for an empty cell reference."""
    letters = re.match("[A-Z]{0,3}", cell_ref)[0]
    return (
        sum(
            26**power * (ord(letter) - ord("@"))
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _format_datetime(timestamp: datetime) -> str:
    return (
        timestamp.replace(tzinfo=None)
        .isoformat(" ", "seconds")
        .removesuffix(" 00:00:00")
    )


def _format_number(value: str) -> str:
    number = int(value) if value.lstrip("-").isdigit() else float(value)
    return (
        str(int(number)) if number.is_integer() else format(Decimal(repr(number)), "f")
    )
