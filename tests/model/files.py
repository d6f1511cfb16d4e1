"""Reference parsers for landing files: a character-by-character CSV parser and an XLSX reader."""

import io
import re
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

from mapflow.functions.naming import RESERVED_WORDS, SYMBOL_WORDS
from tests.model.cells import staged_text, trim


def split_path(path):
    folder, _, name = path.rpartition("/")
    stem, _, suffix = name.rpartition(".")
    return (folder, name, stem, suffix.lower()) if stem else (folder, name, name, "")


def safe_name(text):
    expanded = "".join(
        f" {SYMBOL_WORDS[char]} " if char in SYMBOL_WORDS else char
        for char in text or ""
    )
    name = (
        "_".join(
            re.findall(
                "[a-z0-9]+", re.sub("([a-z0-9])([A-Z])", r"\1 \2", expanded).lower()
            )
        )
        or "unnamed_column"
    )
    return (
        "col_" + name
        if name[0].isdigit()
        else name + "_col" if name in RESERVED_WORDS else name
    )[:63]


def deduplicate_column_names(header):
    names = []
    for base in map(safe_name, header):
        candidates = (
            base if n == 1 else base[: 62 - len(str(n))] + f"_{n}" for n in count(1)
        )
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return names


@dataclass
class ParsedCsv:
    reason: str | None = None
    header: list = field(default_factory=list)
    records: list = field(default_factory=list)

    @property
    def names(self):
        return deduplicate_column_names(self.header)

    @property
    def filled(self):
        return sum(any(map(trim, record)) for record in self.records)


def read_csv(content):
    try:
        text = content.decode("utf-8").removeprefix("\N{BYTE ORDER MARK}")
    except UnicodeDecodeError:
        return ParsedCsv("encoding")
    records, in_quotes = [[""]], False
    for char, next_char in zip(text + "\n", text[1:] + "\n\n"):
        in_quotes ^= char == '"'
        if in_quotes or char not in ",\n" and char + next_char != "\r\n":
            records[-1][-1] += char
        elif char == ",":
            records[-1].append("")
        elif char == "\n":
            records.append([""])
    if in_quotes:
        return ParsedCsv("quoting")

    def unquote(cell):
        return (
            cell[1:-1].replace('""', '"')
            if cell[:1] == cell[-1:] == '"'
            else cell or None
        )

    records = [list(map(unquote, record)) for record in records if record != [""]]
    while records and not any(map(trim, records[0])):
        del records[0]
    if not records:
        return ParsedCsv("no_header")
    return (
        ParsedCsv("ragged")
        if len(set(map(len, records))) > 1
        else ParsedCsv(None, records[0], records[1:])
    )


def sheet_names(content):
    """Return the sheet names in tab order, or an empty list if the workbook is not a valid ZIP archive."""
    try:
        workbook = minidom.parseString(
            ZipFile(io.BytesIO(content)).read("xl/workbook.xml")
        )
    except BadZipFile:
        return []
    return [
        sheet.getAttribute("name") for sheet in workbook.getElementsByTagName("sheet")
    ]


def read_workbook(content, sheet_index=0):
    """Read a sheet as rows of strings. Only built-in date formats are recognized as dates."""
    if not sheet_names(content):
        return []
    archive = ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    relationships = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        int(style.getAttribute("numFmtId"))
        for style in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    grid = {}
    for cell in find_elements(
        relationships[
            find_elements("workbook.xml", "sheet")[sheet_index].getAttribute("r:id")
        ],
        "c",
    ):
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v")
        if cell_type == "inlineStr" or not value:
            value = get_text(cell, "t")
        elif cell_type in ("s", "b"):
            value = shared_strings[int(value)] if cell_type == "s" else value == "1"
        elif not cell_type and 14 <= format_ids[int(cell.getAttribute("s") or 0)] <= 22:
            value = datetime(1899, 12, 30) + timedelta(
                seconds=round(float(value) * 86400)
            )
        elif not cell_type:
            value = format(Decimal(staged_text(float(value))), "f")
        letter, row_no = re.fullmatch(r"([A-Z])(\d+)", cell.getAttribute("r")).groups()
        grid[int(row_no), ord(letter) - ord("A")] = staged_text(value)
    last_row = max((row_no for (row_no, _), text in grid.items() if text), default=0)
    width = max((column + 1 for _, column in grid), default=0)
    return [
        [grid.get((row_no, column), "") for column in range(width)]
        for row_no in range(1, last_row + 1)
    ]
