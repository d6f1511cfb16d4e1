"""Edge-case values, files and rows. All test data here is synthetic, including the corrupted text."""

import io
from datetime import date, datetime
from decimal import Decimal
from itertools import cycle, islice
from zipfile import ZipFile

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BLANKS = [None, "", " ", NBSP, "\t\r\n", "\x1c\x1f", "\x85"]

NUMBERS = [
    *BLANKS,
    *"0 -0 +5 .5 5. 7.0 7.5 1e3 1E+3 5.e1 1_000 _1_ 0007 2147483647 2147483648 -2147483648 1.23455 -1.23455".split(),
    *"9999999999999999.99994 9999999999999999.99995 99999999999999999999 1e20 -1e20 9223372036854775808".split(),
    *"0.0000000000000000005 1e-18 1e-400 1e-99999999 1e99999999 0e999 0.0e99999999 1e0000000002".split(),
    *"_ . - e5 1e 1,000 $5 0x10 5d 5f NaN Infinity (5) 1.2.3 --1".split(),
    "99999999999999999999.5",
    "1 000",
    "1\n_",
    f"{WIDE_SPACE}12{NBSP}",
    "\N{ARABIC-INDIC DIGIT FIVE}",
    "\x015",
]

DATES = [
    *BLANKS,
    *"2026-04-03 2026-4-3 03/04/2026 4/4/2026 12/31/2026 31/12/2026 31-12-2026 2026/12/31 29/02/2024".split(),
    *"29/02/2026 02/30/2026 31/13/2026 00/01/2026 12-31-2026 26-01-05 0000-01-01 0001-01-01 1582-10-10".split(),
    *"9999-12-31 2026-01 2026 20260105 2026.01.05 +2026-01-05 2026-001-05 2026-01-05T 2026-01-05Z".split(),
    *"2026-01-05T10:11:12 2026-01-05t1:2:3 2026-01-05T10:11 2026-03-08T02:30:00".split(),
    *(
        "5 Jan 2026",
        "5 JANUARY 2026",
        f"5{NBSP}\tmay  2026",
        "31 Feb 2026",
        "5 Sept 2026",
        "5 Jan 26",
        "5Jan2026",
    ),
    *(
        "2026-01-05 10:11",
        "2026-01-05 \t23:59:59",
        "2026-01-05 24:00:00",
        "2026-01-05 10:60",
        "2026-01-05 10:11:60",
    ),
    *(
        "2026-01-05 10:11:12.5",
        "2026-02-30 10:11",
        "2026-01-05 10",
        f" 2026-01-05{NBSP}",
    ),
]

FLOATS = [
    0.0,
    -0.0,
    1.5,
    1e7,
    12345678.9,
    1e-3,
    1e-4,
    1.5e-5,
    0.1 + 0.2,
    2e23,
    1e300,
    5e-324,
    2.0**63,
    2.0**-44,
]
FLOATS += [float("nan"), float("inf"), float("-inf"), None]

HEADER = b"Txn ID,Identifier,Holder,TxnType,Units,txn-date,Description\r\n"
CSV_FILES = {
    "plain.csv": b"a,b\n1,2\n3,4",
    "quotes.csv": b'a,b\r\n"x,""y""\r\n\r\nz",\r\n"",NULL\r\n\\,"\n"\r\n""""," "\r\n',
    "marked.CSV": '\N{BYTE ORDER MARK}"a",b\n\xe9,\N{PAPERCLIP}\n'.encode(),
    "blank records.csv": b'\n,,,\n" "\r\n\r\na,b\n,\n \t,\n\n1,2\n,\n',
    "names.csv": f"Note, note,Note_2,,$ perUnit,2nd,Order,{'x' * 70},{'x' * 64},row_no\n{',' * 9}1\n".encode(),
    "one column.csv": b'a\n""\n\n \nx\ry\r',
    "inner quotes.csv": b'a,b\nthe "best" fund,1\n',
    "header only.csv": HEADER,
    "latin.csv": b'a,b\n"\xe9,1\n',
    "open.csv": b'a,b\n1,"broke off\n2\n',
    "empty.csv": b"",
    "no header.csv": b" ,\n\n",
    "short.csv": b"a,b\n1\n",
    "long.csv": b"a,b\n1,2\n,,\n",
}


def build_workbook(*sheets, strings=(), formats="", book_settings=""):
    """Build an XLSX file from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    numbered_sheets = list(zip(range(len(sheets), 0, -1), sheets))
    tabs = "".join(
        f'<sheet name="Tab{tab_no}" r:id="r{part_no}"/>'
        for tab_no, (part_no, _) in enumerate(numbered_sheets, 1)
    )
    relationships = "".join(
        f'<Relationship Id="r{part_no}" Target="worksheets/sheet{part_no}.xml"/>'
        for part_no, _ in numbered_sheets
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
    parts = {
        "workbook.xml": f"<workbook {main_ns} {rels_ns}>{book_settings}<sheets>{tabs}</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "sharedStrings.xml": f"<sst {main_ns}>{''.join(f'<si>{item}</si>' for item in strings)}</sst>",
        "styles.xml": f"<styleSheet {main_ns}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
        **{
            f"worksheets/sheet{part_no}.xml": f"<worksheet {main_ns}><sheetData>{rows}</sheetData></worksheet>"
            for part_no, rows in numbered_sheets
        },
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def sheet_row(row_no, *values):
    cells = (
        f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{value}</t></is></c>'
        for letter, value in zip("ABCDEFGHIJ", values)
    )
    return f'<row r="{row_no}">{"".join(cells)}</row>'


SPARSE_WORKBOOK = build_workbook(
    sheet_row(1, " Name ", "Units")
    + '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2"><f>1+1</f><v>2.0</v></c></row>'
    + '<row r="5"><c r="A5" s="1"><v>46023</v></c><c r="B5" s="1"><v>46023.7500001</v></c>'
    + '<c r="C5" t="b"><v>0</v></c></row>'
    + '<row r="6"><c r="B6"><v>1.5E-7</v></c></row>'
    + '<row r="9"><c r="D9" s="1"/></row>'
    + sheet_row(10, " "),
    sheet_row(1, "Cover") + sheet_row(2, "notes"),
    strings=["<r><t>rich </t></r><r><t>text, quoted</t></r>"],
)
WORKBOOKS = {
    "gaps.xlsx": SPARSE_WORKBOOK,
    "late start.XLSX": build_workbook(sheet_row(3, "a", "b")),
    "plain.xlsx": build_workbook(sheet_row(1, "a")),
    "no rows.xlsx": build_workbook(""),
    "blank.xlsx": build_workbook(sheet_row(1, " ")),
    "cut off.xlsx": SPARSE_WORKBOOK[:200],
}

NAMES = [
    "\N{GREEK CAPITAL LETTER OMEGA}\N{GREEK CAPITAL LETTER SIGMA} Nominees",
    "Stra\xdfe Trust",
    "(null)",
    "Ab",
    "x" * 300,
]


def build_edge_case_rows(tables):
    """Return edge-case rows to append to each table. Widely spaced IDs are assigned later."""

    def build_variants(table, count, **overrides):
        template = tables[table][0]
        override_rows = zip(
            *(islice(cycle(values), count) for values in overrides.values())
        )
        return [
            {**template, **dict(zip(overrides, values))} for values in override_rows
        ]

    def build_null_rows(table, *keep_columns):
        return [
            {
                name: value if name in keep_columns else None
                for name, value in tables[table][0].items()
            }
        ] * 2

    isin = tables["company_master"][0]["isin"]
    holder = tables["shareholder_master"][0]["shareholder_name"]
    holders = [
        holder,
        f" {holder.upper()}{NBSP}",
        holder,
        *(name.lower() for name in NAMES),
        "b",
        "x" * 299,
        None,
    ]
    txn_overrides = {
        "identifier": [isin],
        "txn_id": ["HOT", " HOT", None, "T" * 21, "HOT"],
        "txn_type": ["BUY", "drp", "SELL"],
    }
    valid_csv = (
        HEADER + f'N1,{isin},"{holder}",BUY,1.00005,5 Jan 2026,\r\n,,,,,,\r\n'.encode()
    )
    files = {
        **CSV_FILES,
        **WORKBOOKS,
        "sound.csv": valid_csv,
        "Sound.csv": valid_csv,
        "Plain.csv": b"a\n",
        ".csv": b"a\n",
    }
    return {
        "landing_files": [
            {
                "file_path": folder + name,
                "stage_table": table,
                "modified_at": datetime(2026, 11, 2),
                "file_bytes": content,
            }
            for folder, table in (("", None), ("odd.v2/sender/", "stg_transactions"))
            for name, content in files.items()
        ],
        "stg_companies": build_null_rows("stg_companies")
        + build_variants(
            "stg_companies",
            3,
            isin=[isin.lower()],
            shares_outstanding=["9" * 20, "2.5"],
        ),
        "stg_shareholders": build_null_rows("stg_shareholders")
        + build_variants(
            "stg_shareholders",
            14,
            holder_name=NAMES,
            holder_reference_number=["R" * 51, "HOT", None],
            holder_status=[*BLANKS, "\xdf"],
        ),
        "stg_corporate_actions": build_null_rows("stg_corporate_actions")
        + build_variants(
            "stg_corporate_actions",
            12,
            action_type=["SPLIT"],
            identifier=[isin],
            effective_date=DATES[5:14],
            stock_split_ratio=["2", ".5", "0", "-3", "1.5"],
        ),
        "stg_transactions": build_null_rows("stg_transactions", "batch_id", "landed_at")
        + build_variants(
            "stg_transactions",
            len(NUMBERS),
            units=NUMBERS,
            holder=[holder],
            description=["", "\N{PAPERCLIP}" * 100, "d" * 101],
            **txn_overrides,
        )
        + build_variants(
            "stg_transactions",
            len(DATES),
            txn_date=DATES,
            holder=holders,
            **txn_overrides,
        ),
        "stg_holdings": build_null_rows("stg_holdings")
        + build_variants(
            "stg_holdings",
            len(DATES),
            as_of_date=DATES,
            units=NUMBERS,
            holder=holders,
            identifier=[isin],
        ),
        "company_master": build_null_rows("company_master")
        + build_variants(
            "company_master",
            1,
            isin=[f" {isin}"],
            shares_outstanding=[Decimal("9" * 20)],
        ),
        "shareholder_master": build_null_rows("shareholder_master")
        + build_variants(
            "shareholder_master",
            8,
            shareholder_name=[*NAMES, " "],
            holder_reference_number=["HOT", ""],
            communication_preference=[" E ", ""],
        ),
        "share_registry_transactions": build_null_rows("share_registry_transactions")
        + build_variants(
            "share_registry_transactions",
            70,
            source_transaction_id=["HOT"] * 9 + [" HOT"],
            transaction_description=["", None, "(null)"],
            transaction_date=[date(2026, 4, 3), date(1, 1, 1)],
        ),
        "holdings": build_null_rows("holdings")
        + build_variants(
            "holdings", 3, units=[Decimal("9999999999999999.9999"), Decimal("0.0001")]
        ),
        "events": build_null_rows("events")
        + build_variants(
            "events",
            len(FLOATS),
            value=FLOATS,
            props=BLANKS,
            ts=[
                datetime(2026, 3, 8),
                datetime(2026, 3, 8, 2, 30),
                datetime(1, 1, 1, 0, 0, 0, 100),
            ],
        ),
    }
