import os
from datetime import datetime

import pytest

from mapflow.errors import Rejected
from mapflow.jobs import ingest
from mapflow.jobs.logs import INGESTION_LOG
from mapflow.sources import csv_blocks, csv_files
from mapflow.sources.landing import LARGE_FILE_BYTES, list_extracts, read_landing_folder
from mapflow.sources.warehouse import Area
from mapflow.sources.workbooks import list_sheets, parse_workbooks
from mapflow.streaming.landing import folder_feed
from tests.model.files import read_csv
from tests.odd_rows import (
    CSV_FILES,
    SPARSE_WORKBOOK,
    WORKBOOKS,
    sheet_row,
    build_workbook,
)
from tests.support import (
    assert_same_rows,
    create_df,
    records,
    settings,
    collect_sorted_tuples,
)

FILES_SCHEMA = (
    "file_path string, stage_table string, modified_at timestamp_ntz, file_bytes binary"
)
# Use 16-byte input splits, with several splits per task.
TINY_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "16",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.files.maxPartitionNum": "8",
}


def create_files_df(spark, contents):
    return create_df(
        spark,
        FILES_SCHEMA,
        (
            (name, None, datetime(2026, 1, 1), content)
            for name, content in contents.items()
        ),
    )


def write_files(folder, contents):
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    return str(folder)


def assert_parsed_matches_model(parsed_df, contents):
    def generate_expected_rows():
        for name, content in contents.items():
            csv = read_csv(content)
            file_summary = {
                "column_names": csv.names,
                "expected_rows": csv.filled,
                "loaded_rows": len(csv.records),
            }
            for record_no, cells in enumerate([csv.header or None, *csv.records]):
                yield {
                    "file_path": name,
                    "reason": csv.reason,
                    "record_no": record_no,
                    "cells": cells,
                    **(dict.fromkeys(file_summary) if csv.reason else file_summary),
                }

    assert_same_rows(
        records(parsed_df.drop("stage_table", "modified_at", "is_record")),
        generate_expected_rows(),
    )


def test_csv_parsing_preserves_raw_cell_values(spark):
    parsed_df = csv_files.parse_csv_files(
        create_files_df(spark, {"quotes.csv": CSV_FILES["quotes.csv"]})
    )
    cells = [
        row.cells
        for row in parsed_df.filter("is_record").orderBy("record_no").collect()
    ]
    assert cells == [['x,"y"\r\n\r\nz', None], ["", "NULL"], ["\\", "\n"], ['"', " "]]


@pytest.mark.parametrize(
    "split_above", [LARGE_FILE_BYTES, 3], ids=["whole", "in blocks"]
)
def test_csv_parsing_from_dataframe_matches_model(spark, monkeypatch, split_above):
    monkeypatch.setattr(csv_blocks, "LINES_PER_BLOCK", 2)
    assert_parsed_matches_model(
        csv_files.parse_csv_files(create_files_df(spark, CSV_FILES), split_above),
        CSV_FILES,
    )


@pytest.mark.parametrize(
    "named_files", [1000, 2], ids=["by name", "by a scan of the folder"]
)
def test_large_files_in_folder_are_read_in_splits(
    spark, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(csv_files, "MAX_NAMED_FILES", named_files)
    contents = {f"a+b 100%/{name}": content for name, content in CSV_FILES.items()}
    contents["_hidden/quotes.csv"] = CSV_FILES["quotes.csv"]
    files_df = read_landing_folder(
        spark, write_files(tmp_path / "landing zone", contents)
    )
    with settings(spark, TINY_SPLIT_CONFIG):
        assert_parsed_matches_model(
            csv_files.parse_csv_files(files_df, split_above=12), contents
        )


def test_record_numbering_continues_across_arrow_batches(spark, tmp_path):
    content = b"a,b\n" + b"".join(
        b'%d,"%s"\n\n' % (i, b"x\n" * (i % 5)) for i in range(40)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        _, records_df = csv_files.read_extract(
            spark, write_files(tmp_path / "extract", {"p1": content})
        )
    assert collect_sorted_tuples(records_df) == list(
        enumerate(read_csv(content).records, 1)
    )


def test_parses_cell_spanning_many_blocks(spark, tmp_path):
    cell = (b"x" * 1023 + b"\n") * (72 << 10)
    files_df = read_landing_folder(
        spark, write_files(tmp_path, {"essay.csv": b'a,b\n"' + cell + b'",1\n2,3\n'})
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        parsed_df = csv_files.parse_csv_files(files_df)
    assert collect_sorted_tuples(
        parsed_df.filter("reason IS NULL"), "record_no", "length(cells[0])"
    ) == [(0, 1), (1, 72 << 20), (2, 1)]


def test_parses_long_cell_with_escaped_quotes(spark):
    parsed_df = csv_files.parse_csv_files(
        create_files_df(spark, {"long.csv": b'a,b\n"' + b'x"",\n' * 100_000 + b'",1\n'})
    )
    assert collect_sorted_tuples(
        parsed_df.filter("is_record"), "length(cells[0])", "cells[1]"
    ) == [(400_000, "1")]


def test_multipart_extract_overwrites_staging_table_unless_rejected(
    warehouse, tmp_path, caplog
):
    part_files = {
        "p1": b"Row No,Desc\r\n1,one\r\n",
        "p2": b'2,"two\r\n',
        "p9": b'lines"\r\n,\r\n',
        "p10": b'4,""',
    }
    report = ingest.ingest_extract(
        warehouse, write_files(tmp_path / "pieces", part_files), "notes"
    )
    assert (report["status"], report["loaded_rows"], report["expected_rows"]) == (
        "WARNING",
        4,
        3,
    )
    assert "only 3 have content" in caplog.text
    assert warehouse.read("notes").columns == ["row_no", "row_no_", "desc_col"]
    expected = [
        (1, "1", "one"),
        (2, "2", "two\r\nlines"),
        (3, None, None),
        (4, "4", ""),
    ]
    assert collect_sorted_tuples(warehouse.read("notes")) == expected

    for name, reason in (
        ("short.csv", "ragged"),
        ("open.csv", "quoting"),
        ("no header.csv", "no header"),
    ):
        with pytest.raises(Rejected, match=f"rejected: {reason}"):
            ingest.ingest_extract(
                warehouse,
                write_files(tmp_path / reason, {"p1": CSV_FILES[name]}),
                "notes",
            )
    assert collect_sorted_tuples(warehouse.read("notes")) == expected
    assert collect_sorted_tuples(
        INGESTION_LOG.read(warehouse), "stage_name", "column_count", "loaded_rows"
    ) == [("notes", 2, 4)]


def test_header_detection_skips_leading_blank_records(spark, tmp_path):
    folder = write_files(
        tmp_path / "padded",
        {"p1": b",\n" * 1500, "p2": b'"two\n', "p3": b'lines"\n1\n'},
    )
    header, records_df = csv_files.read_extract(spark, folder)
    assert (header, collect_sorted_tuples(records_df)) == (["two\nlines"], [(1, ["1"])])


def test_workbooks_are_converted_staged_and_logged(warehouse, tmp_path):
    ingestion = ingest.ingest_workbooks(
        warehouse, create_files_df(warehouse.spark, WORKBOOKS)
    )
    (converted_path,) = tmp_path.glob("warehouse/converted/**/stem=gaps/part-*")
    assert read_csv(converted_path.read_bytes()).records == [
        ["rich text, quoted", "", "2", ""],
        ["", "", "", ""],
        ["", "", "", ""],
        ["2026-01-01", "2026-01-01 18:00:00", "FALSE", ""],
        ["", "0.00000015", "", ""],
    ]
    assert (
        ingestion.records.count()
        == warehouse.read(ingest.WORKBOOK_RECORDS).count()
        == 5 + 2
    )
    assert collect_sorted_tuples(
        INGESTION_LOG.read(warehouse), "was_converted", "loaded_rows"
    ) == [(True, 0), (True, 2), (True, 5)]
    rejected = collect_sorted_tuples(
        warehouse.table(Area.QUARANTINE, ingest.REJECTED_FILES).read(),
        "file_path",
        "reason",
    )
    assert rejected == [
        ("blank.xlsx", "empty"),
        ("cut off.xlsx", "unreadable"),
        ("no rows.xlsx", "empty"),
    ]


def test_workbook_format_variants(spark):
    formats = '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>'
    row_xml = '<row><c s="2"><v>1</v></c><c s="3"><v>1</v></c><c t="e"><v>#N/A</v></c><c t="s"><v>0</v></c></row>'
    workbooks = {
        "mac.xlsx": build_workbook(
            row_xml,
            strings=["<t>a_x000D_b</t><rPh><t>hint</t></rPh>"],
            formats=formats,
            book_settings='<workbookPr date1904="1"/>',
        ),
        "damaged halfway.xlsx": build_workbook(
            sheet_row(1, "a")
            + sheet_row(2, "b")
            + '<row r="3"><c t="s"><v>9</v></c></row>'
        ),
    }
    assert collect_sorted_tuples(
        parse_workbooks(create_files_df(spark, workbooks)), "reason", "cells"
    ) == [
        (None, ["1904-01-02", "1", "#N/A", "a\rb"]),
        ("unreadable", None),
    ]


def test_selected_sheet_is_staged_in_table_named_after_file(warehouse, tmp_path):
    ingest.ingest_extract(
        warehouse,
        write_files(tmp_path, {"Member List.xlsx": SPARSE_WORKBOOK})
        + "/Member List.xlsx",
        sheet="Tab2",
    )
    assert records(warehouse.read("member_list")) == [{"row_no": 1, "cover": "notes"}]


def test_folder_ingestion_skips_csvs_converted_from_workbooks(warehouse, tmp_path):
    contents = {
        "a/Old.csv": b"x\n1\n",
        "a/new.xlsx": build_workbook(sheet_row(1, "y") + sheet_row(2, "2")),
        "a/new.csv": b"stale\n",
        "b/new.csv": b'"',
        "b/notes.txt": b"x",
    }
    folder = write_files(tmp_path / "landing", contents)
    extracts = collect_sorted_tuples(
        list_extracts(read_landing_folder(warehouse.spark, folder)),
        "file_path",
        "list_no",
    )
    assert extracts == [("a/Old.csv", 2), ("a/new.xlsx", 1), ("b/new.csv", 1)]
    report_df = ingest.ingest_folder(warehouse, folder, {"^a/": "things"})
    assert collect_sorted_tuples(report_df, "stage_name", "status") == [
        ("new", "REJECTED"),
        ("things", "COMPLETE"),
        ("things", "COMPLETE"),
    ]
    assert ingest.promote_latest(warehouse, "things").source_file == "a/new.xlsx"
    assert records(warehouse.read("things")) == [{"row_no": 1, "y": "2"}]


@pytest.mark.parametrize("how", ["batch", "stream"])
def test_large_file_in_folder_is_not_fully_loaded_into_memory(
    spark, warehouse, tmp_path, how
):
    line = b"x" * 1023 + b"\n"
    line_count = LARGE_FILE_BYTES // len(line) + 1
    folder = write_files(
        tmp_path / "landing",
        {"large.csv": b"a\n" + line * line_count, "small.csv": b"a\n1\n"},
    )
    with settings(
        spark, {"spark.sql.sources.binaryFile.maxLength": str(LARGE_FILE_BYTES)}
    ):
        if how == "batch":
            ingest.ingest_folder(warehouse, folder)
        else:
            folder_feed(warehouse, folder).catch_up()
    assert warehouse.read(ingest.CSV_RECORDS).count() == line_count + 1


def test_staging_refresh_is_incremental_across_batches(warehouse):
    def ingest_batch(*files):
        rows = (
            (path, "t", datetime(2026, 1, day), content) for path, day, content in files
        )
        return ingest.refresh_staging_tables(
            warehouse, create_df(warehouse.spark, FILES_SCHEMA, rows)
        )

    ingest_batch(
        ("a/1.csv", 2, b"x\n1\n2\n"), ("b/1.csv", 2, b"x\n3\n"), ("c/1.csv", 1, b'"')
    )
    summary_df = ingest_batch(
        ("a/2.csv", 3, b"y\n4\n"), ("a/3.csv", 4, b'"'), ("b/late.csv", 1, b"x\n5\n")
    )
    summary_columns = (
        "file_path",
        "row_count",
        "files_loaded",
        "files_rejected",
        "rows_ever_loaded",
    )
    assert collect_sorted_tuples(summary_df, *summary_columns) == [
        ("a/2.csv", 1, 2, 1, 3),
        ("b/1.csv", 1, 2, 0, 2),
    ]
    staged_df = warehouse.read(ingest.CURRENT_DELIVERIES).filter(
        "record_no IS NOT NULL"
    )
    assert collect_sorted_tuples(staged_df, "folder", "column_names", "cells") == [
        ("a", ["y"], ["4"]),
        ("b", ["x"], ["3"]),
    ]


def test_stage_dataframe_sanitizes_column_names(warehouse):
    ingest.stage_dataframe(
        warehouse,
        create_df(warehouse.spark, "a int, b boolean", [(1, None)]).toDF(
            "Net $", "net amount"
        ),
        "typed",
    )
    assert records(warehouse.read("typed")) == [
        {"row_no": 1, "net_amount": "1", "net_amount_2": ""}
    ]
    assert collect_sorted_tuples(
        INGESTION_LOG.read(warehouse), "column_count", "loaded_rows"
    ) == [(2, 1)]


def test_stage_dataframe_numbers_rows_consecutively_across_partitions(
    warehouse, any_size
):
    ingest.stage_dataframe(
        warehouse,
        warehouse.spark.range(12, numPartitions=4).filter("id NOT BETWEEN 2 AND 6"),
        "typed",
    )
    assert collect_sorted_tuples(warehouse.read("typed")) == list(
        enumerate(["0", "1", "7", "8", "9", "10", "11"], 1)
    )


def test_hidden_and_empty_files_are_listed_and_reported(warehouse, tmp_path):
    one_row_csv = b"x\n1\n"
    contents = {
        ".c.csv": one_row_csv,
        "_b.csv": one_row_csv,
        "_in/d.xlsx": SPARSE_WORKBOOK,
        "a.csv": one_row_csv,
        "e.csv": b"",
    }
    folder = write_files(tmp_path / "landing", contents)
    extracts = collect_sorted_tuples(
        list_extracts(read_landing_folder(warehouse.spark, folder)),
        "file_path",
        "size_bytes",
    )
    assert extracts == [(name, len(content)) for name, content in contents.items()]
    report = collect_sorted_tuples(
        ingest.ingest_folder(warehouse, folder), "file_path", "reason", "loaded_rows"
    )
    assert [row[1:] for row in report] == [
        (None, 1),
        (None, 1),
        (None, 5),
        (None, 1),
        ("no_header", None),
    ]
    assert ingest.ingest_extract(warehouse, f"{folder}/_b.csv")["loaded_rows"] == 1


def test_corrupted_workbooks_do_not_fail_batch(spark):
    # Corrupt each byte of a workbook with three bit masks. One changes ZIP compression from "stored" to "bzip2".
    original = WORKBOOKS["plain.xlsx"]
    bit_flips = (
        (offset, mask) for offset in range(len(original)) for mask in (12, 14, 128)
    )
    corrupted = {
        f"{offset} {mask}.xlsx": original[:offset]
        + bytes([original[offset] ^ mask])
        + original[offset + 1 :]
        for offset, mask in bit_flips
    }
    statuses = dict(
        collect_sorted_tuples(
            list_sheets(create_files_df(spark, {"sound.xlsx": original, **corrupted})),
            "file_path",
            "status",
        )
    )
    assert statuses.pop("sound.xlsx") == "ok"
    assert statuses.keys() == corrupted.keys() and set(statuses.values()) == {
        "ok",
        "unreadable",
    }


def test_selects_sheet_by_number_and_rejects_unknown_sheet_listing_valid_names(
    warehouse, tmp_path
):
    path = write_files(tmp_path, {"book.xlsx": SPARSE_WORKBOOK}) + "/book.xlsx"
    assert ingest.ingest_extract(warehouse, path, sheet="2")["column_names"] == [
        "cover"
    ]
    with pytest.raises(Rejected, match="unknown sheet .the sheets are 'Tab1', 'Tab2'"):
        ingest.ingest_extract(warehouse, path, sheet="Tab3")
