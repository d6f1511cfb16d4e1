"""Tests for writing, reading and indexing WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from mapflow.llm import capture_index, warc
from mapflow.llm.capture_index import index_archives, merge_runs, url_key
from mapflow.llm.warc import read_payload, write_archives
from mapflow.llm.warc_records import Capture, build_capture_record, read_records
from tests.llm.corpus import with_clashing_columns
from tests.support import create_df, collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(entry for run in runs for entry in run)


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org/a?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://ann@blog.example.org:80/a/", "org,example,blog)/a"),
        ("https://example.org:8443", "org,example:8443)/"),
        ("About:blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_records_follow_warc_spec_and_truncated_archive_raises():
    first, second = (
        Capture(page_id, f"http://example.org/{page_id}", "2026-01-31T12:00:00Z")
        for page_id in (1, 2)
    )
    archive = build_capture_record(first, b"<p>") + build_capture_record(
        second, b"<p>", original=first
    )
    response, revisit = read_records(io.BytesIO(archive))
    assert gzip.decompress(archive).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert gzip.decompress(archive[: revisit.offset]).endswith(
        b"Content-Length: 3\r\n\r\n<p>\r\n\r\n"
    )
    assert (
        revisit.fields["warc-refers-to"] == response.fields["warc-record-id"]
        and b"<p>" not in revisit.block
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(archive[:-5])))


def test_handles_edge_case_rows(spark, tmp_path):
    long_html = "é" * 10**6
    warc_like_html = "a\r\n\r\nWARC/1.1\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://x/\r\nWARC-Type: revisit", long_html),
        (4, "http://x/ü", long_html),
    ]
    rows += [
        *[(5, "http://y", warc_like_html)] * 2,
        (None, "http://z", warc_like_html),
        (None, "http://z", "alone"),
    ]
    index_df = index_archives(
        write_archives(
            with_clashing_columns(create_df(spark, PAGE_SCHEMA, rows), "date"),
            str(tmp_path),
        )
    )
    assert collect_sorted_tuples(
        index_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ) == [
        (None, 5, digest("alone"), "response", None),
        (None, 15, digest(warc_like_html), "revisit", 5),
        (1, 0, digest(""), "response", None),
        (2, 0, digest(""), "revisit", 1),
        (3, 2 * 10**6, digest(long_html), "response", None),
        (4, 2 * 10**6, digest(long_html), "revisit", 3),
        *[(5, 15, digest(warc_like_html), "response", None)] * 2,
    ]
    assert (
        read_payload(*index_df.filter("page_id = 5").select("path", "offset").first())
        == warc_like_html.encode()
    )


def test_captures_stay_ordered_when_hot_url_spans_multiple_ranges(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(capture_index, "RANGE_CAPTURES", 10)
    sites = ["hot" if i % 2 else f"{'az'[i % 4 // 2]}{i % 7}" for i in range(120)]
    fetch_times = [
        datetime.fromtimestamp(10**9 + i * 37 % 120, UTC) for i in range(120)
    ]
    rows = [
        (i, f"http://{sites[i]}.example", "x" * (i % 4), fetch_times[i])
        for i in range(120)
    ]
    pages_df = create_df(spark, f"{PAGE_SCHEMA}, fetched timestamp", rows)
    index_df = index_archives(
        write_archives(
            pages_df, str(tmp_path), captured_at="fetched", min_revisit_bytes=2
        )
    )

    sorted_ids = sorted(range(120), key=lambda i: (sites[i], fetch_times[i]))
    visit_numbers = [
        [sites[i] for i in sorted_ids[: pos + 1]].count(sites[sorted_ids[pos]])
        for pos in range(120)
    ]
    timestamps = [f"{fetch_times[i]:%Y%m%d%H%M%S}" for i in sorted_ids]
    original_ids = [i % 4 if i >= 4 and i % 4 >= 2 else None for i in sorted_ids]
    assert collect_sorted_tuples(
        index_df, "capture_no", "page_id", "visit_no", "timestamp", "refers_to"
    ) == list(zip(range(1, 121), sorted_ids, visit_numbers, timestamps, original_ids))


def test_ignores_archive_from_failed_task_attempt(spark, tmp_path, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    original_write = warc.write_parquet
    monkeypatch.setattr(
        warc,
        "write_parquet",
        lambda df, path: original_write(
            df.mapInArrow(fail_first_attempt, df.schema), path
        ),
    )
    archives = write_archives(
        create_df(spark, PAGE_SCHEMA, [(1, "http://x", "a")]), str(tmp_path)
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2
    assert collect_sorted_tuples(index_archives(archives), "page_id") == [(1,)]


def test_handles_empty_input(spark, tmp_path):
    assert index_archives(
        write_archives(create_df(spark, PAGE_SCHEMA, []), str(tmp_path))
    ).isEmpty()
