"""Build an index of WARC archives with captures grouped by URL, oldest first.

This is an external merge sort. One task reads each archive into sorted runs, which are materialized. The
entries are then range-partitioned into bounded sizes, which may split one URL's captures. Each partition merges
its segment of every run with a loser tree (Knuth, "The Art of Computer Programming", volume 3, 5.4.1).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from mapflow.llm.task_files import open_file
from mapflow.llm.warc_records import (
    PAGE_FIELD,
    REFERS_TO_PAGE_FIELD,
    RESPONSE,
    REVISIT,
    Record,
    read_records,
    sha1_base32,
)
from mapflow.llm.workers import iter_groups, map_batches
from mapflow.operators.ordering import number_by_id, running_window
from mapflow.operators.partitioning import join_lookup
from mapflow.sources.scratch import materialize

CAPTURES_PER_RUN = 50_000
RANGE_CAPTURES = 200_000

_SORT_COLUMNS = ("url_key", "timestamp", "record_id", "path", "offset")
_RUN_KEY_COLUMNS = ("path", "run_no")
_ENTRY_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RUN_ENTRY_SCHEMA = pa.schema(
    [*_ENTRY_SCHEMA, ("run_no", pa.int64()), ("place", pa.int64())]
)
_MERGED_ENTRY_SCHEMA = pa.schema(
    [
        *_ENTRY_SCHEMA,
        ("range_no", pa.int64()),
        ("place", pa.int64()),
        ("visit", pa.int64()),
    ]
)

_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.S,
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_END_OF_RUN = object()

Entry = TypeVar("Entry")


def index_archives(archives_df: DataFrame) -> DataFrame:
    """Index every response and revisit record in the ``.warc.gz`` files listed in the ``path`` column.

    Each capture has ``capture_no``, its 1-based position ordered by ``url_key`` and ``timestamp``, and ``visit_no``,
    its position within its URL key. Ties are broken by record ID. It also has ``url``, ``page_id``, ``record_id``,
    ``record_type``, ``refers_to`` (the original page of a revisit), ``payload_bytes`` and ``payload_digest``
    (of the full payload, even for a revisit), and the ``path``, ``offset`` and ``length`` of its record.

    Missing fields are null, or empty strings for sort columns. Duplicate records are kept, and empty input
    yields no rows. A corrupt archive or a payload digest mismatch fails the job.
    """
    entries_df = map_batches(
        archives_df.select("path").dropna(),
        _generate_sorted_runs,
        from_arrow_schema(_RUN_ENTRY_SCHEMA),
    )
    runs = materialize(entries_df, captures=count("*"))
    num_partitions = max(
        archives_df.sparkSession.sparkContext.defaultParallelism,
        runs.metrics["captures"] // RANGE_CAPTURES + 1,
    )
    segments_df = runs.rows.repartitionByRange(
        num_partitions, *_SORT_COLUMNS
    ).sortWithinPartitions(*_RUN_KEY_COLUMNS, "place")
    merged = materialize(
        map_batches(segments_df, _merge_range, from_arrow_schema(_MERGED_ENTRY_SCHEMA)),
        last=F.max("range_no"),
    )

    joined_df = join_lookup(
        merged.rows,
        _compute_range_offsets(merged.rows, merged.metrics["last"]),
        ["range_no"],
        "place",
    )
    visit_offset = when(
        col("url_key") == col("first_key"), col("earlier_visits")
    ).otherwise(0)
    return joined_df.select(
        (col("earlier_captures") + col("place")).alias("capture_no"),
        (visit_offset + col("visit")).alias("visit_no"),
        *_ENTRY_SCHEMA.names,
    )


def url_key(url: str) -> str:
    """An address in a form that sorts by site: ``https://www.Example.org/a?y=2&x=1#top`` is ``org,example)/a?x=1&y=2``.

    Case, scheme, user, ``www.``, the usual port, a closing slash, the order of arguments and the fragment make no
    difference. Anything that names no host is only put in lower case.
    """
    match = _URL_PATTERN.fullmatch(url.lower())
    if not match:
        return url.lower()
    scheme, host, port, path, query = match.groups("")
    reversed_host = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    port = "" if port in (":", _DEFAULT_PORTS.get(scheme)) else port
    return f"{reversed_host}{port}){path.rstrip('/') or '/'}" + (
        query and "?" + "&".join(sorted(query.split("&")))
    )


def merge_runs(runs: Sequence[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge k ascending runs with about log2(k) comparisons per entry.

    The runs are the leaves of a loser tree. Each internal node stores the run that lost its comparison, so
    advancing the winning run only repeats the comparisons on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _END_OF_RUN) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not _END_OF_RUN and (
            heads[run_b] is _END_OF_RUN or heads[run_a] < heads[run_b]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not _END_OF_RUN:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _END_OF_RUN)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _generate_sorted_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as stream:
            records = (
                record
                for record in read_records(stream)
                if record.fields.get("warc-type") in (RESPONSE, REVISIT)
            )
            for run_no, run in enumerate(
                batched(
                    (_build_index_entry(path, record) for record in records),
                    CAPTURES_PER_RUN,
                )
            ):
                sorted_entries = enumerate(sorted(run, key=itemgetter(*_SORT_COLUMNS)))
                rows = [
                    entry | {"run_no": run_no, "place": position}
                    for position, entry in sorted_entries
                ]
                yield pa.RecordBatch.from_pylist(rows, _RUN_ENTRY_SCHEMA)


def _build_index_entry(path: str, record: Record) -> dict[str, Any]:
    warc_headers, (http_headers, payload) = record.fields, record.http_message()
    algorithm, _, digest = warc_headers.get("warc-payload-digest", "").partition(":")
    payload_size = _number(http_headers.get("content-length"))
    if warc_headers["warc-type"] == RESPONSE:
        declared_digest = digest
        digest = sha1_base32(payload)
        payload_size = len(payload)
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest.upper() != digest
        ):
            raise ValueError(
                f"the payload at byte {record.offset} of {path} does not have its declared digest"
            )
    return {
        "url_key": url_key(warc_headers.get("warc-target-uri", "")),
        "timestamp": re.sub(r"\D", "", warc_headers.get("warc-date", ""))[:14],
        "url": warc_headers.get("warc-target-uri"),
        "page_id": _number(warc_headers.get(PAGE_FIELD.lower())),
        "record_id": warc_headers.get("warc-record-id", ""),
        "record_type": warc_headers["warc-type"],
        "refers_to": _number(warc_headers.get(REFERS_TO_PAGE_FIELD.lower())),
        "payload_bytes": payload_size,
        "payload_digest": digest or None,
        "path": path,
        "offset": record.offset,
        "length": record.length,
    }


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = list(iter_groups(batches, _RUN_KEY_COLUMNS))
    if not segments:
        return
    entries = pa.concat_batches(segments)
    sort_keys = list(
        zip(*(entries[name].to_pylist() for name in _SORT_COLUMNS), range(len(entries)))
    )
    runs = [
        sort_keys[start:end]
        for start, end in pairwise(np.cumsum([0, *map(len, segments)]))
    ]
    merged = entries.select(_ENTRY_SCHEMA.names).take(
        [key[-1] for key in merge_runs(runs)]
    )

    positions = np.arange(1, len(merged) + 1)
    url_keys = merged["url_key"].to_numpy(zero_copy_only=False)
    group_starts = np.maximum.accumulate(
        positions * np.concatenate([[True], url_keys[1:] != url_keys[:-1]])
    )
    position_columns = (
        np.full(len(merged), TaskContext.get().partitionId()),
        positions,
        positions - group_starts + 1,
    )
    yield pa.record_batch(
        [*merged.columns, *position_columns], schema=_MERGED_ENTRY_SCHEMA
    )


def _compute_range_offsets(merged_df: DataFrame, last_range: int | None) -> DataFrame:
    """For each range partition, count the captures in all earlier partitions, in total and for its first URL key."""
    ranges_df = merged_df.groupBy("range_no").agg(
        count("*").alias("captures"),
        F.min("url_key").alias("first_key"),
        F.max(struct("url_key", "visit")).alias("last"),
    )
    ranges_df = materialize(
        number_by_id(
            ranges_df, "range_no", "through", weight="captures", span=(0, last_range)
        )
    ).rows
    # A URL key that continues into a partition is the last key of every earlier partition that contains it.
    boundaries = array(
        struct(col("first_key").alias("url_key"), lit(0).cast("bigint").alias("visit")),
        "last",
    )
    return (
        ranges_df.select("*", inline(boundaries))
        .withColumn(
            "earlier_visits",
            F.sum("visit").over(running_window(["url_key"], ["range_no", "visit"])),
        )
        .where("visit = 0")
        .selectExpr(
            "range_no",
            "first_key",
            "earlier_visits",
            "through - captures AS earlier_captures",
        )
    )


def _number(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
