"""Write web pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    count,
    isnull,
    left,
    length,
    lit,
    struct,
    translate,
    when,
)

from mapflow.functions.columns import col, null
from mapflow.llm.task_files import (
    MANIFEST,
    create_task_file,
    read_manifest,
    create_output_folder,
    open_file,
)
from mapflow.llm.text import fingerprint, sanitize_text
from mapflow.llm.warc_records import (
    Capture,
    build_capture_record,
    build_warcinfo_record,
    read_records,
)
from mapflow.llm.workers import map_batches
from mapflow.operators.partitioning import join_lookup
from mapflow.sources.scratch import materialize
from mapflow.sources.storage import write_parquet

# Placeholder for an unknown capture time, since every record requires a date.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: str | None = None,
) -> DataFrame:
    """Write one record per row to ``.warc.gz`` files in a new folder, one file per task.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the lowest integer key gets a
    response record and the rest get revisit records. Only fingerprints are shuffled to find duplicates. Returns
    the manifest: each archive's ``name``, ``n_records``, ``n_bytes`` and ``path``.

    The payload is the full HTML in UTF-8, with null treated as empty. A null or empty URL becomes ``about:blank``,
    and a missing timestamp becomes ``UNKNOWN_DATE``. Duplicate rows are all written, and rows tied for the lowest
    key all get response records. Null keys sort last. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    capture_time = (
        col(captured_at).cast("timestamp") if captured_at else null("timestamp")
    )
    utc_time = convert_timezone(
        None, lit("UTC"), capture_time.cast("timestamp_ntz")
    ).cast("string")
    date = coalesce(
        concat(translate(left(utc_time, lit(19)), " ", "T"), lit("Z")),
        lit(UNKNOWN_DATE),
    )
    input_df = pages.select(
        col(key).cast("bigint").alias("page_id"),
        sanitize_text(url).alias("url"),
        date.alias("date"),
        coalesce(col(html).cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("fingerprint", fingerprint(F.col("payload")))

    first_capture = F.min(
        struct(isnull("page_id").alias("lacks_id"), *Capture._fields)
    ).dropFields("lacks_id")
    duplicates_df = materialize(
        input_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("fingerprint")
        .agg(first_capture.alias("original"), count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    ).rows
    revisit_target = when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    records_df = join_lookup(
        input_df, duplicates_df, ["fingerprint"], "page_id"
    ).withColumn("original", revisit_target)

    folder = create_output_folder(spark, folder)
    schema = "name string, n_records bigint, n_bytes bigint"
    manifest_df = map_batches(
        records_df.drop("fingerprint"), partial(_write_archive, folder=folder), schema
    )
    write_parquet(manifest_df, f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_payload(path: str, offset: int) -> bytes:
    """Read the payload of the response record at a byte offset taken from a capture index."""
    with open_file(path) as stream:
        stream.seek(offset)
        return next(read_records(stream)).http_message()[1]


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    first_page = next(pages, None)
    if first_page is None:
        return
    _, name, stream = create_task_file(folder, ".warc.gz")
    with stream:
        n_records, n_bytes = 0, stream.write(
            build_warcinfo_record(name, first_page["date"])
        )
        for page in chain([first_page], pages):
            payload, original = page.pop("payload"), page.pop("original")
            n_bytes += stream.write(
                build_capture_record(
                    Capture(**page), payload, original and Capture(**original)
                )
            )
            n_records += 1
    yield pa.RecordBatch.from_pylist(
        [{"name": name, "n_records": n_records, "n_bytes": n_bytes}]
    )
