"""Queries that run the corpus operators with production settings on a folder of ``<table>.parquet`` datasets.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Queries write their
files to scratch space, where they remain for the lifetime of the application.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, crc32, floor, length, sha2, when

from mapflow.llm.bpe import round_trip_texts
from mapflow.llm.capture_index import index_archives
from mapflow.llm.decontamination import detect_contamination
from mapflow.llm.embeddings import link_embeddings
from mapflow.llm.jaccard import jaccard_join
from mapflow.llm.language import identify_language, fit_language_model
from mapflow.llm.licenses import scan_licenses
from mapflow.llm.ordinal import OrdinalModel
from mapflow.llm.quality import fit_quality, score_quality
from mapflow.llm.token_files import read_token_files, write_token_files
from mapflow.llm.warc import write_archives
from mapflow.operators.partitioning import repartition_if_small
from mapflow.sources.scratch import scratch_path
from mapflow.sources.storage import without_globs

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

JUNK, TOXIC, CLEAN = range(3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(without_globs(f"{folder}/{name}.parquet"))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def train_quality_model(spark: SparkSession, folder: str) -> OrdinalModel | None:
    """Train an ordinal model on the labelled documents, with grades junk < well-formed but toxic < clean."""
    is_well_formed = col("quality") != 0
    is_toxic = col("toxic") != 0
    grade = (
        when(~is_well_formed, JUNK)
        .when(is_well_formed & is_toxic, TOXIC)
        .when(is_well_formed & ~is_toxic, CLEAN)
    )
    labels = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return fit_quality(read_table(spark, folder, "documents"), labels)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training so that accuracy can be measured."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _documents(spark, folder).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, marking it as kept if its probability of being clean is at least 0.5."""
    scored = score_quality(
        _documents(spark, folder), train_quality_model(spark, folder), CLEAN
    )
    return scored.select("doc_id", "expected_grade", "tail_probability", "kept")


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of the token ids and the decoded text."""
    return round_trip_texts(
        _documents(spark, folder), vocabulary_path(BYTE_RANKS)
    ).select(
        "doc_id",
        floor(length("packed_ids") / 4).alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items found in each document and the minimum edit distance among them."""
    contamination = detect_contamination(
        _documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("edits"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and their positions."""
    return scan_licenses(_documents(spark, folder).select("doc_id", "text")).drop(
        "text", "detections"
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Link vectors with a cosine similarity of at least 0.9, and keep the first of each connected component."""
    return link_embeddings(read_table(spark, folder, "embeddings"), threshold=0.9)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Link documents whose five-word shingle sets have a Jaccard similarity of at least 0.8, and assign cluster ids."""
    return jaccard_join(_documents(spark, folder))


def token_stream_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read them back to get each start offset and token id checksum."""
    output_dir = scratch_path(spark)
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        vocabulary_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    tokenized = read_token_files(spark, output_dir, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back to build an index of capture histories."""
    captures = index_archives(
        write_archives(read_table(spark, folder, "pages"), scratch_path(spark))
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return captures.select(
        *record_columns, "url_key", "timestamp", "capture_no", "visit_no"
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")
