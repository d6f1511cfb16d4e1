"""Corpus preprocessing pipeline: filter by quality and language, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents``, ``labels`` and ``benchmark`` as
``<name>.parquet``. All stages except the last only filter ``docs``, preserving its schema and values.
Texts are always evaluated in full, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from mapflow.llm.bpe import encode_texts
from mapflow.llm.decontamination import drop_contaminated
from mapflow.llm.jaccard import drop_near_duplicates
from mapflow.llm.language import filter_by_language, fit_language_model
from mapflow.llm.quality import filter_by_quality
from mapflow.llm.queries import (
    BYTE_RANKS,
    CLEAN,
    train_quality_model,
    read_table,
    vocabulary_path,
)
from mapflow.operators.partitioning import repartition_if_small
from mapflow.sources.scratch import materialize

# Executor heaps are fully grown after the join, which leaves little memory for the encoder's cache.
BPE_CACHE_SIZE = 1 << 17


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are likely junk or toxic, are null or contain no words. Duplicate rows get the same result."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir), CLEAN)


def select_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that match none of the corpus's labelled languages or contain no letters.

    Rows are classified by text rather than by label, which may be null. If no row has a label, the corpus is
    treated as monolingual.
    """
    model = fit_language_model(docs)
    if not model.languages:
        model = fit_language_model(docs.withColumn("lang", lit("unlabelled")))
    return filter_by_language(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, even a lightly edited one. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null and empty texts produce no tokens."""
    encoded_df = encode_texts(
        docs, vocabulary_path(BYTE_RANKS), remembered=BPE_CACHE_SIZE
    )
    return encoded_df.select(
        "doc_id", "token_ids", size("token_ids").cast("bigint").alias("n_tokens")
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("language_id", select_languages),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(
            stage(spark, repartition_if_small(docs, "doc_id"), sf_dir)
        ).rows
    return docs
