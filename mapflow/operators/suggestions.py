"""Train a classifier on successfully mapped rows to suggest labels for unmapped data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    concat,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

from mapflow.functions.columns import col, cols, struct_of, text_array

# Feature hashing fixes the number of weights per label, regardless of data volume.
HASHED_FEATURES = 1 << 16


def name_tokens(name: Column) -> Column:
    """Extract feature tokens from a normalized name: its words and symbols, first and last words, and pattern."""
    text = coalesce(name, lit(""))
    words = regexp_extract_all(text, lit(r"[\p{L}\p{M}]+|[^\p{L}\p{M}\s]"), 0)
    first = substring_index(text, " ", 1)
    last = substring_index(text, " ", -1)
    return concat(
        words,
        _feature_tokens(
            first=first,
            last=last,
            pattern=regexp_replace(text, r"[\p{L}\p{M}]{4,}", "w"),
        ),
    )


def cell_tokens(text: Column) -> Column:
    """Extract feature tokens for column classification: a trimmed cell's shape, length and words."""
    shape = text
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\d+", "9")):
        shape = regexp_replace(shape, pattern, symbol)
    words = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
    return concat(
        words, _feature_tokens(shape=shape, length=length(text).cast("string"))
    )


def suggest_labels(
    examples: DataFrame, labels: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    """Train naive Bayes on the examples marked ``is_training`` and predict labels for the rest.

    Each example has ``tokens`` and a nullable ``known`` label. Examples are grouped by ``group_columns``
    and ``known``, and each group gets the label with the highest mean probability. Returns those columns,
    ``suggested`` and ``confidence``. Without training data, all labels are equally likely.
    """
    train_df = examples.filter("is_training")
    inference_df = examples.filter("NOT is_training")
    classes = sorted(row.known for row in train_df.select("known").distinct().collect())
    if len(classes) > 1:
        hasher = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=HASHED_FEATURES
        )
        indexed_df = train_df.withColumn(
            "label", array_position(text_array(classes), col("known")) - 1.0
        )
        model = NaiveBayes(smoothing=0.5, predictionCol="").fit(
            hasher.transform(indexed_df)
        )
        scored_df = model.transform(hasher.transform(inference_df)).withColumn(
            "odds", vector_to_array("probability")
        )
    else:
        classes = classes or list(labels)
        scored_df = inference_df.withColumn(
            "odds", lit([1 / len(classes)] * len(classes))
        )

    candidates = (
        struct_of({"confidence": avg(col("odds")[i]), "suggested": label})
        for i, label in enumerate(classes)
    )
    predictions_df = scored_df.groupBy(*cols(group_columns), "known").agg(
        array_max(array(*candidates)).alias("best")
    )
    confidence = least(col("best")["confidence"], lit(1.0))
    return predictions_df.select(
        *cols(group_columns), "known", "best.suggested", confidence.alias("confidence")
    )


def _feature_tokens(**features: Column) -> Column:
    """Build ``name=value`` tokens, which cannot collide with word tokens."""
    return array(*(concat(lit(f"{name}="), value) for name, value in features.items()))
