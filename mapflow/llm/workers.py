"""Running NumPy code inside Spark tasks, in bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from mapflow.sources.scratch import application_scratch_path
from mapflow.sources.storage import get_file_system

# Python objects take several times the memory of the Arrow batch that they are made from.
BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_GROUPS_PER_BATCH = 128


def prepare_workers(spark: SparkSession) -> None:
    """Send the library to the executors, and keep Arrow batches small unless the session sizes them itself."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    _ship_library(spark)


def make_batch_udf(
    spark: SparkSession,
    function: Callable[[np.ndarray], Sequence[Any]],
    result_type: str,
) -> Callable[[Column], Column]:
    """A column function from one that maps a batch of values to as many results.

    The function is broadcast, so a model that it is bound to is unpickled once for each Python worker
    and keeps its caches from task to task.
    """
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(function)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(values: pa.Array) -> pa.Array:
        return pa.array(shared.value(values.to_numpy(zero_copy_only=False)), arrow_type)

    run.__name__ = function.__name__
    return arrow_udf(run, spark_type)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """``mapInArrow`` for a function that needs this library."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """``applyInArrow`` for very many groups of bounded size, which share their trips to and from Python."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            pa.concat_batches,
            batched(map(function, iter_groups(batches, keys)), _GROUPS_PER_BATCH),
        )

    return map_batches(rows.repartition(*keys).sortWithinPartitions(*keys), run, schema)


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Each stretch of consecutive rows that agree in the ``keys``, which hold no nulls."""
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        columns = [rows[key].to_numpy(zero_copy_only=False) for key in keys]
        changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        yield from (rows.slice(start, end - start) for start, end in pairwise(starts))
        unfinished = [rows.slice(starts[-1])]
    yield from unfinished


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


class MemoCache(dict):
    """The results of a function, worked out on first use.

    At its ``capacity`` it forgets the latest quarter, since the keys that came first are mostly the frequent ones.
    The function should not be a method of the memo's owner: that cycle would keep both alive long after their use.
    """

    def __init__(self, function: Callable[[Any], Any], capacity: int):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._capacity:
            while len(self) > self._capacity * 3 // 4:
                self.popitem()
        result = self[key] = self._function(key)
        return result


@cache
def _ship_library(spark: SparkSession) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # It was imported from an archive, which spark-submit has sent already.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    path = f"{application_scratch_path(spark)}.zip"
    fs = get_file_system(spark, path)
    fs.write(path, content.getvalue())
    spark.sparkContext.addPyFile(fs.absolute(path))
