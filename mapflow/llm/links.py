"""Similarity clustering with locality-sensitive hash tables, without materializing pairs.

1. Identical values are deduplicated into one node with a count of its copies.
2. Each node has one key per hash table. Nodes with the same key in a table share a bucket.
3. Buckets are split into slices of bounded size, and each pair of slices forms a tile. A bucket of any size is
   thus compared exhaustively, across as many tasks as needed. A pair counts only in the first table it collides in.
4. Tiles are prefiltered on keys alone. Full values are joined only for the nodes that still have a candidate
   in the tile, so a value is shuffled a few times rather than once per table.
5. Each tile emits one row per linked node: its link count and a representative of its component in that tile.

A skewed bucket (one with several slices) is usually a large group of near-duplicates. Nodes within half the
maximum distance of a central node form a *core*: by the triangle inequality they are all linked to each other.
Their link counts need no pairwise comparison, so such a group costs one comparison per member.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from mapflow.frames import union_all
from mapflow.functions.columns import null
from mapflow.llm.text import fingerprint
from mapflow.llm.workers import as_matrix, make_batch_udf, map_batches, map_groups
from mapflow.operators.clusters import connected_components, local_connected_components
from mapflow.operators.partitioning import (
    decoded_size,
    join_computed_lookup,
    join_lookup,
)
from mapflow.sources.scratch import materialize
from mapflow.sources.storage import WriteResult

# Target nodes per slice. A slice holds fewer if their payloads would exceed SLICE_ELEMENTS elements in total.
SLICE_NODES = 1024
SLICE_ELEMENTS = 1 << 20

_SKETCH_SCHEMA = "size bigint, keys array<bigint>, code array<bigint>"
_BUCKET_COLUMNS = ("table", "key")
_TILE_COLUMNS = (*_BUCKET_COLUMNS, "low", "high")
_LINK_COUNT_SCHEMA = "node binary, links bigint, other binary"
# Prevents floating-point rounding from assigning a node to a core.
_CORE_MARGIN = 1e-9


class Sketch(NamedTuple):
    """A value's payload size in elements, its key in each hash table, and a code for prefiltering candidates."""

    size: int
    keys: np.ndarray
    code: np.ndarray | None = None


class Similarity(ABC):
    """Interface for a similarity measure. Two values are linked if their similarity is at least ``threshold``."""

    threshold: float

    @property
    @abstractmethod
    def core_threshold(self) -> float:
        """The similarity to a common third value above which two values are guaranteed to be linked."""

    @abstractmethod
    def sketch(self, values: Sequence) -> list[Sketch | None]:
        """Compute a sketch for each non-null value."""

    def screen(self, left: pa.Array, right: pa.Array) -> np.ndarray | bool:
        """Return a mask of the code pairs that are candidates for exact comparison."""
        return True

    def payload(self, spark: SparkSession, value: Column) -> Column:
        """Convert a value to the representation used for comparison."""
        return value

    @abstractmethod
    def compare(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the exact pairwise similarity matrix of the left and right payloads."""


class SimilarityClusters(NamedTuple):
    """Clustering result. ``members`` maps each row's ``id`` to its ``node``. ``linked`` holds the nodes whose rows
    have any link, with ``n_links``, ``class_id`` and ``leads``, which flags the one representative per cluster.
    """

    members: DataFrame
    linked: DataFrame

    def per_row(self) -> DataFrame:
        """Return each row's ``id``, ``n_links``, ``class_id`` (its cluster's minimum id) and ``kept`` (it has that id)."""
        class_id = coalesce("class_id", "id")
        return join_lookup(self.members, self.linked, ["node"], "id").select(
            "id",
            coalesce("n_links", lit(0)).alias("n_links"),
            class_id.alias("class_id"),
            class_id.eqNullSafe(col("id")).alias("kept"),
        )

    def one_of_each(self, rows: DataFrame) -> DataFrame:
        """Deduplicate the clustered rows to one per cluster, whose id is the ``class_id``. Extra columns are preserved.

        One join resolves nearly all rows. Only ties on both id and value need a further shuffle to deduplicate.
        """
        duplicates = self.members.groupBy("node", "id").count().filter("count > 1")
        tied = duplicates.select(
            struct("node", "id").alias("row"), lit(True).alias("tied")
        )
        keyed_nodes = self.linked.withColumn(
            "row", struct("node", col("class_id").alias("id"))
        )
        node_flags = keyed_nodes.join(tied, "row", "left").selectExpr(
            "node", "class_id", "leads", "leads AND tied AS tied"
        )
        lookup = materialize(
            node_flags, ties=count_if("tied"), size=decoded_size(node_flags)
        )

        fingerprinted = rows.withColumn("node", fingerprint(col("value")))
        flagged = join_lookup(
            fingerprinted,
            lookup.rows,
            ["node"],
            "id",
            "left",
            self.members,
            lookup.metrics["size"],
        )
        result_dfs = [
            flagged.filter(
                "leads IS NULL OR (leads AND tied IS NULL AND id <=> class_id)"
            )
        ]
        if lookup.metrics["ties"]:
            tied_rows = join_computed_lookup(
                fingerprinted,
                lookup.rows.filter("tied"),
                ["node"],
                "id",
                "inner",
                self.members,
            )
            result_dfs.append(
                tied_rows.filter("id <=> class_id").dropDuplicates(["node"])
            )
        return union_all(result_dfs).select(*rows.columns)


def cluster_by_similarity(
    rows: DataFrame, similarity: Similarity
) -> SimilarityClusters:
    """Cluster rows of ``id`` and ``value``, scanning the input twice. Equal values are linked; nulls never are."""
    rows = rows.withColumn("node", fingerprint(col("value")))
    sketch_udf = make_batch_udf(rows.sparkSession, similarity.sketch, _SKETCH_SCHEMA)
    members = materialize(
        rows.select("id", "node", sketch_udf(col("value")).alias("sketch"))
    ).rows
    load = greatest("sketch.size", lit(SLICE_ELEMENTS // SLICE_NODES)).alias("load")
    nodes = materialize(
        members.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("sketch").alias("sketch"),
        )
        .select("node", "id", "copies", load, "sketch.keys", "sketch.code")
    ).rows

    colliding = _find_colliding_nodes(nodes)
    colliding_rows = join_lookup(
        rows,
        colliding.rows.select("node"),
        ["node"],
        "id",
        "inner",
        members,
        colliding.metrics["size"],
    )
    payload = similarity.payload(rows.sparkSession, col("value")).alias("payload")
    payloads = (
        colliding_rows.select("node", "value")
        .dropDuplicates(["node"])
        .select("node", payload)
    )
    if colliding.metrics["crowded"]:
        # Cores and tiles both need payloads, so materialize them to join the full input only once.
        payloads = materialize(payloads).rows
        cores = _assign_cores(colliding.rows, payloads, similarity)
        nodes_with_cores = materialize(
            join_computed_lookup(colliding.rows, cores, ["node"], "node")
        ).rows
        entries = union_all(
            [
                _entries(nodes_with_cores).filter("slices = 1"),
                _slice_buckets_by_core(_get_skewed_bucket_entries(nodes_with_cores)),
            ]
        )
        core_link_counts = [_count_core_links(nodes_with_cores)]
    else:
        entries = _entries(colliding.rows).withColumn("core", null("binary"))
        core_link_counts = []

    tiles = _replicate_to_tiles(entries)
    candidates = map_groups(
        tiles, _TILE_COLUMNS, partial(_filter_candidate_nodes, similarity), tiles.schema
    )
    tile_link_counts = map_groups(
        candidates.join(payloads.hint("merge"), "node"),
        _TILE_COLUMNS,
        partial(_count_tile_links, similarity),
        _LINK_COUNT_SCHEMA,
    )
    link_counts = materialize(union_all([tile_link_counts, *core_link_counts])).rows
    return SimilarityClusters(
        members.select("id", "node"), _cluster_linked_nodes(nodes, link_counts)
    )


def _find_colliding_nodes(nodes: DataFrame) -> WriteResult:
    """Materialize the nodes that share at least one bucket with another node.

    ``buckets`` lists a node's shared buckets, at most one per table, with the number of ``slices`` in each.
    ``company`` is the total slice count of its skewed buckets, or null if it has none. The metrics are
    ``crowded``, the number of nodes in skewed buckets, and ``size``, the decoded size of the ``node`` column.
    """
    entries = nodes.select("node", "load", posexplode("keys").alias(*_BUCKET_COLUMNS))
    buckets = entries.groupBy(*_BUCKET_COLUMNS).agg(
        count("*").alias("nodes"), _num_slices(F.sum("load")).alias("slices")
    )
    collisions = join_computed_lookup(
        entries,
        buckets.filter("nodes > 1").drop("nodes"),
        _BUCKET_COLUMNS,
        "node",
        "inner",
    )
    buckets_by_node = collisions.groupBy("node").agg(
        collect_list(struct("table", "slices")).alias("buckets"),
        F.sum(when(col("slices") > 1, col("slices"))).alias("company"),
    )
    colliding_nodes = buckets_by_node.join(nodes.drop("id").hint("merge"), "node")
    return materialize(
        colliding_nodes,
        crowded=count("company"),
        size=decoded_size(colliding_nodes.select("node")),
    )


def _entries(colliding_nodes: DataFrame) -> DataFrame:
    """Explode each node into one entry per shared bucket.

    Each entry is assigned to one ``slice`` of its bucket and is compared against the first ``slices`` slices.
    """
    entries = colliding_nodes.select("*", inline("buckets")).drop("buckets")
    return entries.withColumns(
        {"key": get("keys", col("table")), "slice": _hash_to_slice(col("slices"))}
    )


def _get_skewed_bucket_entries(colliding_nodes: DataFrame) -> DataFrame:
    """Return the entries of buckets with more than one slice."""
    return _entries(colliding_nodes.filter("company IS NOT NULL")).filter("slices > 1")


def _assign_cores(
    colliding_nodes: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each ``node`` to its ``core``, the most central node of its skewed buckets, if they are similar enough."""

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = (batch.slice(i, 1) for i in range(len(batch)))
            scores = np.array(
                [
                    similarity.compare(row["payload"], row["centre"]).item()
                    for row in rows
                ]
            )
            yield batch.select(["node", "core"]).filter(
                scores > similarity.core_threshold + _CORE_MARGIN
            )

    # Nodes nearer a group's centre hash to its main bucket more often, so `company` approximates centrality.
    skewed_entries = _get_skewed_bucket_entries(colliding_nodes).select(
        *_BUCKET_COLUMNS, "node", "company"
    )
    bucket_centres_df = skewed_entries.groupBy(*_BUCKET_COLUMNS).agg(
        F.max(struct("company", "node")).alias("best")
    )
    bucket_centres = materialize(
        bucket_centres_df, size=decoded_size(bucket_centres_df)
    )
    candidates = join_lookup(
        skewed_entries,
        bucket_centres.rows,
        _BUCKET_COLUMNS,
        "node",
        size=bucket_centres.metrics["size"],
    )
    assignments_df = candidates.groupBy("node").agg(F.max("best")["node"].alias("core"))
    assignments = materialize(assignments_df, size=decoded_size(assignments_df))

    node_payloads = join_lookup(
        payloads,
        assignments.rows,
        ["node"],
        "node",
        "inner",
        size=assignments.metrics["size"],
    )
    centre_nodes = bucket_centres.rows.select("best.node")
    centre_payloads = join_lookup(
        payloads,
        centre_nodes,
        ["node"],
        "node",
        "semi",
        size=bucket_centres.metrics["size"],
    )
    pairs = join_computed_lookup(
        node_payloads,
        centre_payloads.toDF("core", "centre"),
        ["core"],
        "node",
        key_rows=assignments.rows,
    )
    return map_batches(pairs, filter_core_members, "node binary, core binary")


def _slice_buckets_by_core(skewed_entries: DataFrame) -> DataFrame:
    """Move each bucket's largest core into separate trailing slices, compared only against the other slices."""
    loads = skewed_entries.groupBy(*_BUCKET_COLUMNS, "core").agg(
        F.sum("load").alias("load")
    )
    largest_core = F.max(when(isnotnull("core"), struct("load", "core")))
    core_load = zeroifnull(largest_core["load"])
    layouts = loads.groupBy(*_BUCKET_COLUMNS).agg(
        largest_core["core"].alias("largest"),
        _num_slices(F.sum("load") - core_load).alias("outer"),
        _num_slices(core_load).alias("inner"),
    )
    in_largest_core = col("core") == col("largest")
    core_slices = col("inner")
    other_slices = col("outer")
    slice_columns = {
        "slice": when(
            in_largest_core, other_slices + _hash_to_slice(core_slices)
        ).otherwise(_hash_to_slice(other_slices)),
        "slices": when(in_largest_core, other_slices).otherwise(
            other_slices + core_slices
        ),
    }
    entries_with_layout = join_computed_lookup(
        skewed_entries,
        layouts.filter(other_slices > 0),
        _BUCKET_COLUMNS,
        "node",
        "inner",
    )
    return entries_with_layout.withColumns(slice_columns).select(
        *skewed_entries.columns
    )


def _count_core_links(nodes_with_cores: DataFrame) -> DataFrame:
    members = nodes_with_cores.filter("core IS NOT NULL").select(
        "node", "copies", "core"
    )
    totals = members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("other")
    )
    return join_computed_lookup(members, totals, ["core"], "node").selectExpr(
        "node", "total - copies AS links", "other"
    )


def _replicate_to_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each entry to all of its tiles, with its keys from the preceding tables in ``earlier``."""
    return (
        entries.withColumn("facing", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns(
            {"low": least("slice", "facing"), "high": greatest("slice", "facing")}
        )
        .select(
            *_TILE_COLUMNS,
            "slice",
            "node",
            "copies",
            F.slice("keys", 1, col("table")).alias("earlier"),
            "code",
            "core",
        )
    )


def _num_slices(load: Column) -> Column:
    return ceil(load / SLICE_ELEMENTS).cast("int")


def _hash_to_slice(slices: Column) -> Column:
    return pmod(F.hash("node"), slices)


class _CandidatePairs(NamedTuple):
    """The row indices of a tile's two slices, which may be identical, and a mask of the pairs to compare in it."""

    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, similarity: Similarity, tile: pa.RecordBatch) -> _CandidatePairs:
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        slices = tile["slice"].to_numpy()
        codes = tile["code"]
        left = np.flatnonzero(slices == low)
        right = np.flatnonzero(slices == high)
        pair_mask = (left[:, None] < right) | (low != high)
        if tile["core"].null_count < len(tile):
            cores = tile["core"].dictionary_encode().indices.fill_null(-1).to_numpy()
            pair_mask &= (cores[left, None] != cores[right]) | (cores[right] < 0)
        for earlier_keys in as_matrix(tile["earlier"]).T:
            pair_mask &= earlier_keys[left, None] != earlier_keys[right]
            if not pair_mask.any():
                break
        if pair_mask.any():
            pair_mask &= similarity.screen(codes.take(left), codes.take(right))
        return cls(left, right, pair_mask)


def _filter_candidate_nodes(
    similarity: Similarity, tile: pa.RecordBatch
) -> pa.RecordBatch:
    left, right, pair_mask = _CandidatePairs.of(similarity, tile)
    return (
        tile.take(np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)]))
        if pair_mask.any()
        else tile[:0]
    )


def _count_tile_links(similarity: Similarity, tile: pa.RecordBatch) -> pa.RecordBatch:
    left, right, pair_mask = _CandidatePairs.of(similarity, tile)
    payloads = tile["payload"]
    adjacency = pair_mask & (
        similarity.compare(payloads.take(left), payloads.take(right))
        >= similarity.threshold
    )
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency

    src, dst = np.nonzero(adjacency)
    roots = local_connected_components(len(tile), left[src], right[dst])
    return pa.record_batch(
        {"node": tile["node"], "links": link_counts, "other": tile["node"].take(roots)}
    ).filter(link_counts > 0)


def _cluster_linked_nodes(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    components = connected_components(
        link_counts.filter("node != other").select("node", "other")
    )
    linked = materialize(
        nodes.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .filter("n_links > 0")
        .join(components, "node", "left")
        .select("node", "id", "n_links", coalesce("label", "node").alias("label"))
    ).rows
    representative = F.min(struct(isnull("id").alias("lacks_id"), "id", "node")).alias(
        "leader"
    )
    with_representative = join_computed_lookup(
        linked, linked.groupBy("label").agg(representative), ["label"], "node"
    )
    return with_representative.selectExpr(
        "node", "n_links", "leader.id AS class_id", "node = leader.node AS leads"
    )
