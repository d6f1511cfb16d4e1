"""Cluster rows that are transitively linked by shared values, using connected components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from mapflow.frames import create_empty_df
from mapflow.functions.columns import col, cols
from mapflow.functions.text import folded
from mapflow.operators.partitioning import (
    decoded_size,
    join_computed_lookup,
    join_lookup,
)
from mapflow.sources.scratch import materialize
from mapflow.sources.storage import WriteResult

# Once contraction leaves at most this many edges (a few megabytes), a single task labels the rest.
MAX_LOCAL_EDGES = 100_000


def link_clusters(
    df: DataFrame, id_column: str, link_columns: Sequence[str], distinct_column: str
) -> DataFrame:
    """Cluster rows that share a non-blank folded value in any of the ``link_columns``.

    Returns each row's id, ``cluster_id`` (the lowest id in its cluster), ``cluster_rows``, and
    ``cluster_values`` (the cluster's distinct count of folded values in ``distinct_column``).

    Each row is linked only to the lowest id sharing its value, so a value on n rows produces n - 1 edges.
    """
    node = col(id_column).alias("node")
    link_values = posexplode(array(*map(folded, cols(link_columns)))).alias(
        "link", "value"
    )
    node_values = df.select(node, link_values).filter("value IS NOT NULL")
    value_groups = node_values.groupBy("link", "value").agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    edges = join_lookup(
        node_values,
        value_groups.filter("holders > 1"),
        ["link", "value"],
        "node",
        "inner",
    )
    components = connected_components(
        edges.filter("node != other").select("node", "other")
    )

    members = materialize(
        df.select(node, folded(col(distinct_column)).alias("value"))
        .join(components, "node", "left")
        .withColumn("label", coalesce("label", "node"))
    ).rows
    clusters = members.groupBy("label").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_rows"),
        count_distinct("value").alias("cluster_values"),
    )
    clustered_df = join_lookup(members, clusters, ["label"], "node")
    return clustered_df.select(
        col("node").alias(id_column), "cluster_id", "cluster_rows", "cluster_values"
    )


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each endpoint of the (``node``, ``other``) edges with a representative node of its component.

    Node ids may be numeric, string or binary.
    Each iteration merges every node into the neighbour (or itself) with the lowest hash under a new seed.
    The graph shrinks by a constant factor regardless of topology, so the iteration count is logarithmic
    and the total work is linear (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). The final labels are then propagated back through the iterations.
    """
    label_history: list[DataFrame] = []
    graph = materialize(edges, edges=count("*"))
    while graph.metrics["edges"] > (max_local_edges if label_history else 0):
        neighbour_labels = _label_by_min_neighbour(graph.rows, seed=len(label_history))
        materialized_labels = materialize(
            neighbour_labels, size=decoded_size(neighbour_labels)
        )
        label_history.append(materialized_labels.rows)
        graph = materialize(
            _contract_edges(graph.rows, materialized_labels), edges=count("*")
        )

    labels = _label_small_graph(graph.rows)
    if not graph.metrics["edges"]:
        labels = (
            label_history.pop()
            if label_history
            else create_empty_df(edges.sparkSession, labels.schema)
        )
    for iteration_labels in reversed(label_history):
        labels_with_roots = join_computed_lookup(
            iteration_labels, labels.toDF("label", "root"), ["label"], "node"
        )
        labels = labels_with_roots.select(
            "node", coalesce("root", "label").alias("label")
        )
    return labels


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in each node's component, for a small graph with nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column_name: str) -> Column:
        return xxhash64(lit(seed), column_name)

    min_endpoint = when(hash_node("node") < hash_node("other"), col("node")).otherwise(
        col("other")
    )
    candidates = edges.select(
        explode(array("node", "other")).alias("member"), min_endpoint.alias("offered")
    )
    return candidates.groupBy(col("member").alias("node")).agg(
        min_by("offered", hash_node("offered")).alias("label")
    )


def _contract_edges(edges: DataFrame, materialized_labels: WriteResult) -> DataFrame:
    labels = materialized_labels.rows
    size = materialized_labels.metrics["size"]
    src_labelled_df = join_lookup(
        edges, labels.toDF("node", "near"), ["node"], "other", size=size
    )
    labelled_df = join_lookup(
        src_labelled_df,
        labels.toDF("other", "far"),
        ["other"],
        "node",
        key_rows=edges,
        size=size,
    )
    endpoints = (
        greatest("near", "far").alias("node"),
        least("near", "far").alias("other"),
    )
    return labelled_df.filter("near != far").select(*endpoints).distinct()


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Compute connected components in a single task. The graph must fit in memory."""

    def label_components(table: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [*table["node"].chunks, *table["other"].chunks]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = local_connected_components(
            len(nodes), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        return pa.table({"node": nodes, "label": nodes.take(roots)})

    node_type = edges.schema["node"].dataType.simpleString()
    return edges.groupBy().applyInArrow(
        label_components, f"node {node_type}, label {node_type}"
    )
