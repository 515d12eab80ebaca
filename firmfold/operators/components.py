"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from firmfold.operators.joins import lookup
from firmfold.session import get_task_budget
from firmfold.workspace import release, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` in an edge list with columns `a` and `b`.

    Each iteration splits the edges into partitions of one task budget and merges the nodes that
    are connected within a partition; a node's edges may span partitions. Edges between merged
    nodes carry over to the next iteration. With hashed node ids, the graph shrinks by a constant
    factor each time, regardless of its diameter. The loop runs until no edges remain.
    """
    budget = get_task_budget(edges.sparkSession)
    edges = stage(edges.select("a", "b"))
    label_history = []
    while True:
        num_partitions = math.ceil(edges.count() / budget)
        label_history.append(stage(_find_local_components(edges, num_partitions)))
        if num_partitions <= 1:
            break
        edges, previous_edges = stage(_contract_edges(edges, label_history[-1])), edges
        release(previous_edges)
    release(edges)

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = _relabel(previous_labels, "component", labels)
    return labels


def _find_local_components(edges: DataFrame, num_partitions: int) -> DataFrame:
    def label_with_min_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.chunked_array(
            [batch[column] for column in ("a", "b") for batch in batches]
        )
        nodes = endpoints.unique().sort()
        endpoint_indices = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        parent = np.arange(len(nodes))
        while ((roots := parent[endpoint_indices])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        yield pa.record_batch({"node": nodes, "component": nodes.take(parent)})

    id_type = edges.schema["a"].dataType.simpleString()
    partitioned = edges.repartitionByRange(max(num_partitions, 1), "a", "b")
    labels = partitioned.mapInArrow(
        label_with_min_node, f"node {id_type}, component {id_type}"
    )
    return labels.groupBy("node").agg(F.min("component").alias("component"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    cross_edges = _relabel(_relabel(edges, "a", labels), "b", labels).filter(
        col("a") != col("b")
    )
    return cross_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    relabelled = lookup(
        rows, labels.select("node", "component").toDF(column, "_label"), [column]
    )
    return relabelled.withColumn(column, coalesce("_label", column)).drop("_label")
