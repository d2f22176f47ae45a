"""Connected components by iterative graph contraction.

Each task contracts a bounded partition of the edges into star graphs. When two tasks assign a node to different
roots, an edge is added between those roots, and these edges form the next, much smaller graph. Edges are
range-partitioned by node ID, so the graph shrinks fastest when neighbouring nodes have IDs that sort together.

If contraction stalls, a large-star and a small-star step shorten the paths; the partition size never grows. See
Kiveris et al., "Connected components in MapReduce and beyond" (2014).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.scratch import stage, stage_with_metric

EDGES_PER_TASK = 250_000
STALL_RATIO = 0.9


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges (``src``, ``dst``) with the minimum node ID in its ``component``."""
    schema = edges.selectExpr("src AS node", "dst AS component").schema.toNullable()
    edges, n_edges = stage_with_metric(edges.select("src", "dst"), F.count("*"))
    labels_by_round = []
    while n_edges > edges_per_task:
        partitioned = edges.repartitionByRange(
            math.ceil(n_edges / edges_per_task), "src", "dst"
        )
        stars = stage(partitioned.mapInArrow(_contract, schema))
        labels = stage(stars.groupBy("node").agg(F.min("component").alias("label")))
        labels_by_round.append(labels)
        root_edges = (
            stars.join(labels, "node")
            .where("component != label")
            .selectExpr("component AS src", "label AS dst")
        )
        edges, n_remaining = stage_with_metric(root_edges.distinct(), F.count("*"))
        if n_remaining > max(STALL_RATIO * n_edges, edges_per_task):
            edges, n_remaining = stage_with_metric(
                _small_star(stage(_large_star(edges))), F.count("*")
            )
        n_edges = n_remaining

    components = edges.coalesce(1).mapInArrow(_contract, schema)
    for labels in reversed(labels_by_round):
        resolved = labels.join(
            components.withColumnRenamed("node", "label"), "label", "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, label) AS component"
        )
    return components


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. Input and output edges have ``src`` > ``dst``."""
    min_neighbours = edges.groupBy(F.col("src").alias("dst")).agg(
        F.min("dst").alias("least")
    )
    return (
        edges.join(min_neighbours, "dst", "left")
        .selectExpr("src", "coalesce(least, dst) AS dst")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour. Requires ``src`` > ``dst``."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst").alias("least"))
    return (
        edges.join(min_neighbours, "src")
        .selectExpr("if(dst = least, src, dst) AS src", "least AS dst")
        .distinct()
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch.column(col_idx) for col_idx in (0, 1) for batch in batches]
    )
    nodes = endpoints.unique().sort()
    roots = local_connected_components(
        len(nodes), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    )
    yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, for one partition whose nodes are indexed from 0."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
