"""Connected components, for grouping records that are linked directly or transitively."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import stage
from chartmill.cluster.skew import skew_join

LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected ``edges`` (non-null columns ``node`` and ``neighbour`` of the same type).

    Returns ``node`` and ``component``, an arbitrary representative node of its component. In each pass, every task
    runs union-find to contract its edges to one root per local component. A node seen by several tasks connects their
    roots, and only those edges carry over to the next pass, so a graph of any shape shrinks until no edges remain.
    Edges are never grouped by node, which avoids skew: a high-degree node costs one row per task.
    """
    remaining_edges = stage(edges, "links").frame
    pass_labels = []
    while True:
        root_edge_count = F.coalesce(F.sum(F.size("roots") - 1), F.lit(0))
        contracted = stage(
            _roots_per_node(remaining_edges, seed=len(pass_labels)),
            "roots",
            ties=root_edge_count,
        )
        pass_labels.append(
            contracted.frame.select("node", F.col("roots")[0].alias("component"))
        )
        if not contracted.totals["ties"]:
            break
        root_edges = contracted.frame.selectExpr(
            "roots[0] AS node", "explode(slice(roots, 2, size(roots))) AS neighbour"
        )
        remaining_edges = root_edges.coalesce(
            math.ceil(contracted.totals["ties"] / LINKS_PER_TASK)
        )

    labels = pass_labels.pop()
    for earlier_labels in reversed(pass_labels):
        root_mapping = labels.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        joined = skew_join(
            earlier_labels, root_mapping, ["component"], ["node"], "left"
        )
        labels = stage(
            joined.select("node", F.coalesce("merged", "component").alias("component")),
            "labels",
        ).frame
    return labels


def _roots_per_node(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's local ``roots``, ordered by hash. Reseeding on each pass makes long chains shrink quickly."""
    edges_per_task = LINKS_PER_TASK

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents, hashes = {}, {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        def flush(arrow_type: pa.DataType) -> pa.RecordBatch:
            columns = [
                pa.array(list(parents), arrow_type),
                pa.array([find_root(node) for node in parents], arrow_type),
            ]
            parents.clear()
            hashes.clear()
            return pa.record_batch(columns, ["node", "root"])

        for batch in batches:
            for node, neighbour, *endpoint_hashes in zip(
                *batch.to_pydict().values(), strict=True
            ):
                hashes[node], hashes[neighbour] = endpoint_hashes
                lower, higher = sorted(
                    (find_root(node), find_root(neighbour)), key=hashes.get
                )
                parents[higher] = lower
            if len(parents) > 2 * edges_per_task:
                yield flush(batch["node"].type)
        if parents:
            yield flush(batch["node"].type)

    node_type = edges.schema["node"].dataType.simpleString()
    endpoints = ("node", "neighbour")
    hashed_edges = edges.select(
        *endpoints,
        *(F.xxhash64(F.lit(seed), name).alias(f"{name}_draw") for name in endpoints),
    )
    local_roots = hashed_edges.mapInArrow(
        contract_edges, f"node {node_type}, root {node_type}"
    )
    roots = F.sort_array(
        F.collect_set(F.struct(F.xxhash64(F.lit(seed), "root"), "root"))
    )["root"]
    return local_roots.groupBy("node").agg(roots.alias("roots"))
