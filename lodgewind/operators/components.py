"""Connected components by iterative local contraction.

Each task contracts the nodes connected by its partition of the edges. Nodes that appear in several
partitions link the local components, and these links form the next, much smaller graph.
Representatives are chosen by hash, so even a long path shrinks by a constant factor per iteration
(Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from lodgewind.operators.joins import lookup
from lodgewind.runtime import (
    checkpoint,
    checkpoint_with_count,
    register_module_by_value,
)

register_module_by_value(__name__)

# About 100 MB of working memory per task.
EDGES_PER_TASK = 1_000_000


def _find_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map nodes 0 to size - 1 to the smallest node in their component, given edges `src`-`dst`."""
    parent = np.arange(size)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the connected node with the lowest priority value."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    priorities = np.concatenate([edges["lot_a"].to_numpy(), edges["lot_b"].to_numpy()])
    nodes, first_index, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities[first_index], kind="stable")
    nodes = nodes[priority_order]
    inverse = np.argsort(priority_order)[inverse]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[_find_roots(len(nodes), *np.split(inverse, 2))]}
    )


def _orient_edges_by_random_priority(edges: DataFrame, seed: int) -> DataFrame:
    """Hash each endpoint to a priority value (`lot`) and orient edges from higher to lower."""
    endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    return edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    ).selectExpr(
        "high.node AS a", "high.lot AS lot_a", "low.node AS b", "low.lot AS lot_b"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with its `component`, ignoring self-loops.

    Node ids are bigints, and each component is identified by its smallest node id.
    """
    edges = edges.filter("a != b")
    contractions = []
    for seed in count():
        edges, num_edges = checkpoint_with_count(
            _orient_edges_by_random_priority(edges, seed).distinct()
        )
        num_partitions = max(math.ceil(num_edges / edges_per_task), 1)
        # Range partitioning co-locates a node's edges but still splits those of high-degree nodes.
        partitioned = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        local_roots = checkpoint(
            partitioned.mapInArrow(_contract_partition, "node bigint, root bigint")
        )
        if num_partitions == 1:
            break
        contraction = checkpoint(
            local_roots.groupBy("node").agg(F.min("root").alias("into"))
        )
        contractions.append(contraction)
        edges = (
            lookup(local_roots, contraction, ["node"])
            .selectExpr("root AS a", "into AS b")
            .filter("a != b")
        )

    labels = local_roots
    for contraction in reversed(contractions):
        resolved = lookup(
            contraction, labels.withColumnRenamed("node", "into"), ["into"]
        )
        labels = checkpoint(
            resolved.select("node", coalesce("root", "into").alias("root"))
        )
    component_ids = labels.groupBy("root").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, ["root"]).select("node", "component")
