"""Connected components of a graph with long node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from holdfast.llm.batches import Batches, Columns, map_batches
from holdfast.llm.shuffles import join_lookup, store

# Once a graph has at most this many edges (16 bytes each), it is processed in a single task.
MAX_TASK_EDGES = 2**20


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _compute_partition_components(batches: Batches) -> Iterator[Columns]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, roots = local_components(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield {"node": nodes, "component": roots}


def connected_components(
    edges: DataFrame, max_task_links: int = MAX_TASK_EDGES, seed: int = 0
) -> DataFrame:
    """Label each ``node`` of the (``left``, ``right``) edges with its ``component``.

    A component is identified by one of its nodes. Large graphs are contracted first: each node
    merges into the node with the lowest hash among itself and its neighbours. On average this
    shrinks any graph, even a long chain, by a constant factor per pass, and high-degree nodes are
    partially aggregated before the shuffle.
    """
    edges = store(edges.filter(col("left") != col("right")))
    if edges.count() <= max_task_links:
        return store(
            map_batches(
                edges.coalesce(1),
                _compute_partition_components,
                "node long, component long",
            )
        )

    endpoints = array("left", "right")
    hubs = store(
        edges.select(explode(endpoints).alias("node"), endpoints.alias("ends"))
        .select("node", explode("ends").alias("near"))
        .groupBy("node")
        .agg(min_by("near", xxhash64("near", lit(seed))).alias("hub"))
    )
    hub_edges = store(
        join_lookup(edges, hubs.toDF("left", "left_hub"), "left", spread_by="right")
    )
    hub_edges = join_lookup(
        hub_edges, hubs.toDF("right", "right_hub"), "right", spread_by="left"
    )
    contracted = hub_edges.select(
        least("left_hub", "right_hub").alias("left"),
        greatest("left_hub", "right_hub").alias("right"),
    ).distinct()
    hub_components = connected_components(contracted, max_task_links, seed + 1).toDF(
        "hub", "component"
    )
    labelled = join_lookup(hubs, hub_components, "hub", spread_by="node")
    return store(
        labelled.select("node", coalesce("component", "hub").alias("component"))
    )
