"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014).

Every edge points from a `node` to a smaller `parent`. Both steps use a `min` aggregation and a
many-to-one join, so the members of a very large component are never collected in a single task.
Between iterations, each task contracts its partition's edges locally, which saves most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from tillbook.llm.tasks import map_batches
from tillbook.operators.joins import lookup_join
from tillbook.session import checkpoint

# A task contracts and flushes its edge buffer when it reaches this size.
MAX_EDGES_IN_MEMORY = 2**20


def connected_components(adjacency_df: DataFrame) -> DataFrame:
    """Return each `node` that has an edge, with the smallest node in its component as `root`.

    `adjacency_df` has a long `node` and an array of long `neighbours`; a node may span many rows.
    """
    while True:
        edges_df = checkpoint(
            map_batches(adjacency_df, _contract_partition, "node long, parent long")
        )
        endpoints_df = edges_df.select(
            explode(array("node", "parent")).alias("node"), "parent"
        )
        roots_df = checkpoint(
            endpoints_df.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("rival")
            )
        )
        if roots_df.where(col("root") != col("rival")).isEmpty():
            return roots_df.select("node", "root")
        adjacency_df = _small_star(_large_star(edges_df, roots_df)).select(
            "node", array("parent").alias("neighbours")
        )


def _large_star(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its parent."""
    parent_roots_df = roots_df.select(col("node").alias("parent"), "root")
    return lookup_join(edges_df, parent_roots_df, "parent").select(
        "node", col("root").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("root"))
    source_node = when(col("parent") == col("root"), col("node")).otherwise(
        col("parent")
    )
    joined_df = lookup_join(edges_df, min_parents_df, "node")
    return joined_df.select(
        source_node.alias("node"), col("root").alias("parent")
    ).distinct()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    edge_buffer, num_edges = [], 0
    for batch in batches:
        neighbours = batch["neighbours"]
        nodes = np.repeat(
            batch["node"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        edge_buffer.append(np.stack([nodes, neighbours.flatten().to_numpy()]))
        num_edges += len(nodes)
        if num_edges >= MAX_EDGES_IN_MEMORY:
            yield _contract_to_stars(np.hstack(edge_buffer))
            edge_buffer, num_edges = [], 0
    if num_edges:
        yield _contract_to_stars(np.hstack(edge_buffer))


def _contract_to_stars(edges: np.ndarray) -> list[np.ndarray]:
    """Contract a (2, n) edge array to one edge from each non-root node to its component minimum."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[root[is_non_root]]]
