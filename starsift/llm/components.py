"""Connected components of a graph of any size, given as edges between ``node`` and ``root``."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.tables import left_join_lookup
from starsift.plans.staging import Workspace

LINK_SCHEMA = "node long, root long"
LINKS_PER_TASK = 500_000


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = root != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "root": nodes[root[is_child]]})


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        yield from contract_to_stars(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("links_down", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("links_down").alias("below"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("below") == 1) & (F.col("n") > 1)).isEmpty()


def _large_star(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined_df = left_join_lookup(edges_df, min_neighbours_df, "root", workspace)
    return workspace.stage(
        joined_df.select("node", F.coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = left_join_lookup(
        edges_df,
        edges_df.groupBy("node").agg(F.min("root").alias("lowest")),
        "node",
        workspace,
    )
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return workspace.stage(
        joined_df.select(node.alias("node"), F.col("lowest").alias("root"))
    )


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``root``.

    Each iteration contracts the edges locally, within partitions of bounded size. If components
    remain unmerged across partitions, a large-star and a small-star step follow
    (Kiveris et al., 2014) to keep the number of iterations low.
    """
    edges_df = workspace.stage(edges_df)
    while True:
        n_partitions = max(1, math.ceil(edges_df.count() / LINKS_PER_TASK))
        partitioned_df = edges_df.distinct().repartitionByRange(
            n_partitions, "root", "node"
        )
        edges_df = workspace.stage(
            partitioned_df.mapInArrow(_contract_partition, LINK_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df, workspace), workspace)
