"""Find the remaining edges among documents whose LSH buckets span several connected components.

These buckets can be very large, for example when many documents quote the same passage, so their
pairs are never enumerated. Exact prefix filtering first prunes documents that overlap too little
with other components. The rest are compared in bounded-size tiles, each of which returns a spanning
forest of its edges.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.components import LINK_SCHEMA, contract_to_stars, connected_components
from starsift.llm.tables import left_join_lookup
from starsift.plans.staging import Workspace

SHINGLES_PER_BLOCK = 500_000
DOCUMENTS_PER_BLOCK = 1000
SHINGLES_PER_PRODUCT = 4096


def _find_prefix_candidates(
    members: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Return candidate edges that connect every cross-component pair that could meet the threshold.

    Applies prefix filtering to the shingles that occur in several components. Two similar sets
    always match on their rarest shared shingle, because that shingle and the more frequent ones
    make up at least ``min_percent`` percent of each set.
    """
    spans_components = F.min("component") != F.max("component")
    doc_shingles = members.select(
        "doc_id", "component", "n_shingles", F.explode("shingles").alias("key")
    )
    doc_freqs = doc_shingles.groupBy("key").agg(
        F.when(spans_components, F.count("*")).alias("n_holders")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("n_holders"), "key")
    prefixes = workspace.stage(
        left_join_lookup(doc_shingles, doc_freqs.dropna(), "key", workspace)
        .dropna(subset="n_holders")
        .withColumn("best_overlap", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * F.col("best_overlap") >= min_percent * F.col("n_shingles"))
        .select("key", "doc_id", "component")
    )
    roots = prefixes.groupBy("key").agg(
        F.when(spans_components, F.min("doc_id")).alias("root")
    )
    edges = left_join_lookup(prefixes, roots.dropna(), "key", workspace).dropna(
        subset="root"
    )
    return workspace.stage(
        edges.select(F.col("doc_id").alias("node"), "root").distinct()
    )


def _build_tiles(candidates: DataFrame, workspace: Workspace) -> DataFrame:
    """Partition each ``neighbourhood`` into tiles of one probe block and one target block.

    Every document is a target. Documents in the largest component are already connected to each
    other, so they are excluded from the probe side.
    """
    doc_weight = F.greatest(
        "n_shingles", F.lit(SHINGLES_PER_BLOCK // DOCUMENTS_PER_BLOCK)
    )
    grid_shapes = (
        candidates.groupBy("neighbourhood", "component")
        .agg((F.sum(doc_weight) / SHINGLES_PER_BLOCK).alias("blocks"))
        .groupBy("neighbourhood")
        .agg(
            F.max_by("component", "blocks").alias("largest"),
            F.greatest(F.ceil(F.sum("blocks") - F.max("blocks")), F.lit(1)).alias(
                "n_rows"
            ),
            F.ceil(F.sum("blocks")).alias("n_columns"),
        )
    )
    targets = left_join_lookup(candidates, grid_shapes, "neighbourhood", workspace)

    def assign_tiles(
        documents: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return documents.select(
            *candidates.columns,
            F.lit(hash_axis == "row").alias("is_probe"),
            F.pmod(F.xxhash64("doc_id"), F.col(f"n_{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )

    probes = targets.filter(F.col("component") != F.col("largest"))
    return assign_tiles(probes, "row", "column").unionByName(
        assign_tiles(targets, "column", "row")
    )


def _intersection_sizes(probes: pa.ListArray, targets: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of each probe-target pair by multiplying incidence matrices."""
    common = pa.array(
        np.intersect1d(probes.flatten().unique(), targets.flatten().unique(), True)
    )
    sparse_indices = [
        (
            len(sets),
            sets.value_parent_indices().to_numpy(),
            *np.divmod(
                pc.index_in(sets.flatten(), common).fill_null(-1), SHINGLES_PER_PRODUCT
            ),
        )
        for sets in (probes, targets)
    ]
    overlaps = np.zeros((len(probes), len(targets)), np.int64)
    for chunk_id, start in enumerate(range(0, len(common), SHINGLES_PER_PRODUCT)):
        matrices = []
        for n_sets, rows, chunk_ids, columns in sparse_indices:
            matrix = np.zeros(
                (n_sets, min(SHINGLES_PER_PRODUCT, len(common) - start)), np.float32
            )
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            matrices.append(matrix)
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _find_tile_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    probes = tile.filter(tile["is_probe"])
    targets = tile.filter(pc.invert(tile["is_probe"]))
    overlaps = _intersection_sizes(
        *(side["shingles"].combine_chunks() for side in (probes, targets))
    )
    total_sizes = np.add.outer(
        probes["n_shingles"].to_numpy(), targets["n_shingles"].to_numpy()
    )
    rows, columns = np.nonzero(100 * overlaps >= min_percent * (total_sizes - overlaps))
    return contract_to_stars(
        probes["component"].to_numpy()[rows], targets["component"].to_numpy()[columns]
    )


def find_cross_component_edges(
    members: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Return edges that connect any two components containing near duplicates of each other.

    ``members`` has one row per ``doc_id``, with its ``component``, ``n_shingles`` and ``shingles``.
    ``min_percent`` is the Jaccard similarity threshold as a percentage.
    """
    candidate_edges = _find_prefix_candidates(members, min_percent, workspace)
    if candidate_edges.isEmpty():
        return candidate_edges
    neighbourhoods = (
        candidate_edges.select("node")
        .distinct()
        .join(connected_components(candidate_edges, workspace), "node", "left")
        .select(
            F.col("node").alias("doc_id"),
            F.coalesce("root", "node").alias("neighbourhood"),
        )
    )
    tiles = _build_tiles(
        workspace.stage(members.join(neighbourhoods, "doc_id")), workspace
    )
    by_tile = tiles.groupBy("neighbourhood", "row", "column")
    return by_tile.applyInArrow(
        lambda tile: _find_tile_edges(tile, min_percent), LINK_SCHEMA
    )
