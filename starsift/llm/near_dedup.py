"""Cluster near duplicates with tensored MinHash LSH, verifying every edge on full shingle sets.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Drop half-band keys unique to one document, then hash each pair of remaining keys to a bucket.
3. Compare each bucket member with the bucket's pivot, its most representative member.
4. Fall back to an exact search where a pivot's buckets still span several connected components.

This handles buckets of any size without capping them or enumerating their pairs.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.components import connected_components
from starsift.llm.minhash import (
    SET_SCHEMA,
    SIGNATURE_SCHEMA,
    min_half_bands,
    shingle_partition,
    sign_partition,
)
from starsift.llm.open_buckets import find_cross_component_edges
from starsift.llm.tables import (
    left_join_lookup,
    select_id_and_text,
    limit_arrow_batch_size,
)
from starsift.plans.joins import broadcast_if_small, join_lookup_table
from starsift.plans.parallelism import spread
from starsift.plans.staging import Workspace, stage


def _build_pivot_pairs(signatures: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each ``doc_id`` with the ``pivot`` of each of its LSH buckets.

    ``in_crowd`` is true if the pair comes from any bucket with more than two members.

    The pivot is the member whose half-band keys are most frequent. It tends to be the original that
    the other members were edited from, and to be the same across all their buckets.
    """
    half_bands = signatures.select("doc_id", F.explode("halves").alias("half"))
    shared_key_counts = half_bands.groupBy("half").count().filter(F.col("count") > 1)
    candidates = workspace.stage(
        left_join_lookup(half_bands, shared_key_counts, "half", workspace)
        .dropna(subset="count")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            F.sum("count").alias("weight"),
        )
        .filter(F.size("halves") > 1)
    )
    remaining_keys = F.slice("halves", F.col("place") + 2, F.size("halves"))
    bucket_members = (
        candidates.select("*", F.posexplode("halves").alias("place", "first"))
        .select("doc_id", "weight", "first", F.explode(remaining_keys).alias("second"))
        .select("doc_id", "weight", F.xxhash64("first", "second").alias("bucket"))
    )
    buckets = bucket_members.groupBy("bucket").agg(
        F.count("*").alias("n_members"),
        F.min_by("doc_id", F.struct(-F.col("weight"), "doc_id")).alias("pivot"),
    )
    pairs = left_join_lookup(
        bucket_members, buckets.filter(F.col("n_members") > 1), "bucket", workspace
    )
    in_large_bucket = (F.max("n_members") > 2).alias("in_crowd")
    return workspace.stage(
        pairs.dropna(subset="pivot").groupBy("doc_id", "pivot").agg(in_large_bucket)
    )


def _verify_pivot_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    pivot_sets = shingle_sets.select(
        F.col("doc_id").alias("pivot"), F.col("shingles").alias("others")
    )
    total_size = F.size("shingles").cast("long") + F.size("others")
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    return (
        join_lookup_table(
            pairs.filter(F.col("doc_id") != F.col("pivot")), pivot_sets, "pivot"
        )
        .join(shingle_sets, "doc_id")
        .filter((100 + min_percent) * overlap >= min_percent * total_size)
        .select(F.col("doc_id").alias("node"), F.col("pivot").alias("root"))
    )


def _with_component(
    df: DataFrame, id_col: str, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add the ``component`` of the document in ``id_col``, defaulting to its own id."""
    joined = left_join_lookup(
        df, roots.withColumnRenamed("node", id_col), id_col, workspace
    )
    return joined.withColumn("component", F.coalesce("root", id_col)).drop("root")


def _find_components(
    texts: DataFrame,
    signatures: DataFrame,
    shingle_words: int,
    min_percent: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected components of near duplicates among the documents in ``signatures``."""
    pairs = _build_pivot_pairs(signatures, workspace)
    candidates = broadcast_if_small(pairs.select("doc_id").distinct())
    shingle_sets = workspace.stage(
        texts.join(candidates, "doc_id", "left_semi")
        .mapInArrow(partial(shingle_partition, width=shingle_words), SET_SCHEMA)
        .dropDuplicates(["doc_id"])
    )
    roots = connected_components(
        _verify_pivot_pairs(pairs, shingle_sets, min_percent), workspace
    )

    large_bucket_pairs = _with_component(
        pairs.filter("in_crowd"), "doc_id", roots, workspace
    )
    pivot_status = large_bucket_pairs.groupBy("pivot").agg(
        (F.min("component") != F.max("component")).alias("open")
    )
    unresolved_docs = workspace.stage(
        left_join_lookup(
            large_bucket_pairs, pivot_status.filter("open"), "pivot", workspace
        )
        .filter("open")
        .select("doc_id", "component")
        .distinct()
        .join(shingle_sets, "doc_id")
        .withColumn("n_shingles", F.size("shingles").cast("long"))
    )
    new_edges = workspace.stage(
        find_cross_component_edges(unresolved_docs, min_percent, workspace)
    )
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.union(new_edges), workspace)
    )


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    minhashes_per_half: int = 4,
    miss_rate: float = 1e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document a ``component_id``, the smallest id in its near-duplicate cluster.

    Each document is represented by its ``n_shingles`` distinct shingles of ``shingle_words`` words,
    split on ASCII whitespace with A-Z lowercased. Two documents are near duplicates if their
    Jaccard similarity is at least ``min_percent`` percent, and clustering is transitive. A pair at
    the threshold shares no LSH bucket with probability at most ``miss_rate``; more similar pairs
    are missed far less often. The smallest id in each component is flagged as ``kept``.

    A text shorter than ``shingle_words`` is a single shingle. Null, empty and blank texts have no
    shingles and match nothing. Long texts are not truncated. Duplicate rows count as one document,
    but each is returned. Rows with a null id and extra columns are ignored, and empty input returns
    no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent between 1 and 100"
        )
    texts = limit_arrow_batch_size(
        spread(select_id_and_text(documents, id_col, text_col))
    )
    compute_signatures = partial(
        sign_partition,
        width=shingle_words,
        n_halves=min_half_bands(min_percent / 100, minhashes_per_half, miss_rate),
        minhashes_per_half=minhashes_per_half,
    )
    with Workspace(documents.sparkSession) as workspace:
        signatures = workspace.stage(
            texts.mapInArrow(compute_signatures, SIGNATURE_SCHEMA)
        )
        distinct_signatures = workspace.stage(
            signatures.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "halves")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
        )
        roots = _find_components(
            texts, distinct_signatures, shingle_words, min_percent, workspace
        )

        representative_id = F.col("doc_id").alias("first")
        duplicates = distinct_signatures.filter(F.col("n_copies") > 1).select(
            "digest", representative_id
        )
        with_representative = left_join_lookup(
            signatures.drop("halves"), duplicates, "digest", workspace
        ).withColumn("representative", F.coalesce("first", "doc_id"))
        return stage(
            _with_component(
                with_representative, "representative", roots, workspace
            ).select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                (F.col("component") == F.col("doc_id")).alias("kept"),
            )
        )
