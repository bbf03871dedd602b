"""Exact deduplication using deterministic block ids and only Spark SQL functions.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id.
Adjacent ids are then paired and each pair is assigned a new id, until one id remains per document.
Ids are ranks rather than hashes, so different texts cannot collide.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.tables import left_join_lookup, select_id_and_text
from starsift.plans.joins import broadcast_if_small
from starsift.plans.parallelism import spread
from starsift.plans.staging import Workspace, stage

WHITE_SPACE = " \t\n\v\f\r"

# A content id packs the bucket into the upper 32 bits and the rank within it into the lower 32.
RANK_BITS = 32
MIN_CROWDED_ROWS = 1000
MAX_CROWDED_BUCKETS = 10_000


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    return reduce(F.replace, map(F.lit, WHITE_SPACE), F.coalesce(text, F.lit("")))


def _assign_content_ids(parts: DataFrame, workspace: Workspace) -> DataFrame:
    """Replace ``content`` with a collision-free id per distinct value, in the ``name`` column.

    Hashing only selects the bucket in which a value is ranked. The most skewed buckets are
    deduplicated before the sort, which produces the same ids without a straggler task.
    """
    other_cols = [name for name in parts.columns if name != "content"]
    parts = parts.withColumn("bucket", F.hash("content"))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    content_id = (F.shiftleft(F.col("bucket").cast("long"), RANK_BITS) + rank).alias(
        "name"
    )

    bucket_counts_df = (
        parts.groupBy("bucket").count().filter(F.col("count") >= MIN_CROWDED_ROWS)
    )
    skewed_buckets = bucket_counts_df.orderBy(F.desc("count"), "bucket").take(
        MAX_CROWDED_BUCKETS
    )
    if not skewed_buckets:
        return workspace.stage(parts.select(*other_cols, content_id))
    is_skewed = F.col("bucket").isin([row.bucket for row in skewed_buckets])
    skewed_df = workspace.stage(parts.filter(is_skewed))
    id_lookup_df = (
        skewed_df.select("bucket", "content").distinct().select("content", content_id)
    )
    skewed_ids_df = skewed_df.join(broadcast_if_small(id_lookup_df), "content").select(
        *other_cols, "name"
    )
    return workspace.stage(
        parts.filter(~is_skewed).select(*other_cols, content_id).union(skewed_ids_df)
    )


def _split_into_blocks(texts: DataFrame, block_size: int) -> DataFrame:
    """Split each ``text`` into one row per block. An empty text produces a single empty block."""
    blocks = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{block_size}}}|\A\z"), 0)
    blocks_df = texts.select("doc_id", blocks.alias("blocks")).withColumn(
        "n_parts", F.size("blocks")
    )
    return blocks_df.select(
        "doc_id", "n_parts", F.posexplode_outer("blocks").alias("position", "content")
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair each id at an even position with the next one, padding with 0 (never a valid id)."""
    left, right = (
        F.zeroifnull(F.max(F.when(F.col("position") % 2 == parity, F.col("name"))))
        for parity in (0, 1)
    )
    return ids_df.groupBy(
        "doc_id",
        F.shiftright(F.col("n_parts") + 1, 1).alias("n_parts"),
        F.shiftright("position", 1).alias("position"),
    ).agg(F.struct(left.alias("left"), right.alias("right")).alias("content"))


def compute_document_identities(
    texts: DataFrame, block_size: int, workspace: Workspace
) -> DataFrame:
    """Return each ``doc_id`` with an ``identity`` made of its final level and content id."""
    levels = [_assign_content_ids(_split_into_blocks(texts, block_size), workspace)]
    max_blocks = levels[0].agg(F.max("n_parts")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _assign_content_ids(
                _pair_adjacent_ids(levels[-1].filter(F.col("n_parts") > 1)), workspace
            )
        )
    identity_dfs = (
        ids_df.filter(F.col("n_parts") == 1).select(
            "doc_id", F.concat_ws(":", F.lit(level), F.hex("name")).alias("identity")
        )
        for level, ids_df in enumerate(levels)
    )
    return reduce(DataFrame.union, identity_dfs).distinct()


def find_exact_duplicates(
    documents: DataFrame,
    *,
    block_size: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document, flagging one document in each duplicate group as ``kept``.

    Texts are duplicates if they are equal ignoring ASCII whitespace, and share an ``identity``.
    ``keep_id`` is the longest of the group's ``group_size`` documents, measured in code points.

    Ties are broken by the smallest id. Null, empty and blank texts are all duplicates of each
    other. Each doubling of a long text's length adds one level of id assignment. Duplicate rows
    count as one document and produce one row. Rows with a null id and extra columns are ignored,
    and empty input produces no rows.
    """
    texts = spread(select_id_and_text(documents, id_col, text_col))
    normalised_df = texts.withColumn("text", remove_whitespace(F.col("text")))
    lengths_df = texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("length"))
    with Workspace(documents.sparkSession) as workspace:
        identities_df = workspace.stage(
            compute_document_identities(normalised_df, block_size, workspace).join(
                lengths_df, "doc_id"
            )
        )
        groups_df = identities_df.groupBy("identity").agg(
            F.min_by("doc_id", F.struct(-F.col("length"), "doc_id")).alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        duplicate_groups_df = groups_df.filter(F.col("group_size") > 1)
        keep_id = F.coalesce("keep_id", "doc_id")
        return stage(
            left_join_lookup(
                identities_df, duplicate_groups_df, "identity", workspace
            ).select(
                "doc_id",
                keep_id.alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (keep_id == F.col("doc_id")).alias("kept"),
                "identity",
            )
        )
