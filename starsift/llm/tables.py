"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.plans.joins import (
    broadcast_if_small,
    join_lookup_table,
    estimate_row_bytes,
)
from starsift.plans.staging import Workspace, stage

BATCH_BYTES = 3 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_id_and_text(
    documents: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols`` from rows that have an ID."""
    return documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        *extra_cols,
    ).filter(F.col("doc_id").isNotNull())


def limit_arrow_batch_size(texts: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    With Spark's default, each task holds several copies of a 64 MB batch off-heap. The setting is
    read at execution time, so it must remain set on the session.
    """
    conf = texts.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return texts


def in_fold(doc_id: Column, fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC-32 of its ID string."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n_folds == fold


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, workspace: Workspace
) -> DataFrame:
    """Left join to a lookup table of numeric and string columns with one row per key.

    The table is staged and its size estimated. It is broadcast if small; otherwise hot keys are
    salted.
    """
    staged_lookup = workspace.stage(lookup)
    n_bytes = (
        staged_lookup.agg(F.sum(estimate_row_bytes(staged_lookup))).first()[0] or 0
    )
    return join_lookup_table(df, staged_lookup, key, n_bytes)


def without(
    documents: DataFrame, rejected: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop documents whose ID is null or appears in ``rejected.doc_id``, keeping all columns."""
    rejected_ids = broadcast_if_small(stage(rejected.select("doc_id")))
    docs_with_id = documents.filter(F.col(id_col).isNotNull())
    return docs_with_id.join(
        rejected_ids, docs_with_id[id_col] == rejected_ids["doc_id"], "left_anti"
    )
