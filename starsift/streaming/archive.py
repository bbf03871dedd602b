"""Merge-on-read upserts of new and updated reviews into the review archive.

Updates are spread across the archive, so merging in place would rewrite most of it for every batch.
Instead, reviews are hash-bucketed by ID, and each bucket has three kinds of segments (``parts``):
``archived`` rows from the initial load, compacted ``delivered`` rows, and ``changes`` awaiting
compaction. A merge appends only deliveries newer than the stored version and never reads an
archived segment. A bucket is rewritten only when its changes reach the compaction threshold.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.plans.joins import broadcast_if_small
from starsift.plans.ordering import top_n_per_group
from starsift.plans.staging import Workspace
from starsift.schema import DELIVERY_SCHEMA, REVIEW_COLUMNS
from starsift.sources.folders import (
    SequentialLog,
    join_path,
    literal_path,
    require_path_absent,
)
from starsift.sources.tables import local_table, write_table
from starsift.streaming.runtime import for_each_batch

ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 4096

# Fully compact a bucket once its changes reach this fraction of its rows.
FOLD_SHARE = 0.1
# Below that threshold, merge its change segments into one whenever there are this many.
MAX_CHANGE_PARTS = 16

ARCHIVED = "archived"
DELIVERED = "delivered"
CHANGES = "changes"

# Lineage columns identifying a row's source delivery. Both are null for rows from the initial load.
_ORIGIN_COLUMNS = ("delivery_id", "changed_at")
_COLUMNS = (*REVIEW_COLUMNS, *_ORIGIN_COLUMNS)
_SCHEMA = StructType([DELIVERY_SCHEMA[name] for name in _COLUMNS])


class BucketSegment(NamedTuple):
    """An immutable set of rows from one bucket, stored in a subfolder of the table."""

    bucket: int
    kind: str
    n_rows: int
    subfolder: str


def _recency_key() -> Column:
    return F.struct("changed_at", "delivery_id")


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("review_id"), F.lit(n_buckets)).alias("bucket")


def _compacted_kind() -> Column:
    return F.when(F.col("delivery_id").isNull(), ARCHIVED).otherwise(DELIVERED)


def _review_ids(df: DataFrame) -> DataFrame:
    """Return distinct review IDs, broadcast if small so that joins do not shuffle stored rows."""
    return broadcast_if_small(df.select("review_id").distinct())


def _get_latest_per_review(df: DataFrame) -> DataFrame:
    return top_n_per_group(
        df, ["review_id"], [_recency_key().desc()], 1, "rank"
    ).select(*_COLUMNS)


class Archive:
    """A table holding the latest version of each review. Supports one writer at a time.

    Each table version is a small manifest listing its segments. Superseded segments are never
    deleted, so writes do not affect concurrent readers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.versions = SequentialLog(spark, join_path(folder, "versions"))

    @classmethod
    def create(
        cls, reviews: DataFrame, folder: str, n_buckets: int | None = None
    ) -> "Archive":
        """Create a table deduplicated by review ID. By default, bucket count scales with size."""
        require_path_absent(reviews.sparkSession, folder)
        if n_buckets is None:
            required_buckets = math.ceil(reviews.count() / ROWS_PER_BUCKET)
            n_buckets = min(max(required_buckets, MIN_BUCKETS), MAX_BUCKETS)
        null_origin_columns = {
            c: F.lit(None).cast(DELIVERY_SCHEMA[c].dataType) for c in _ORIGIN_COLUMNS
        }
        deduplicated_df = reviews.select(*REVIEW_COLUMNS).dropDuplicates(["review_id"])
        archive = cls(reviews.sparkSession, folder)
        archive._commit(
            n_buckets,
            [],
            deduplicated_df.withColumns(null_origin_columns),
            F.lit(ARCHIVED),
        )
        return archive

    def layout(self) -> tuple[int, list[BucketSegment]]:
        """Return the bucket count and segments of the latest table version."""
        manifest = json.loads(self.versions.latest())
        return manifest["n_buckets"], [
            BucketSegment(*part) for part in manifest["parts"]
        ]

    def read(self) -> DataFrame:
        """Return the latest record for each review."""
        return self._current_rows(self.layout()[1])

    def merge(self, deliveries_df: DataFrame) -> None:
        """Upsert each review's latest delivery, unless the same or a newer one is already stored.

        Idempotent: if no delivery is newer, such as after a replay, nothing is written.
        """
        n_buckets, parts = self.layout()
        with Workspace(self.spark) as workspace:
            updates_df = workspace.stage(_get_latest_per_review(deliveries_df))
            affected_buckets = {
                row.bucket
                for row in updates_df.select(_bucket(n_buckets)).distinct().collect()
            }
            if existing_parts := [
                p for p in parts if p.bucket in affected_buckets and p.kind != ARCHIVED
            ]:
                existing_df = (
                    self._rows_of(existing_parts)
                    .join(_review_ids(updates_df), "review_id", "left_semi")
                    .select(
                        F.col("review_id").alias("held_id"),
                        _recency_key().alias("held"),
                    )
                )
                is_stale = (F.col("review_id") == F.col("held_id")) & (
                    _recency_key() <= F.col("held")
                )
                updates_df = workspace.stage(
                    updates_df.join(existing_df, is_stale, "left_anti")
                )
            if not updates_df.isEmpty():
                self._commit(n_buckets, parts, updates_df, F.lit(CHANGES))

    def compact(self, min_change_ratio: float = 0.0) -> None:
        """Compact each bucket whose changes make up at least ``min_change_ratio`` of its rows."""
        n_buckets, parts = self.layout()
        n_rows = Counter()
        n_change_rows = Counter()
        n_change_parts = Counter()
        for part in parts:
            n_rows[part.bucket] += part.n_rows
            if part.kind == CHANGES:
                n_change_rows[part.bucket] += part.n_rows
                n_change_parts[part.bucket] += 1
        buckets_to_compact = {
            bucket
            for bucket, n in n_change_rows.items()
            if n >= min_change_ratio * n_rows[bucket]
        }
        fragmented_buckets = {
            bucket for bucket, n in n_change_parts.items() if n >= MAX_CHANGE_PARTS
        } - buckets_to_compact
        rewrites = (
            ({p for p in parts if p.bucket in buckets_to_compact}, _compacted_kind()),
            (
                {
                    p
                    for p in parts
                    if p.bucket in fragmented_buckets and p.kind == CHANGES
                },
                F.lit(CHANGES),
            ),
        )
        for replaced_parts, kind in rewrites:
            if replaced_parts:
                retained_parts = [part for part in parts if part not in replaced_parts]
                parts = self._commit(
                    n_buckets, retained_parts, self._current_rows(replaced_parts), kind
                )

    def _rows_of(self, parts: Collection[BucketSegment]) -> DataFrame:
        if not parts:
            return local_table(self.spark, [], _SCHEMA.toDDL())
        paths = (literal_path(join_path(self.folder, part.subfolder)) for part in parts)
        return self.spark.read.schema(_SCHEMA).parquet(*paths, recursiveFileLookup=True)

    def _current_rows(self, parts: Collection[BucketSegment]) -> DataFrame:
        """Return each review's latest row in ``parts``. Only buckets with changes need a join."""
        changed_buckets = {part.bucket for part in parts if part.kind == CHANGES}
        compacted_df = self._rows_of(
            [part for part in parts if part.bucket not in changed_buckets]
        )
        if not changed_buckets:
            return compacted_df
        changes_df = self._rows_of([part for part in parts if part.kind == CHANGES])
        base_df = self._rows_of(
            [p for p in parts if p.bucket in changed_buckets and p.kind != CHANGES]
        )
        unchanged_df = base_df.join(_review_ids(changes_df), "review_id", "left_anti")
        return compacted_df.unionByName(_get_latest_per_review(changes_df)).unionByName(
            unchanged_df
        )

    def _commit(
        self,
        n_buckets: int,
        retained_parts: Sequence[BucketSegment],
        df: DataFrame,
        kind: Column,
    ) -> list[BucketSegment]:
        """Write ``df`` as new segments and commit a version listing them and ``retained_parts``."""
        subfolder = f"rows-{uuid.uuid4().hex}"
        bucketed_df = df.select(*_COLUMNS, _bucket(n_buckets), kind.alias("kind"))
        partition_columns = ["bucket", "kind"]
        written_df = write_table(
            bucketed_df.hint("rebalance", "bucket"),
            join_path(self.folder, subfolder),
            partition_columns,
        )
        parts = [*retained_parts]
        for bucket, part_kind, n_rows in (
            written_df.groupBy(*partition_columns).count().collect()
        ):
            parts.append(
                BucketSegment(
                    bucket,
                    part_kind,
                    n_rows,
                    f"{subfolder}/bucket={bucket}/kind={part_kind}",
                )
            )
        self.versions.append(json.dumps({"n_buckets": n_buckets, "parts": parts}))
        return parts


def upsert_deliveries(
    deliveries_df: DataFrame,
    archive: Archive,
    interval: str | None = None,
    min_change_ratio: float = FOLD_SHARE,
) -> StreamingQuery:
    """Upsert each micro-batch of deliveries into the archive, compacting as needed."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        archive.merge(batch_df)
        archive.compact(min_change_ratio)

    return for_each_batch(deliveries_df, upsert_batch, archive.folder, interval)
