"""Deduplicate lines shared by many documents using a sharded minimal perfect hash index.

Lines are identified by 128-bit hashes of their keys. Distinct hashes are partitioned into shards of
bounded size, where a perfect hash indexes arrays of fingerprints, document counts and the ids of
the documents that retain each line. Most lines occur in only one document and are not stored: they
match no fingerprint, so they are treated as unique.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import to_utf8_bytes, to_list_array, iter_chunks
from starsift.llm.perfect_hash import PerfectHash
from starsift.llm.tables import select_id_and_text, limit_arrow_batch_size
from starsift.plans.joins import broadcast_if_small
from starsift.plans.staging import Workspace, stage

LINES_PER_SHARD = 500_000
PROBES_PER_GROUP = 1_000_000
MAX_BROADCAST_INDEX_BYTES = 64 * 2**20
MAX_COUNT = 2**16 - 1

LINE_SCHEMA = "doc_id long, line int, high long, low long"
SHARD_ARRAYS = ("bits", "fingerprints", "counts", "keepers")
SHARD_SCHEMA = "shard long, level_sizes array<long>, " + ", ".join(
    f"{name} binary" for name in SHARD_ARRAYS
)


class LineIndex(NamedTuple):
    """The non-empty index shards, each with the number of groups its probes are salted into."""

    shards: DataFrame
    n_shards: int
    n_bytes: int


class Shard:
    """A single index row, deserialised for lookups."""

    def __init__(self, row: Mapping):
        self._hash = PerfectHash(row["level_sizes"], row["bits"])
        self._fingerprints = np.frombuffer(row["fingerprints"], np.uint64)
        self._counts = np.frombuffer(row["counts"], np.uint16)
        self._keepers = np.frombuffer(row["keepers"], np.int64)

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the lines to drop from their documents."""
        slots = self._hash.slots(keys)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != doc_ids)
        )


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and key hash of each line whose key meets ``min_length``."""
    row_indices, line_numbers, digests = [], [], []
    for row_index, text in enumerate(to_utf8_bytes(texts)):
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            # A UTF-8 code point is at most four bytes, so long keys can skip decoding.
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                row_indices.append(row_index)
                line_numbers.append(line_number)
                digests.append(xxhash.xxh3_128_digest(key))
    keys = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return np.array(row_indices, np.int64), np.array(line_numbers, np.int32), keys


def _list_lines(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        row_indices, line_numbers, keys = _hash_lines(chunk["text"], min_length)
        high, low = keys.view(np.int64).T
        doc_ids = chunk["doc_id"].take(row_indices)
        yield pa.record_batch(
            {"doc_id": doc_ids, "line": line_numbers, "high": high, "low": low}
        )


def _extract_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    lines_by_slot = lines.take(np.argsort(perfect_hash.slots(keys)))
    counts = np.minimum(lines_by_slot["n_documents"].to_numpy(), MAX_COUNT).astype(
        np.uint16
    )
    shard = {
        "shard": lines["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
        "fingerprints": lines_by_slot["low"].to_numpy().tobytes(),
        "counts": counts.tobytes(),
        "keepers": lines_by_slot["keeper"].to_numpy().tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _build_index(lines: DataFrame) -> LineIndex:
    with Workspace(lines.sparkSession) as workspace:
        line_counts = workspace.stage(
            lines.groupBy("high", "low").agg(
                F.count_distinct("doc_id").alias("n_documents"),
                F.count("*").alias("n_lines"),
                F.max("doc_id").alias("keeper"),
            )
        )
        n_shards = max(1, math.ceil(line_counts.count() / LINES_PER_SHARD))
        line_counts = line_counts.withColumn("shard", F.pmod("high", F.lit(n_shards)))
        groups_per_shard = line_counts.groupBy("shard").agg(
            F.ceil(F.sum("n_lines") / PROBES_PER_GROUP).alias("n_groups")
        )
        duplicates = line_counts.filter(F.col("n_documents") > 1).groupBy("shard")
        shards = stage(
            duplicates.applyInArrow(_build_shard, SHARD_SCHEMA).join(
                groups_per_shard, "shard"
            )
        )
    n_bytes = shards.agg(F.sum(sum(map(F.octet_length, SHARD_ARRAYS)))).first()[0]
    return LineIndex(shards, n_shards, n_bytes or 0)


def _probe_by_broadcast(
    texts: DataFrame, index: LineIndex, min_length: int, min_documents: int
) -> DataFrame:
    """Add ``dropped_lines`` by broadcasting all shards to the executors."""
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards

    @F.arrow_udf("array<int>")
    def find_lines_to_drop(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        shards = {row["shard"]: Shard(row) for row in broadcast_shards.value}
        for doc_ids, batch in batches:
            row_indices, line_numbers, keys = _hash_lines(batch, min_length)
            line_doc_ids = doc_ids.to_numpy()[row_indices]
            shard_ids = keys[:, 0].view(np.int64) % n_shards
            drop_mask = np.zeros(len(row_indices), np.bool_)
            order = np.argsort(shard_ids)
            unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
            for shard_id, indices in zip(
                unique_shard_ids.tolist(), np.split(order, starts[1:])
            ):
                if shard_id in shards:
                    drop_mask[indices] = shards[shard_id].drops(
                        keys[indices], line_doc_ids[indices], min_documents
                    )
            yield to_list_array(
                line_numbers[drop_mask],
                np.searchsorted(row_indices[drop_mask], np.arange(len(batch) + 1)),
            )

    return texts.withColumn("dropped_lines", find_lines_to_drop("doc_id", "text"))


def _probe_by_shuffle(
    texts: DataFrame, lines: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add ``dropped_lines`` by shuffling hashes to shards, replicating hot shards to limit skew."""

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        doc_ids = probes["doc_id"].to_numpy()
        drop_mask = Shard(shard.to_pylist()[0]).drops(
            _extract_keys(probes), doc_ids, min_documents
        )
        return probes.select(["doc_id", "line"]).filter(drop_mask)

    replicas = index.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_groups"))
    )
    dropped_by_doc = (
        lines.withColumn("shard", F.pmod("high", F.lit(index.n_shards)))
        .join(broadcast_if_small(index.shards.select("shard", "n_groups")), "shard")
        .withColumn("copy", F.pmod(F.xxhash64("doc_id", "line"), F.col("n_groups")) + 1)
        .groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "doc_id long, line int")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line")).alias("dropped_lines"))
    )
    dropped_or_empty = F.coalesce("dropped_lines", F.array().cast("array<int>"))
    return texts.join(dropped_by_doc, "doc_id", "left").withColumn(
        "dropped_lines", dropped_or_empty
    )


def drop_duplicate_lines(
    documents: DataFrame,
    *,
    min_length: int = 20,
    min_documents: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that are duplicated across many documents from each document's ``text``.

    A line's deduplication key is the line with ASCII whitespace trimmed and A to Z lowercased. If a
    key has at least ``min_length`` code points and occurs in at least ``min_documents`` documents,
    its lines are retained only in the document with the largest id. ``dropped_lines`` holds the
    zero-based indices of the ``n_dropped`` lines removed out of ``n_lines``. The input row is
    nested under ``original`` to avoid column name collisions.

    The index is broadcast if its measured size allows. Otherwise hashes are shuffled to the shards.

    A null or empty text counts as one empty line, and long texts are processed in full. Duplicate
    rows count as one document but are all returned. Rows with a null id are dropped, and empty
    input returns no rows.
    """
    if not 2 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must lie between 2 and {MAX_COUNT}")
    texts = select_id_and_text(
        documents, id_col, text_col, F.struct("*").alias("original")
    )
    list_lines = partial(_list_lines, min_length=min_length)
    lines = limit_arrow_batch_size(texts.select("doc_id", "text")).mapInArrow(
        list_lines, LINE_SCHEMA
    )
    index = _build_index(lines)
    if index.n_bytes <= MAX_BROADCAST_INDEX_BYTES:
        annotated_texts = _probe_by_broadcast(texts, index, min_length, min_documents)
    else:
        annotated_texts = _probe_by_shuffle(texts, lines, index, min_documents)

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped_lines"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return annotated_texts.withColumn("lines", F.split("text", "\n")).select(
        "doc_id",
        F.when(F.size("dropped_lines") > 0, deduped_text)
        .otherwise(F.col("text"))
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
        "original",
    )
