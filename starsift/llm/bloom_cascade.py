"""A Bloom filter cascade for exact set membership tests over a known universe of keys.

The first level encodes the member keys. The second encodes the first level's false positives among
the rest of the universe, the third encodes the second level's false positives among the members,
and so on until none remain. A key is a member if it passes an odd number of levels
(Larisch et al., 2017).

Keys are 128-bit hashes in the columns ``high`` and ``low``.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import splitmix64
from starsift.plans.staging import Workspace

# Enough for over ten million member keys. Size grows only logarithmically with the universe.
MAX_CASCADE_BYTES = 128 * 2**20


class BloomLevel(NamedTuple):
    """One Bloom filter: its bit array, broadcast as 64-bit words, and its hash function count."""

    words: Broadcast
    n_hashes: int


def hash_key(*cols: Column) -> Column:
    """Hash string columns into a 128-bit key, as a struct of ``high`` and ``low``."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def _iter_bit_positions(
    keys: pa.RecordBatch, depth: int, n_words: int, n_hashes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and bit mask of every key, for each of a level's hash functions."""
    high, low = (keys[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    base_hash = splitmix64(high + np.uint64(depth)) ^ low
    for hash_index in range(n_hashes):
        bit_index = splitmix64(base_hash + np.uint64(hash_index)) % np.uint64(
            64 * n_words
        )
        yield (bit_index >> np.uint64(6)).astype(np.int64), np.uint64(1) << (
            bit_index & np.uint64(63)
        )


def _might_contain(keys: pa.RecordBatch, level: BloomLevel, depth: int) -> np.ndarray:
    words = level.words.value
    is_match = np.ones(len(keys), np.bool_)
    for word_index, mask in _iter_bit_positions(
        keys, depth, len(words), level.n_hashes
    ):
        is_match &= words[word_index] & mask != 0
    return is_match


def cascade_contains(keys: pa.RecordBatch, cascade: Sequence[BloomLevel]) -> np.ndarray:
    """Test each key for membership. The result is exact for members and keys in the universe."""
    is_member = np.zeros(len(keys), np.bool_)
    candidate_indices = np.arange(len(keys))
    for depth, level in enumerate(cascade):
        candidate_indices = candidate_indices[
            _might_contain(keys.take(candidate_indices), level, depth)
        ]
        is_member[candidate_indices] = depth % 2 == 0
    return is_member


def _emit_bit_masks(
    batches: Iterable[pa.RecordBatch], **shape: int
) -> Iterator[pa.RecordBatch]:
    for keys in batches:
        for word_index, mask in _iter_bit_positions(keys, **shape):
            yield pa.record_batch({"word": word_index, "mask": mask.view(np.int64)})


def _filter_by_level(
    batches: Iterable[pa.RecordBatch], level: BloomLevel, depth: int
) -> Iterator[pa.RecordBatch]:
    return (keys.filter(_might_contain(keys, level, depth)) for keys in batches)


def _build_level(
    keys_df: DataFrame, depth: int, n_words: int, n_hashes: int
) -> BloomLevel:
    emit_masks = partial(
        _emit_bit_masks, depth=depth, n_words=n_words, n_hashes=n_hashes
    )
    masks_df = keys_df.mapInArrow(emit_masks, "word long, mask long")
    merged_masks = (
        masks_df.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
    return BloomLevel(
        keys_df.sparkSession.sparkContext.broadcast(words.view(np.uint64)), n_hashes
    )


def build_cascade(members_df: DataFrame, universe_df: DataFrame) -> list[BloomLevel]:
    """Build the levels that separate the member keys from the rest of the universe.

    Each level is sized to produce about half as many false positives as the keys it encodes. Only
    the few keys that pass the first level are joined against the member set.
    """
    cascade: list[BloomLevel] = []
    with Workspace(members_df.sparkSession) as workspace:
        included_df, excluded_df = workspace.stage(members_df.distinct()), universe_df
        n_excluded = universe_df.agg(F.approx_count_distinct("high")).first()[0]
        n_bytes = 0
        while n_included := included_df.count():
            depth = len(cascade)
            n_hashes = math.ceil(math.log2(max(2, 2 * n_excluded / n_included)))
            n_words = math.ceil(n_included * n_hashes / math.log(2) / 64)
            n_bytes += 8 * n_words
            if n_bytes > MAX_CASCADE_BYTES:
                raise ValueError(
                    f"the list needs a cascade of over {MAX_CASCADE_BYTES} bytes"
                )
            cascade.append(_build_level(included_df, depth, n_words, n_hashes))

            apply_filter = partial(_filter_by_level, level=cascade[-1], depth=depth)
            false_positives_df = excluded_df.mapInArrow(
                apply_filter, excluded_df.schema
            )
            if depth == 0:
                false_positives_df = false_positives_df.distinct().join(
                    included_df, ["high", "low"], "left_anti"
                )
            included_df, excluded_df, n_excluded = (
                workspace.stage(false_positives_df),
                included_df,
                n_included,
            )
    return cascade
