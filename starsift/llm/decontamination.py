"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. A
passage missing at most k of them must contain one of the rarest k + 1, so only that prefix is
indexed. Documents probe the index map-side. Each match determines a candidate window position; if
the window is within the document's bounds, the candidate is verified word by word.

The benchmark is indexed in memory and broadcast only if its measured size is small enough.
Otherwise, its prefixes stay in a DataFrame that is joined to the document shingles.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.functions.text import ascii_lower
from starsift.llm.batches import (
    NOT_ALPHANUMERIC,
    ROW_OVERHEAD_BYTES,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    splitmix64,
    offsets_to_segment_ids,
    concat_ranges,
    slice_by_size,
    split_words,
)
from starsift.llm.licenses import WORD_PATTERN
from starsift.llm.tables import select_id_and_text, limit_arrow_batch_size
from starsift.plans.parallelism import spread
from starsift.plans.staging import Workspace, stage

SHINGLE_WORDS = 3
# Maximum benchmark text size to broadcast as one block. The index is about ten times as large.
BLOCK_BYTES = 8 * 2**20
CANDIDATES_AT_ONCE = 100_000


class BenchmarkBlock(NamedTuple):
    """A block of benchmark items, with words encoded as 1-based vocabulary indices."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    shingle_widths: list[int]
    shingles: pa.Array


class PrefixIndex(NamedTuple):
    """Inverted prefix index for one window length. ``bounds`` delimits each shingle's postings."""

    length: int
    min_overlap: int
    bounds: np.ndarray
    window_starts: np.ndarray
    offsets: np.ndarray


def _hash_shingles(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of each ``width``-word shingle with no out-of-vocabulary words."""
    cumulative_oov = lengths_to_offsets(words == 0)
    starts = np.flatnonzero(cumulative_oov[width:] == cumulative_oov[:-width])
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + words[starts + offset].astype(np.uint64))
    return starts, hashes


def _find_benchmark_shingles(
    words: np.ndarray, width: int, items: BenchmarkBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and ID of each shingle that also occurs in the benchmark."""
    starts, hashes = _hash_shingles(words, width)
    shingle_ids = pc.index_in(hashes, items.shingles).fill_null(-1).to_numpy()
    return starts[shingle_ids >= 0], shingle_ids[shingle_ids >= 0]


def _read_items(block: pa.RecordBatch, window_words: int) -> BenchmarkBlock:
    vocabulary, codes, bounds = split_words(block["text"], NOT_ALPHANUMERIC)
    words = codes + 1
    max_width = min(SHINGLE_WORDS, window_words)
    widths = sorted({max_width, *np.minimum(np.diff(bounds), max_width).tolist()} - {0})
    shingles = np.unique(
        np.concatenate([_hash_shingles(words, width)[1] for width in widths])
    )
    return BenchmarkBlock(
        block["item_id"], vocabulary, words, bounds, widths, pa.array(shingles)
    )


def _encode_documents(
    texts: pa.Array, items: BenchmarkBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words as benchmark vocabulary IDs (0 if unknown) and each document's bounds."""
    doc_vocabulary, codes, bounds = split_words(texts, NOT_ALPHANUMERIC)
    word_ids = (
        pc.index_in(doc_vocabulary, items.vocabulary).fill_null(-1).to_numpy() + 1
    )
    return word_ids[codes], bounds


def _count_shingles(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    items = BenchmarkBlock(*shared.value)
    counts = np.zeros(len(items.shingles), np.int64)
    for chunk in iter_chunks(batches):
        words, _ = _encode_documents(chunk["text"], items)
        for width in items.shingle_widths:
            counts += np.bincount(
                _find_benchmark_shingles(words, width, items)[1], minlength=len(counts)
            )
    yield pa.record_batch({"shingle": np.flatnonzero(counts), "n": counts[counts > 0]})


def _rank_shingles_by_frequency(
    texts: DataFrame, shared: Broadcast, n_shingles: int
) -> np.ndarray:
    """Return the rank of each benchmark shingle by ascending corpus frequency."""
    count_partition = partial(_count_shingles, shared=shared)
    partial_counts = texts.select("text").mapInArrow(
        count_partition, "shingle long, n long"
    )
    total_counts = (
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(n_shingles, np.int64)
    counts[total_counts["shingle"].to_numpy()] = total_counts["n"].to_numpy()
    return np.argsort(np.argsort(counts, kind="stable")).astype(np.int32)


def _index_prefixes(
    items: BenchmarkBlock, ranks: np.ndarray, window_words: int, min_containment: float
) -> Iterator[PrefixIndex]:
    item_lengths = np.diff(items.bounds)
    window_lengths = np.minimum(item_lengths, window_words)
    for length in np.unique(window_lengths[window_lengths > 0]).tolist():
        item_mask = window_lengths == length
        starts = concat_ranges(
            items.bounds[:-1][item_mask], item_lengths[item_mask] - length + 1
        )
        width = min(length, SHINGLE_WORDS)
        n_shingles = length - width + 1
        min_overlap = max(1, math.ceil(round(min_containment * n_shingles, 9)))

        _, shingle_ids = _find_benchmark_shingles(items.words, width, items)
        shingle_sets = np.lib.stride_tricks.sliding_window_view(
            shingle_ids, n_shingles
        )[starts]
        offsets = np.argsort(ranks[shingle_sets], axis=1, kind="stable")[
            :, : n_shingles - min_overlap + 1
        ]
        prefix_shingles = np.take_along_axis(shingle_sets, offsets, axis=1).ravel()
        order = np.argsort(prefix_shingles)
        yield PrefixIndex(
            length,
            min_overlap,
            lengths_to_offsets(np.bincount(prefix_shingles, minlength=len(ranks))),
            np.repeat(starts, offsets.shape[1])[order].astype(np.int32),
            offsets.ravel()[order].astype(np.int32),
        )


def _find_window_matches(
    words: np.ndarray,
    bounds: np.ndarray,
    items: BenchmarkBlock,
    prefix_index: PrefixIndex,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document index, start position and item index of each match, in bounded batches."""
    width = min(prefix_index.length, SHINGLE_WORDS)
    span = np.arange(prefix_index.length)
    positions, shingle_ids = _find_benchmark_shingles(words, width, items)
    posting_starts = prefix_index.bounds[shingle_ids]
    n_postings = prefix_index.bounds[shingle_ids + 1] - posting_starts
    for batch_slice in slice_by_size(n_postings, CANDIDATES_AT_ONCE):
        posting_idx = concat_ranges(
            posting_starts[batch_slice], n_postings[batch_slice]
        )
        position = np.repeat(positions[batch_slice], n_postings[batch_slice])
        doc_idx = np.searchsorted(bounds, position, side="right") - 1
        start = position - prefix_index.offsets[posting_idx]
        in_bounds = (start >= bounds[doc_idx]) & (
            start + prefix_index.length <= bounds[doc_idx + 1]
        )
        doc_idx = doc_idx[in_bounds]
        start = start[in_bounds]
        window_start = prefix_index.window_starts[posting_idx[in_bounds]]

        word_matches = (
            words[start[:, None] + span] == items.words[window_start[:, None] + span]
        )
        shingle_matches = np.lib.stride_tricks.sliding_window_view(
            word_matches, width, 1
        ).all(axis=2)
        is_match = shingle_matches.sum(axis=1) >= prefix_index.min_overlap
        item_idx = (
            np.searchsorted(items.bounds, window_start[is_match], side="right") - 1
        )
        yield doc_idx[is_match], start[is_match], item_idx


def _match_partition(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, index: Broadcast
) -> Iterator[pa.RecordBatch]:
    items = BenchmarkBlock(*shared.value)
    n_items = max(1, len(items.ids))
    for chunk in iter_chunks(batches):
        words, bounds = _encode_documents(chunk["text"], items)
        is_hit = np.zeros(len(words), np.bool_)
        doc_item_pairs = np.zeros(0, np.int64)
        for prefix_index in map(PrefixIndex._make, index.value):
            for doc_idx, start, item_idx in _find_window_matches(
                words, bounds, items, prefix_index
            ):
                is_hit[start[:, None] + np.arange(prefix_index.length)] = True
                doc_item_pairs = np.union1d(
                    doc_item_pairs, doc_idx * n_items + item_idx
                )
        hits = np.flatnonzero(is_hit)
        hit_bounds = np.searchsorted(hits, bounds)
        pair_bounds = np.searchsorted(doc_item_pairs, np.arange(len(bounds)) * n_items)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(bounds),
                "hit_words": to_list_array(
                    hits - bounds[offsets_to_segment_ids(hit_bounds)], hit_bounds
                ),
                "item_ids": to_list_array(
                    items.ids.take(doc_item_pairs % n_items), pair_bounds
                ),
            }
        )


def _match_by_broadcast(
    texts: DataFrame, benchmark: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    """Match documents map-side against a broadcast index of a small benchmark."""
    sc = texts.sparkSession.sparkContext
    rows = [row.asDict() for row in benchmark.collect()]
    block = pa.RecordBatch.from_pylist(rows, to_arrow_schema(benchmark.schema))
    items = _read_items(block, window_words)
    items_bc = sc.broadcast(tuple(items))
    ranks = _rank_shingles_by_frequency(texts, items_bc, len(items.shingles))
    prefix_indexes = _index_prefixes(items, ranks, window_words, min_containment)
    index_bc = sc.broadcast(list(map(tuple, prefix_indexes)))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"doc_id long, n_words long, hit_words array<long>, item_ids array<{id_type}>"
    )
    return texts.mapInArrow(
        partial(_match_partition, shared=items_bc, index=index_bc), schema
    )


def _tokenize_texts(texts: DataFrame, key: str) -> DataFrame:
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0)
    return texts.select(key, words.alias("words"))


def _shingle_hashes(width: Column) -> Column:
    """Return the hash of each ``width``-word shingle in the ``words`` column."""

    def hash_shingle(_: Column, start: Column) -> Column:
        return F.xxhash64(
            *(
                F.when(width > i, F.get("words", start + i))
                for i in range(SHINGLE_WORDS)
            )
        )

    n_shingles = F.greatest(F.size("words") - width + 1, F.lit(0))
    return F.slice(F.transform("words", hash_shingle), 1, n_shingles)


def _build_prefix_table(
    items: DataFrame, counts: DataFrame, min_containment: float
) -> DataFrame:
    """Return one row per prefix shingle of each window, excluding those absent from the corpus."""
    item_shingle_counts = (
        items.select("item", F.posexplode("shingles").alias("place", "shingle"))
        .join(counts, "shingle", "left")
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("place", F.zeroifnull("n").alias("n"))).alias(
                "placed"
            )
        )
        .select("item", F.sort_array("placed")["n"].alias("counts"))
    )
    length = F.col("length")
    n_shingles = length - F.col("width") + 1
    min_overlap = F.greatest(
        F.ceil(F.round(n_shingles * float(min_containment), 9)), F.lit(1)
    )

    def build_postings(start: Column) -> Column:
        def get_shingle_entry(offset: Column) -> Column:
            count, shingle = (
                F.col(name)[start + offset] for name in ("counts", "shingles")
            )
            return F.struct(
                count.alias("n"), offset.alias("offset"), shingle.alias("shingle")
            )

        by_frequency = F.sort_array(
            F.transform(F.sequence(F.lit(0), n_shingles - 1), get_shingle_entry)
        )
        prefix = F.slice(by_frequency, 1, (n_shingles - min_overlap + 1).cast("int"))
        window = F.transform(
            F.sequence(start, start + length - 1), lambda i: F.col("words")[i]
        )
        return F.struct(window.alias("window"), prefix.alias("prefix"))

    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - length), build_postings
    )
    return (
        items.join(item_shingle_counts, "item")
        .select("item_id", "width", min_overlap.alias("min_overlap"), F.inline(windows))
        .select("item_id", "width", "min_overlap", "window", F.inline("prefix"))
        .where(F.col("n") > 0)
    )


def _match_by_join(
    texts: DataFrame, benchmark: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    """Match using joins, returning one row per window match and one per unmatched document."""
    documents = _tokenize_texts(texts, "doc_id")
    with Workspace(texts.sparkSession) as workspace:
        items = workspace.stage(
            _tokenize_texts(spread(benchmark), "item_id")
            .where(F.size("words") > 0)
            .withColumn("item", F.monotonically_increasing_id())
            .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
            .withColumn("width", F.least("length", F.lit(SHINGLE_WORDS)))
            .withColumn("shingles", _shingle_hashes(F.col("width")))
        )
        widths = [row.width for row in items.select("width").distinct().collect()]
        hash_cols = (
            _shingle_hashes(F.lit(width)) for width in widths or [SHINGLE_WORDS]
        )
        exploded_cols = (
            F.posexplode(col).alias("place", "shingle") for col in hash_cols
        )
        shingles = reduce(
            DataFrame.union, (documents.select("doc_id", col) for col in exploded_cols)
        )
        counts = shingles.groupBy("shingle").agg(F.count("*").alias("n"))
        prefixes = stage(_build_prefix_table(items, counts, min_containment))

    # Force a sort-merge join: compression can make the prefix table look small enough to broadcast.
    candidates = shingles.join(prefixes.hint("merge"), "shingle").select(
        F.col("doc_id").alias("holder"),
        (F.col("place") - F.col("offset")).alias("start"),
        *("item_id", "width", "min_overlap", "window"),
    )
    start = F.col("start")
    length = F.size("window")
    width = F.col("width")

    def shingle_matches_at(offset: Column) -> Column:
        span = F.sequence(offset, offset + width - 1)
        return F.forall(span, lambda i: F.get("words", start + i) == F.col("window")[i])

    overlap = F.size(F.filter(F.sequence(F.lit(0), length - width), shingle_matches_at))
    in_bounds = (start >= 0) & (start + length <= F.size("words"))
    join_condition = (
        (F.col("doc_id") == F.col("holder"))
        & in_bounds
        & (overlap >= F.col("min_overlap"))
    )
    hits = F.sequence(start, start + length - 1).cast("array<long>")
    return documents.join(candidates.hint("merge"), join_condition, "left").select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        hits.alias("hit_words"),
        F.array("item_id").alias("item_ids"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_containment: float = 1.0,
    min_hit_percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its overlap with a benchmark of ``item_id`` and ``text``.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. A window is
    ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. It
    matches a passage of equal length if the fraction of its three-word shingles found at the same
    offsets is at least ``min_containment``.

    ``hit_words`` lists the positions of the ``n_hit`` words covered by matches, and ``item_ids``
    lists the matching items. A document is ``contaminated`` if it has hits and they make up at
    least ``min_hit_percent`` of its ``n_words``. For benchmarks of up to ``BLOCK_BYTES``, the
    corpus is scanned twice and its text is never shuffled. For larger benchmarks, the corpus
    shingles and words are shuffled, and the number of scans does not grow with benchmark size.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents
    produce one row, and duplicate items are listed once. Items with a null ID contribute hits but
    are omitted from ``item_ids``. Documents with a null ID are dropped, and extra columns are
    ignored. Either input may be empty.
    """
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words must be positive, and min_containment above 0 and at most 1"
        )
    texts = limit_arrow_batch_size(
        spread(select_id_and_text(documents, id_col, text_col))
    )
    item_texts = benchmark.select("item_id", F.col("text").cast("string")).dropna(
        subset="text"
    )
    n_bytes = (
        item_texts.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    find_matches = _match_by_broadcast if n_bytes <= BLOCK_BYTES else _match_by_join

    agg_exprs = (
        F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(F.collect_set(name))))
        ).alias(name)
        for name in ("hit_words", "item_ids")
    )
    n_hit = F.size("hit_words").cast("long")
    meets_threshold = 100 * n_hit >= min_hit_percent * F.col("n_words")
    return (
        find_matches(texts, item_texts, window_words, min_containment)
        .groupBy("doc_id", "n_words")
        .agg(*agg_exprs)
        .withColumns({"n_hit": n_hit, "contaminated": (n_hit > 0) & meets_threshold})
    )
