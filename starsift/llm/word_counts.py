"""Exact corpus word counts and unigram scores with add-one smoothing.

The counts table grows with the corpus. The most frequent words make up nearly all of any text and
would skew a join, so they are broadcast up to a size limit. Only the remaining words are joined.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    TokenizedTexts,
    to_list_array,
    iter_chunks,
    offsets_to_segment_ids,
    split_words,
)
from starsift.plans.staging import stage

MAX_FREQUENT_BYTES = 8 * 2**20
ENTRY_BYTES = 12


class WordCounts(NamedTuple):
    """A (``word``, ``n``) counts table, a broadcast of its most frequent words, and totals."""

    table: DataFrame
    frequent: Broadcast
    n_texts: int
    n_words: int
    n_distinct: int


def _count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        yield pa.record_batch({"word": words.distinct.cast(pa.binary()), "n": counts})


def count_words(texts: DataFrame) -> WordCounts:
    """Count the lowercased words in the ``text`` column, splitting on ASCII whitespace."""
    partial_counts = texts.select("text").mapInArrow(
        _count_chunks, "word binary, n long"
    )
    table = stage(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    buckets = (
        table.groupBy(F.floor(4 * F.log2("n")))
        .agg(
            F.min("n").alias("least"),
            F.sum("n").alias("n_words"),
            F.count("*").alias("n_distinct"),
            F.sum(F.octet_length("word") + ENTRY_BYTES).alias("n_bytes"),
        )
        .collect()
    )
    buckets.sort(key=lambda bucket: -bucket.least)
    n_top_buckets = np.sum(
        np.cumsum([bucket.n_bytes for bucket in buckets]) <= MAX_FREQUENT_BYTES
    )
    is_frequent = (
        F.col("n") >= buckets[n_top_buckets - 1].least
        if n_top_buckets
        else F.lit(False)
    )
    frequent = table.filter(is_frequent).toArrow().combine_chunks()
    return WordCounts(
        table,
        texts.sparkSession.sparkContext.broadcast(frequent),
        n_texts=texts.count(),
        n_words=sum(bucket.n_words for bucket in buckets),
        n_distinct=sum(bucket.n_distinct for bucket in buckets),
    )


FREQUENT_PART_SCHEMA = (
    "n_words long, n_known long, log_counts double, rare_words array<binary>"
)


def score_frequent_words(
    words: TokenizedTexts, frequent: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's partial sums over frequent words, and its rare words left to look up."""
    row_indices = pc.index_in(
        words.distinct, frequent["word"].cast(words.distinct.type)
    )
    counts = frequent["n"].take(row_indices).fill_null(0).to_numpy()
    rare_indices = np.flatnonzero((counts == 0)[words.codes])
    rare_offsets = np.searchsorted(rare_indices, words.bounds)
    n_words = np.diff(words.bounds)
    log_counts = np.bincount(
        offsets_to_segment_ids(words.bounds),
        np.log10(counts + 1)[words.codes],
        len(n_words),
    )
    return {
        "n_words": n_words,
        "n_known": n_words - np.diff(rare_offsets),
        "log_counts": log_counts.astype(np.float64),
        "rare_words": to_list_array(
            words.distinct.take(words.codes[rare_indices]).cast("binary"), rare_offsets
        ),
    }


def finalize_unigram_scores(
    parts: DataFrame, counts: WordCounts, *passthrough_cols: str
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known`` and ``base_score`` from ``score_frequent_words`` output.

    Each document ends with an end-of-text token, whose count is the number of training texts.
    """
    parts = parts.dropDuplicates(["doc_id"])
    rare_scores = (
        parts.select("doc_id", F.explode("rare_words").alias("word"))
        .join(counts.table, "word")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_rare"),
        )
    )
    n_end_tokens = int(counts.n_texts > 0)
    train_tokens = counts.n_words + counts.n_texts
    log_total = math.log10(train_tokens + counts.n_distinct + n_end_tokens + 1)
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("log_counts") + F.zeroifnull("log_rare") + math.log10(counts.n_texts + 1)
    )
    return parts.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        *passthrough_cols,
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.zeroifnull("n_rare") + n_end_tokens).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
    )
