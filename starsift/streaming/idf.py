"""Update IDF weights incrementally as reviews arrive, without rescanning the archive.

Version 0 of the table holds the archive's document frequencies. Batch ``n`` merges its frequencies
with version ``n`` to produce version ``n + 1``. A replayed batch reads the same base version, so
updates are idempotent. Each version has at most one row per hash slot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.cleaning import usable
from starsift.operators.idf import (
    merge_document_frequencies,
    document_frequencies,
    with_idf_weights,
)
from starsift.operators.terms import N_SLOTS, with_term_counts
from starsift.sources.folders import require_path_absent
from starsift.streaming.repeats import deduplicate_by_key
from starsift.streaming.runtime import VersionedTable, for_each_batch


def store_frequencies(
    reviews: DataFrame, stop_words: DataFrame, table: str, n_slots: int = N_SLOTS
) -> None:
    """Initialize a document frequency table from the archive's usable reviews."""
    require_path_absent(reviews.sparkSession, table)
    documents = with_term_counts(usable(reviews), stop_words, n_slots)
    VersionedTable(reviews.sparkSession, table).write(
        0, document_frequencies(documents)
    )


def refresh_frequencies(
    deliveries: DataFrame,
    stop_words: DataFrame,
    table: str,
    interval: str | None = None,
    n_slots: int = N_SLOTS,
) -> StreamingQuery:
    """Update document frequencies from usable deliveries, deduplicated by ``delivery_id``."""
    versioned_table = VersionedTable(deliveries.sparkSession, table)
    texts = usable(deliveries).select("delivery_id", "review_body")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_freqs = document_frequencies(
            with_term_counts(batch_df, stop_words, n_slots)
        )
        versioned_table.write(
            batch_id + 1,
            merge_document_frequencies(batch_freqs, versioned_table.read(batch_id)),
        )

    return for_each_batch(
        deduplicate_by_key(texts, "delivery_id"), merge_batch, table, interval
    )


def read_weights(spark: SparkSession, table: str) -> DataFrame:
    """Return each slot's document frequency and IDF weight as of the last completed batch."""
    return with_idf_weights(VersionedTable(spark, table).latest())
