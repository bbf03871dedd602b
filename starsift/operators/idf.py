"""Inverse document frequencies of hashed term slots.

``fit_idf`` returns the MLlib model that weights vectors. The other functions keep the same
statistics in a table that can be queried and updated incrementally. Both have one entry per slot,
regardless of corpus size.
"""

from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.terms import slot_count
from starsift.sources.tables import local_table

# Sentinel slot added to every document, so its frequency is the total document count.
ALL_DOCUMENTS = -1


def fit_idf(documents: DataFrame, min_doc_freq: int = 1) -> IDFModel:
    """Fit an IDF model that adds ``tfidf``. Slots below ``min_doc_freq`` get weight 0."""
    counts = documents.select("term_counts")
    if counts.isEmpty():
        # MLlib cannot fit on an empty DataFrame. One empty document gives the same all-0 weights.
        placeholder_df = local_table(
            documents.sparkSession, [([],)], "terms array<string>"
        )
        hashing_tf = HashingTF(inputCol="terms", outputCol="term_counts")
        counts = hashing_tf.setNumFeatures(slot_count(counts)).transform(placeholder_df)
    return IDF(inputCol="term_counts", outputCol="tfidf", minDocFreq=min_doc_freq).fit(
        counts
    )


def inverse_document_frequency(doc_freq: Column, n_docs: Column) -> Column:
    """Return the smoothed IDF, which is 0 for a term found in every document."""
    return F.ln((n_docs + 1) / (doc_freq + 1))


def document_frequencies(documents: DataFrame) -> DataFrame:
    """Compute ``doc_freq`` per ``slot`` of the sparse ``term_counts``, plus ``ALL_DOCUMENTS``."""
    slots = F.array_append(F.unwrap_udt("term_counts")["indices"], ALL_DOCUMENTS)
    slots_df = documents.select(F.explode(slots).alias("slot"))
    return slots_df.groupBy("slot").agg(F.count("*").alias("doc_freq"))


def merge_document_frequencies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two document frequency tables by summing ``doc_freq`` per slot."""
    return (
        left.unionByName(right).groupBy("slot").agg(F.sum("doc_freq").alias("doc_freq"))
    )


def with_idf_weights(frequencies: DataFrame) -> DataFrame:
    """Add ``n_docs`` and ``idf`` to stored ``document_frequencies`` and drop the sentinel row."""
    is_total = F.col("slot") == ALL_DOCUMENTS
    total_row = frequencies.filter(is_total).first()
    n_docs = F.lit(total_row.doc_freq if total_row else 0).cast("long")
    return frequencies.filter(~is_total).withColumns(
        {"n_docs": n_docs, "idf": inverse_document_frequency(F.col("doc_freq"), n_docs)}
    )
