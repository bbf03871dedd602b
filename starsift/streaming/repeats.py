"""Deduplicate a stream by key, regardless of how often or how late duplicates arrive."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_first_in_arrow_batch(key: Column) -> Column:
    """Flag the first occurrence of each key in an Arrow batch. Only the key leaves the JVM."""

    @F.arrow_udf("boolean")
    def first_in_batch(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(codes, return_index=True)[1]] = True
        return pa.array(is_first)

    return first_in_batch.asNondeterministic()(key)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical.

    There is no watermark, so late rows are never dropped and every key stays in state. Spark
    shuffles all rows of a stream before deduplicating, which would send every duplicate of a hot
    key to one task. Rows are deduplicated within each Arrow batch first to limit that skew.
    """
    return df.filter(is_first_in_arrow_batch(F.col(key))).dropDuplicates([key])
