"""Lookup joins that broadcast tables measured to be small and otherwise salt hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.plans.parallelism import shuffle_partitions
from starsift.plans.staging import checkpoint, stage

MAX_BROADCAST_BYTES = 32 * 2**20

# A key is hot if it accounts for more than this fraction of the rows. AQE handles milder skew.
HOT_KEY_SHARE = 0.01


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, assuming numeric and string columns."""
    string_cols = [name for name, data_type in table.dtypes if data_type == "string"]
    fixed_bytes = F.lit(8 * (len(table.columns) + 1)).cast("long")
    return sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols),
        fixed_bytes,
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a table and add a broadcast hint if its measured size is within the limit."""
    checkpointed_df = checkpoint(table)
    n_bytes = (
        checkpointed_df.agg(F.sum(estimate_row_bytes(checkpointed_df))).first()[0] or 0
    )
    return (
        F.broadcast(checkpointed_df)
        if n_bytes <= MAX_BROADCAST_BYTES
        else checkpointed_df
    )


def join_lookup_table(
    df: DataFrame, table: DataFrame, key: str, table_bytes: int | None = None
) -> DataFrame:
    """Left join to a lookup table with one row per key, handling join key skew in ``df``.

    The table is broadcast if ``table_bytes`` is given and within the limit. Otherwise hot keys are
    salted and their lookup rows replicated once per salt, distributing them across many tasks.
    """
    if table_bytes is not None and table_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(table), key, "left")

    n_salts = shuffle_partitions(df.sparkSession)
    hot_keys = (
        df.filter(F.col(key).isNotNull()).freqItems([key], HOT_KEY_SHARE).first()[0]
    )
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    # Unlike a random salt, the partition ID is stable across task retries.
    row_salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", row_salt)
        .join(table.withColumn("_salt", F.explode(all_salts)), [key, "_salt"], "left")
        .drop("_salt")
    )


def join_array_elements(
    df: DataFrame, array_col: str, table: DataFrame, key: str, agg_expr: Column
) -> DataFrame:
    """Join each element of an array column to a lookup table that is too large to broadcast.

    Adds ``agg_expr``, an aliased aggregate over each array's elements. It can reference the element
    as ``key``, its ``position`` and the lookup table's other columns. Empty arrays produce null.
    """
    keyed_df = stage(df.withColumn("_array", F.sha2(F.to_json(array_col), 256)))
    elements_df = keyed_df.dropDuplicates(["_array"]).select(
        "_array", F.posexplode(array_col).alias("position", key)
    )
    aggregated_df = (
        join_lookup_table(stage(elements_df), table, key)
        .groupBy("_array")
        .agg(agg_expr)
    )
    return join_lookup_table(keyed_df, aggregated_df, "_array").drop("_array")
