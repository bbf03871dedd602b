"""Top-N queries and global ordering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.tables import local_table, read_parquet

# Spark pads part numbers to five digits; with more files, file name order would not match row order.
MAX_SORTED_FILES = 100_000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1,000 Spark also applies the limit before the shuffle, so even a very large
    group shuffles only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_cols)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n_rows(df: DataFrame, sort_cols: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based ``position`` as the first column."""
    position = F.row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(n).select(position.alias("position"), "*")


def write_sorted(
    df: DataFrame, sort_cols: Sequence[Column | str], path: str
) -> DataFrame:
    """Write Parquet files that are globally sorted in file name order. Fails if the path exists.

    Returns the written table. The input partition ID is the last range partitioning key, so a long
    run of equal rows is split across tasks. The partition count is explicit because AQE would
    otherwise coalesce those partitions: it sizes them in bytes, and equal rows compress very well.
    """
    spark = df.sparkSession
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    n_files = max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    partitioned_df = tagged_df.repartitionByRange(
        min(n_files, MAX_SORTED_FILES), *sort_cols, "_origin"
    )
    writer = partitioned_df.sortWithinPartitions(*sort_cols).drop("_origin").write
    writer.option("maxRecordsPerFile", 0).parquet(path, mode="errorifexists")
    return read_parquet(spark, path, schema=df.schema)


def with_position(sorted_df: DataFrame) -> DataFrame:
    """Prepend a 1-based global row number, ``position``, to a table written by ``write_sorted``.

    It is the row's index within its file plus that file's row offset, which avoids another sort.
    """
    indexed_df = sorted_df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    rows_per_file = dict(
        sorted(indexed_df.groupBy("_file").count().take(MAX_SORTED_FILES + 1))
    )
    if len(rows_per_file) > MAX_SORTED_FILES:
        raise ValueError(
            f"the names of over {MAX_SORTED_FILES:,} files do not give their order"
        )
    offsets_df = local_table(
        sorted_df.sparkSession,
        zip(rows_per_file, accumulate(rows_per_file.values(), initial=1)),
        "_file string, _start long",
    )
    position = (F.col("_start") + F.col("_row")).alias("position")
    return indexed_df.join(F.broadcast(offsets_df), "_file").select(
        position, *sorted_df.columns
    )
