"""Helpers for reading and writing Parquet tables and building small DataFrames from Python data."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.plans.parallelism import run_concurrently
from starsift.sources.folders import join_path, literal_path


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet paths as one DataFrame. Pass ``schema`` to skip inferring it from footers."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*(literal_path(str(path)) for path in paths))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return read_parquet(spark, join_path(folder, f"{name}.parquet"))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. Fails if the path exists."""
    rows.write.parquet(
        str(path), mode="errorifexists", partitionBy=list(partition_by) or None
    )
    written_df = read_parquet(rows.sparkSession, path, schema=rows.schema)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<folder>/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, join_path(folder, name)) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
