"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is kept there is computed once however often it is read, and outlives any executor.
"""

import re
import uuid

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources.folders import join_path, resolve_hadoop_path
from starsift.sources.tables import read_parquet


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access.

    Uses the checkpoint directory, falling back to a temporary directory in the warehouse. Also sets
    the SparkContext's checkpoint directory if it is unset.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse_dir.startswith("file:") and not re.fullmatch(
            r"local(\[.*\])?", sc.master
        ):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _create_temp_folder(spark, warehouse_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _create_temp_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    temp_dir = join_path(parent_dir, f"starsift-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new temporary directory that is deleted on application exit."""
    return join_path(_create_temp_folder(spark, shared_folder(spark)), name)


def _write_and_read_back(
    rows: DataFrame, path: str, read_as: StructType | None
) -> DataFrame:
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, path, schema=read_as or rows.schema)


def stage(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Eagerly materialize a DataFrame as Parquet. Use for wide tables that are read selectively."""
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, "staged"), read_as
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. Use for narrow tables that are read in full."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


class Workspace:
    """Context manager that stages temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self) -> "Workspace":
        self._folder = _create_temp_folder(self.spark, shared_folder(self.spark))
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def new_path(self) -> str:
        """Return a unique path that is valid until the ``with`` block exits."""
        return join_path(self._folder, uuid.uuid4().hex)

    def stage(self, rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
        """Eagerly materialize a DataFrame as Parquet, readable until the ``with`` block exits."""
        return _write_and_read_back(rows, self.new_path(), read_as)


class Iterates:
    """Context manager that caches the RDDs passed between iterations and releases them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._earlier, self._latest = [], []

    def __enter__(self) -> "Iterates":
        shared_folder(self.spark)
        return self

    def __exit__(self, *exc_info: object) -> None:
        for rdd in self._earlier + self._latest:
            rdd.unpersist()
            self._drop_checkpoint(rdd)

    def cache(self, rdd: RDD, durable: bool = False) -> RDD:
        """Return a lazily persisted copy of an RDD, marked for checkpointing if ``durable``."""
        cached_rdd = rdd.mapPartitions(iter, preservesPartitioning=True)
        self._latest.append(cached_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if durable:
            cached_rdd.checkpoint()
        return cached_rdd

    def free_earlier(self) -> None:
        """Unpersist RDDs from earlier iterations, keeping the latest checkpoint for recovery.

        Call this after the current iteration's RDDs have been materialized.
        """
        has_new_checkpoint = any(rdd.isCheckpointed() for rdd in self._latest)
        retained_rdds = (
            []
            if has_new_checkpoint
            else [rdd for rdd in self._earlier if rdd.isCheckpointed()]
        )
        for rdd in self._earlier:
            rdd.unpersist()
            if has_new_checkpoint:
                self._drop_checkpoint(rdd)
        self._earlier, self._latest = retained_rdds + self._latest, []

    def _drop_checkpoint(self, rdd: RDD) -> None:
        if rdd.isCheckpointed():
            fs, hadoop_path = resolve_hadoop_path(self.spark, rdd.getCheckpointFile())
            fs.delete(hadoop_path, True)
