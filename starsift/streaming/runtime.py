"""Shared streaming utilities: sources, query startup and versioned output tables.

Each job stores its checkpoint in its table directory, so restarting with the same path resumes it.
By default a job processes the available data and stops; with an ``interval`` it keeps running.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starsift.sources.folders import StepOutputStore, join_path, literal_path
from starsift.sources.tables import read_parquet, write_table

# Duplicates can arrive at any time, so every ID stays in state. Keep that state on disk and use
# changelog checkpointing. Explicit session settings take precedence over these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_FILE_SOURCE_OPTIONS = {
    # By default Spark ignores files last modified more than a week before the newest file.
    "maxFileAge": "36500d",
    # Without this, a file name with a glob character such as "[" makes Spark read its batch twice.
    "recursiveFileLookup": "true",
    # The default local file system cannot open a file that has a colon in its name.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a recursive file stream reader, limited to ``files_per_batch`` files per trigger."""
    reader = spark.readStream.options(**_FILE_SOURCE_OPTIONS)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    return (
        stream_reader(spark, files_per_batch).schema(schema).parquet(literal_path(path))
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply the RocksDB defaults temporarily, since a query copies the session config on start."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start(
    spark: SparkSession, writer: DataStreamWriter, table: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", join_path(table, "_checkpoint")
    ).trigger(**trigger)
    with _use_rocksdb_state_store(spark):
        return writer.start()


def append_to_table(
    df: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row of a stream to a Parquet table exactly once."""
    writer = df.writeStream.format("parquet").option("path", table)
    return _start(df.sparkSession, writer, table, interval)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent on replay."""
    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start(df.sparkSession, writer, table, interval)


class VersionedTable:
    """Numbered versions of a Parquet table in one directory, each visible only once fully written.

    Rewriting a version, as happens when a batch is replayed, does not create a duplicate.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._steps = StepOutputStore(spark, path)

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return list(self._paths())

    def write(self, version: int, df: DataFrame) -> None:
        """Write a DataFrame as the given version."""
        with self._steps.attempt(f"{version:012d}") as path:
            write_table(df, path)

    def read(self, *versions: int) -> DataFrame:
        """Read the union of the given versions."""
        if not versions:
            raise FileNotFoundError(
                f"nothing has been written to {self._steps.root} yet"
            )
        paths = self._paths(f"{versions[0]:012d}" if len(versions) == 1 else "*")
        return read_parquet(
            self._steps.spark, *(paths[version] for version in versions)
        )

    def latest(self) -> DataFrame:
        """Read the latest version."""
        return self.read(*self.numbers()[-1:])

    def all(self) -> DataFrame:
        """Read the union of all versions."""
        return self.read(*self.numbers())

    def _paths(self, pattern: str = "*") -> dict[int, str]:
        return {int(step): path for step, path in self._steps.finished(pattern).items()}
