"""Stream raw lines from all files in a landing directory, including hidden files.

Spark's file source skips names that start with ``_`` or ``.``. These files are copied under visible
names to a second directory, which the stream also reads. Hidden subdirectories such as
``_temporary`` are excluded because writers use them for in-progress files.
"""

import logging
import threading
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.sources.folders import (
    join_path,
    list_files,
    list_folders,
    literal_path,
    resolve_hadoop_path,
)
from starsift.sources.lines import (
    copy_name,
    copy_visibly,
    is_hidden,
    scan_copies,
    scan_files,
)
from starsift.streaming.runtime import stream_reader

logger = logging.getLogger(__name__)

POLL_SECONDS = 5


def _is_ignored_by_spark(name: str) -> bool:
    """Return whether Spark skips this name. Partition-style names like ``_key=value`` are read."""
    return is_hidden(name) and not (name.startswith("_") and "=" in name)


@dataclass(frozen=True)
class LandingZone:
    """A ``folder`` where files land atomically, plus durable storage for hidden-file ``copies``."""

    spark: SparkSession
    folder: str
    copies: str

    def _hidden_files(self, prefix: str = "") -> Iterator[str]:
        """Yield the relative paths of fully written files that Spark ignores."""
        folder = join_path(self.folder, prefix)
        for name in list_files(self.spark, folder, "[_.]*"):
            # Hadoop adds this suffix to files that are still being written.
            if _is_ignored_by_spark(name) and not name.endswith("._COPYING_"):
                yield prefix + name
        for name in list_folders(self.spark, folder):
            if not _is_ignored_by_spark(name):
                yield from self._hidden_files(f"{prefix}{name}/")

    def copy_hidden_files(self) -> None:
        """Copy any hidden files that have not been copied yet."""
        file_system, copies_path = resolve_hadoop_path(self.spark, self.copies)
        file_system.mkdirs(copies_path)
        existing_copies = set(list_files(self.spark, self.copies))
        for name in self._hidden_files():
            if copy_name(name) not in existing_copies:
                copy_visibly(self.spark, self.folder, name, self.copies)

    def scan(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of raw lines. Files are never split across micro-batches."""
        self.copy_hidden_files()
        visible_df = scan_files(
            stream_reader(self.spark, files_per_batch), literal_path(self.folder)
        )
        hidden_df = scan_copies(stream_reader(self.spark, files_per_batch), self.copies)
        return visible_df.union(
            hidden_df.withColumn("file_name", F.substring_index("file_name", "/", -1))
        )

    def watch(self, query: StreamingQuery) -> None:
        """Copy new hidden files in a background thread while the query is active."""

        def poll() -> None:
            while query.isActive:
                try:
                    self.copy_hidden_files()
                except Exception:
                    logger.exception(
                        "will try the hidden files of %s again", self.folder
                    )
                time.sleep(POLL_SECONDS)

        threading.Thread(target=poll, daemon=True).start()
