"""Path and directory utilities for any file system that Spark supports."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import count

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *components: str) -> str:
    """Join path components onto a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *components])


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists, so that a job can fail fast."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")


def without_checksums(fs: JavaObject) -> JavaObject:
    """Bypass local file system checksums, which fail for file names that contain a colon."""
    return fs.getRaw() if fs.getScheme() == "file" else fs


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths or URIs resolve to the same fully qualified path."""
    resolved = (resolve_hadoop_path(spark, p) for p in (path, other_path))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return sorted names of matching files (non-recursive), or ``[]`` if the folder is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    entries = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(entry.getPath().getName() for entry in entries if entry.isFile())


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted names of immediate subfolders, or ``[]`` if the folder is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Per-entry JVM calls are slow, so skip them when there are no subfolders.
    if fs.getContentSummary(hadoop_path).getDirectoryCount() == 1:
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


class SequentialLog:
    """An append-only log of small text files, numbered consecutively from 1 and written atomically.

    The latest record is found by exponential and binary search, so the folder is never listed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._file_system, _ = resolve_hadoop_path(spark, folder)

    def _location(self, name: object) -> JavaObject:
        return self._spark._jvm.org.apache.hadoop.fs.Path(
            join_path(self._folder, str(name))
        )

    def __len__(self) -> int:
        def is_missing(sequence_number: int) -> bool:
            return not self._file_system.exists(self._location(sequence_number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def latest(self) -> str:
        """Return the latest record, or raise ``FileNotFoundError`` if the log is empty."""
        if not (sequence_number := len(self)):
            raise FileNotFoundError(f"nothing has been written to {self._folder} yet")
        with closing(self._file_system.open(self._location(sequence_number))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def append(self, text: str) -> None:
        """Append a record by writing a temporary file and renaming it."""
        temp_path = self._location(f"draft-{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._file_system.rename(temp_path, self._location(len(self) + 1)):
            raise OSError(f"could not add a record to {self._folder}")


@dataclass(frozen=True)
class StepOutputStore:
    """A store of step outputs that uses success markers to tell complete writes from partial ones.

    Each attempt writes to a new subfolder and creates a marker file on success. Nothing is
    renamed, overwritten or deleted, so this is as safe on an object store as on HDFS.
    """

    spark: SparkSession
    root: str

    @contextmanager
    def attempt(self, step: str) -> Iterator[str]:
        """Yield an output path, and mark the step finished if the block exits without error."""
        attempt_name = f"{step}.{uuid.uuid4().hex[:12]}"
        yield join_path(self.root, attempt_name)
        fs, marker_path = resolve_hadoop_path(
            self.spark, join_path(self._markers, attempt_name)
        )
        fs.create(marker_path, False).close()

    def finished(self, pattern: str = "*") -> dict[str, str]:
        """Map each matching step to the output path of one finished attempt, ordered by name."""
        marker_names = list_files(self.spark, self._markers, f"{pattern}.*")
        return {
            name.rpartition(".")[0]: join_path(self.root, name) for name in marker_names
        }

    @property
    def _markers(self) -> str:
        return join_path(self.root, "_finished")
