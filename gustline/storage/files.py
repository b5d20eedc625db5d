"""File operations for table storage, on any file system that Spark can write to."""

import re
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Order-independent jobs process a backlog in micro-batches of this size, which limits reprocessing after a failure.
BATCH_BYTES = 256 * 1024**3


def file_stream(
    spark: SparkSession, schema: StructType | str, batch_bytes: int | None
) -> DataStreamReader:
    """Return a stream reader for existing and new files. Micro-batches are unbounded unless `batch_bytes` is set.

    File order is not guaranteed, so a job that finalizes windows must not split its backlog into batches.
    """
    # By default, Spark ignores new files modified more than a week before the latest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "365000d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parent_of(path: str) -> str:
    """Return the parent directory of a path."""
    return path.rsplit("/", 1)[0]


def basename(path: str) -> str:
    """Return the final component of a path."""
    return path.rsplit("/", 1)[-1]


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, in the same form as `glob`."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under `folder` that match `pattern`."""
        return sorted(
            status.getPath().toString() for status in self._matches(folder, pattern)
        )

    def names(self, folder: str, pattern: str) -> list[str]:
        """Return the basenames of the paths under `folder` that match `pattern`."""
        return [basename(path) for path in self.glob(folder, pattern)]

    def count(self, folder: str, pattern: str) -> int:
        """Count the paths under `folder` that match `pattern`."""
        return len(self._matches(folder, pattern))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, data: bytes) -> None:
        """Create a small file atomically."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path))) as stream:
            stream.write(data)
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a path atomically. `target` must not exist, but its parent directory must."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def merge(self, source: str, target: str) -> None:
        """Move a directory to `target`. If it exists, merge the files in with Spark's default output committer."""
        if not self.exists(target):
            self.move(source, target)
            return
        committer_cls, context = self._committing
        committer_cls(self._path(target), context).commitTask(
            context, self._path(source)
        )

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Use only on directories the caller created during this run."""
        self._fs.delete(hadoop_path := self._path(path), True)
        self._fs.cancelDeleteOnExit(hadoop_path)

    def remove_at_exit(self, path: str) -> None:
        """Delete a directory when the application exits. Use only on directories the caller created."""
        self._fs.deleteOnExit(self._path(path))

    def _matches(self, folder: str, pattern: str):
        return self._fs.globStatus(self._path(f"{glob_escape(folder)}/{pattern}")) or []

    @cached_property
    def _committing(self) -> tuple:
        """Hadoop's committer class and a task context configured to commit directly to the output directory."""
        mapreduce = self._hadoop.mapreduce
        self._settings.set("mapreduce.fileoutputcommitter.algorithm.version", "2")
        context = mapreduce.task.TaskAttemptContextImpl(
            self._settings, mapreduce.TaskAttemptID()
        )
        return mapreduce.lib.output.FileOutputCommitter, context
