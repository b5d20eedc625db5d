"""External tables with idempotent writes, so a job can safely retry after a failure.

Spark writes each change to a staging directory. An append then moves the files into the partition directories, while
a rewrite swaps those directories and updates the catalog. Both hold the table lock and, like checkpoints, require
atomic renames.
"""

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterable
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gustline.storage import catalog
from gustline.storage.definition import Definition
from gustline.storage.files import FileSystem, file_stream, parent_of
from gustline.storage.layout import ANY_KIND, APPENDED, REWRITTEN, Layout, Partition
from gustline.storage.lock import ConcurrentWriteError, WriteLock

# Run ID included in the name of every data file this process writes. A process only deletes its own data files.
_RUN = uuid.uuid4().hex[:12]

# Maps each partition to its directory and file count. Directories are append-only, so this detects any change.
Contents = dict[Partition, tuple[str, int]]


def _as_partitions(values: Iterable) -> set[Partition]:
    return {None if value is None else str(value) for value in values}


class Table:
    """A single writer's handle to the table stored at `home`. Obtain one from `Lake.create` or `Lake.open`.

    Writes accept an optional `label` as an idempotency key. Reusing the most recent label writes no new data and
    only completes the earlier write, which gives retried micro-batches exactly-once semantics. Columns missing
    from the input are written as null.
    """

    def __init__(
        self, spark: SparkSession, definition: Definition, name: str, home: str
    ):
        self.spark, self.name = spark, name
        self._files = FileSystem(spark, home)
        self.home = self._files.qualified(home)
        self._adopt(definition)
        self._replaced: deque[tuple[float, str]] = deque()
        self._last_labelled: str | None = None

    def register(self) -> None:
        """Register the table and all its partitions in the catalog. This is idempotent."""
        if not self._files.exists(self.home):
            raise FileNotFoundError(
                f"cannot register {self.name}: there is no folder {self.home}"
            )
        if (definition := self._stored_definition()) != self.definition:
            self._adopt(definition)
        location = self.path if self.spec.partition else self.layout.current(None)
        if not self.spark.catalog.tableExists(self.name):
            self._files.make_folder(location)
            catalog.create_table(self.spark, self.name, definition, location)
        elif not catalog.is_up_to_date(self.spark, self.name, definition, self.home):
            with self.lock():
                catalog.update_table(self.spark, self.name, definition, location)
        self._publish(self.layout.partitions())

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the given partition values, which may include None."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name).select(*self.schema.names)
        if partitions is None:
            return df
        column = col(self.spec.partition)
        column_type = self.schema[self.spec.partition].dataType
        predicate = column.isin(
            [
                lit(value).cast(column_type)
                for value in _as_partitions(partitions) - {None}
            ]
        )
        return df.filter(
            predicate | column.isNull() if None in partitions else predicate
        )

    def follow(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream appended rows, without the partition column. `batch_bytes` is passed to `file_stream`.

        Rewritten files are skipped, so compaction never produces duplicates downstream.
        """
        if not self.storage.followable:
            raise ValueError(
                f"{self.name} does not keep its appended files, so a follower could miss rows"
            )
        return self._stream(self.layout.all_folders(), APPENDED, batch_bytes)

    def stream_once(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the current rows, including rewritten ones, for a one-off query that is never resumed."""
        return self._stream(self.layout.current_folders(), ANY_KIND, batch_bytes)

    def contents(self, partitions: Collection | None = None) -> Contents:
        """Return the directory and file count of each non-empty partition, optionally limited to `partitions`."""
        selected = (
            self.layout.partitions()
            if partitions is None
            else _as_partitions(partitions)
        )
        counts = {
            partition: self.layout.count_files(partition) for partition in selected
        }
        return {
            partition: (self.layout.current(partition), count)
            for partition, count in counts.items()
            if count
        }

    def is_empty(self) -> bool:
        """Return whether the table has no data files."""
        return not any(map(self.layout.count_files, self.layout.partitions()))

    def lock(self) -> WriteLock:
        """Return the lock a writer must hold while modifying the table's directories."""
        return WriteLock(self._files, f"{self.home}/_lock")

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for writing: small partitions get one file each and large ones are split across tasks."""
        return df.hint("rebalance", self.spec.partition) if self.spec.partition else df

    def append(
        self, df: DataFrame, label: str | None = None, rows_per_file: int = 0
    ) -> dict[Partition, int]:
        """Append rows and return the number of files added to each partition. Concurrent appends are safe."""
        staged_dir, is_new = self._stage(
            label, lambda folder: self._write(df, folder, APPENDED, rows_per_file)
        )
        files_added = {}
        with self.lock() as lock:
            if self._stored_definition().storage != self.storage:
                self._give_up(staged_dir, is_new)
            for partition, source in self.layout.staged(staged_dir).items():
                files_added[partition] = self._files.count(source, f"{ANY_KIND}*")
                self._files.merge(source, self.layout.current(partition))
                lock.renew()
            self._publish(files_added)
        if not label:
            self._files.remove(staged_dir)
        return files_added

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection | None = None,
        label: str | None = None,
        rows_per_file: int = 0,
        since: Contents | None = None,
    ) -> None:
        """Overwrite the given partitions (all by default) with the result of applying `transform` to their rows.

        Each partition is swapped atomically, and other partitions are left untouched. If another writer has
        modified a target partition since this call began, or since the `since` snapshot was taken, nothing is
        replaced and `ConcurrentWriteError` is raised.
        """

        def write_staged(folder: str) -> None:
            snapshot = self.contents(partitions)
            self._publish(snapshot)
            self._write(
                transform(self.read(partitions)), folder, REWRITTEN, rows_per_file
            )
            written = self.layout.staged(folder).keys()
            if partitions is not None and (
                unexpected_partitions := written - _as_partitions(partitions)
            ):
                raise ValueError(
                    f"rows for {unexpected_partitions} lie outside the partitions being rewritten"
                )
            for emptied_partition in snapshot.keys() - written:
                self._files.make_folder(
                    f"{folder}/{self.layout.name(emptied_partition)}"
                )
            self._files.write_text(
                f"{folder}/_before",
                json.dumps([*(snapshot if since is None else since).items()]),
            )

        staged_dir, is_new = self._stage(label, write_staged)
        if sources := self.layout.staged(staged_dir):
            self._swap(staged_dir, sources, is_new)
        if not label:
            self._files.remove(staged_dir)

    def _swap(
        self, staged_dir: str, sources: dict[Partition, str], owns_staged_dir: bool
    ) -> None:
        snapshot = json.loads(self._files.read_text(f"{staged_dir}/_before"))
        expected = {
            partition: tuple(state)
            for partition, state in snapshot
            if partition in sources
        }
        with self.lock() as lock:
            if (
                self.contents(sources) != expected
                or self._stored_definition() != self.definition
            ):
                self._give_up(staged_dir, owns_staged_dir)
            for partition, source in sources.items():
                target = self.layout.next(partition)
                self._files.make_folder(parent_of(target))
                self._files.move(source, target)
                lock.renew()
            self._publish(sources)
        self._clear(folder for folder, _ in expected.values())

    def _adopt(self, definition: Definition) -> None:
        self.definition, self.spec, self.storage = (
            definition,
            definition.spec,
            definition.storage,
        )
        self.schema = StructType.fromDDL(self.spec.columns)
        self.path = f"{self.home}/{self.storage.folder}".rstrip("/")
        self.layout = Layout(self._files, self.path, self.spec.partition)
        self._published: dict[Partition, str] = {}

    def _stored_definition(self) -> Definition:
        return Definition.load(self._files, self.home) or self.definition

    def _stream(
        self, path_glob: str, file_prefix: str, batch_bytes: int | None
    ) -> DataFrame:
        data_schema = StructType(
            [field for field in self.schema if field.name != self.spec.partition]
        )
        reader = file_stream(self.spark, data_schema, batch_bytes).option(
            "pathGlobFilter", f"{file_prefix}*"
        )
        return reader.format(self.storage.format).load(path_glob)

    def _write(
        self, df: DataFrame, folder: str, file_prefix: str, rows_per_file: int
    ) -> None:
        input_cols = {name.lower() for name in df.columns}
        columns = [
            col(f.name) if f.name.lower() in input_cols else lit(None).cast(f.dataType)
            for f in self.schema
        ]
        options = {
            "mapreduce.output.basename": f"{file_prefix}-{_RUN}",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
            "maxRecordsPerFile": rows_per_file,
        }
        writer = (
            df.select(columns)
            .toDF(*self.schema.names)
            .write.format(self.storage.format)
            .options(**options)
        )
        if self.spec.partition:
            writer.partitionBy(self.spec.partition).save(folder)
        else:
            writer.save(f"{folder}/{self.layout.name(None)}")

    def _stage(
        self, label: str | None, write_fn: Callable[[str], None]
    ) -> tuple[str, bool]:
        """Stage a write unless this label is already staged. Return its directory and whether this call created it."""
        if self._stored_definition() != self.definition:
            self.register()
        attempt_dir = f"{self.home}/_staging/attempts/{uuid.uuid4().hex}"
        staged_dir = (
            f"{self.home}/_staging/{label}" if label else f"{attempt_dir}-complete"
        )
        if self._files.exists(staged_dir):
            return staged_dir, False
        try:
            write_fn(attempt_dir)
            self._files.move(attempt_dir, staged_dir)
        except Exception:
            self._files.remove(attempt_dir)
            raise
        # A label's directory marks its write as done even when empty, so keep it until the next label is staged.
        if label and self._last_labelled not in (None, staged_dir):
            self._files.remove(self._last_labelled)
        self._last_labelled = staged_dir if label else self._last_labelled
        return staged_dir, True

    def _give_up(self, staged_dir: str, owns_staged_dir: bool) -> NoReturn:
        if owns_staged_dir:
            self._files.remove(staged_dir)
        raise ConcurrentWriteError(
            f"{self.name} changed during the write; run it again"
        )

    def _publish(self, partitions: Iterable[Partition]) -> None:
        """Update the catalog with the current locations of the given partitions."""
        folders = {
            partition: self.layout.current(partition) for partition in partitions
        }
        changed = dict(folders.items() - self._published.items())
        if changed and self.spec.partition:
            catalog.add_partitions(self.spark, self.name, self.spec.partition, changed)
        for partition, folder in changed.items():
            if folder != self.layout.first(partition):
                catalog.set_location(
                    self.spark, self.name, self.spec.partition, partition, folder
                )
        self._published |= changed
        self.spark.catalog.refreshTable(self.name)

    def _clear(self, replaced_folders: Iterable[str]) -> None:
        """Schedule this run's replaced files for deletion and delete those past their grace period (see `Storage`)."""
        for folder in replaced_folders:
            run_files = self._files.glob(
                folder, f"{REWRITTEN if self.storage.followable else ANY_KIND}-{_RUN}-*"
            )
            for path in (
                [folder]
                if len(run_files) == self._files.count(folder, f"{ANY_KIND}*")
                else run_files
            ):
                self._files.remove_at_exit(path)
                self._replaced.append(
                    (time.monotonic() + self.storage.grace_seconds, path)
                )
        while self._replaced and self._replaced[0][0] <= time.monotonic():
            self._files.remove(self._replaced.popleft()[1])
