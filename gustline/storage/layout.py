"""Directory layout of a table.

    turbine_raw/date=2025-07-09/                        a partition's data files
    turbine_raw/_versions/date=2025-07-09/0000000001/   its files after a rewrite; the latest version is current
    turbine_raw/_staging/                               uncommitted writes, invisible to readers

The directory structure alone determines a table's contents, so any catalog can be rebuilt from it.
"""

from gustline.storage.files import FileSystem, glob_escape, basename

# A partition value as a string. An unpartitioned table has a single partition, None.
Partition = str | None

# Data file name prefixes.
APPENDED = "part"
REWRITTEN = "rewritten"
ANY_KIND = f"{{{APPENDED},{REWRITTEN}}}"

_NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Layout:
    """Directory layout of the table at `path`, partitioned by `partition_col`."""

    def __init__(self, fs: FileSystem, path: str, partition_col: str | None):
        self._files = fs
        self._path = path
        self._column = partition_col

    def name(self, partition: Partition) -> str:
        """Return a partition's directory name."""
        return (
            f"{self._column}={_NULL_VALUE if partition is None else partition}"
            if self._column
            else "rows"
        )

    def partitions(self, folder: str | None = None) -> list[Partition]:
        """List the partitions in the table, or in the given staging directory."""
        names = self._files.names(
            folder or self._path, f"{{{self.name('*')},_versions/*}}"
        )
        values = sorted({name.partition("=")[2] for name in names})
        return [None if value in ("", _NULL_VALUE) else value for value in values]

    def staged(self, folder: str) -> dict[Partition, str]:
        """Map each partition in a staging directory to its path."""
        return {
            partition: f"{folder}/{self.name(partition)}"
            for partition in self.partitions(folder)
        }

    def first(self, partition: Partition) -> str:
        """Return a partition's initial directory, used until its first rewrite."""
        return f"{self._path}/{self.name(partition)}"

    def current(self, partition: Partition) -> str:
        """Return the directory of a partition's current version."""
        return [self.first(partition), *self._versions(partition)][-1]

    def next(self, partition: Partition) -> str:
        """Return the unused path for a partition's next version."""
        versions = self._versions(partition)
        if not versions and not self._files.exists(self.first(partition)):
            return self.first(partition)
        next_version = int(basename(versions[-1])) + 1 if versions else 1
        return f"{self._path}/_versions/{self.name(partition)}/{next_version:010d}"

    def superseded(self) -> list[str]:
        """List directories superseded by rewrites. They can be deleted once no query or stream needs them."""
        version_dirs = (
            [self.first(partition), *self._versions(partition)]
            for partition in self.partitions()
        )
        return [
            path
            for *old_dirs, _ in version_dirs
            for path in old_dirs
            if self._files.exists(path)
        ]

    def all_folders(self) -> str:
        """Return a glob pattern matching both current and superseded directories."""
        return f"{glob_escape(self._path)}/{{{self.name('*')},_versions/*/*}}"

    def current_folders(self) -> str:
        """Return a glob pattern matching only the current directories."""
        subdirs = (
            self.current(partition).removeprefix(f"{self._path}/")
            for partition in self.partitions() or [None]
        )
        return f"{glob_escape(self._path)}/{{{','.join(subdirs)}}}"

    def count_files(self, partition: Partition, prefix: str = ANY_KIND) -> int:
        """Count a partition's current data files, optionally only the `APPENDED` or `REWRITTEN` ones."""
        return self._files.count(self.current(partition), f"{prefix}*")

    def _versions(self, partition: Partition) -> list[str]:
        return self._files.glob(f"{self._path}/_versions/{self.name(partition)}", "*")
