"""Data lake layout: one root directory for tables and checkpoints, and one database to register the tables in."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline.storage.catalog import create_database
from gustline.storage.definition import FIRST_DEFINITION, Definition, Storage, TableSpec
from gustline.storage.files import FileSystem, glob_escape, basename, parent_of
from gustline.storage.scratch import scratch_folder
from gustline.storage.table import Table


@dataclass(frozen=True)
class Lake:
    """A lake with tables in `ROOT/LAYER/NAME`, registered as `DATABASE.NAME`, and checkpoints in `ROOT/checkpoints`.

    `storage` applies only to new tables; existing tables keep their own settings.
    """

    spark: SparkSession
    root: str
    database: str = "default"
    storage: Storage = Storage()

    @classmethod
    def temporary(
        cls, spark: SparkSession, prefix: str, storage: Storage = Storage()
    ) -> "Lake":
        """Create a lake in scratch space, with its own database so that it never shadows a permanent table."""
        root = scratch_folder(spark, prefix)
        return cls(spark, root, basename(root), storage)

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.path("checkpoints", stream_name)

    def table_name(self, spec: TableSpec) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{spec.name}"

    def create(self, spec: TableSpec) -> Table:
        """Return the table, creating it if needed so that it can be queried before any data arrives.

        Missing columns are added to an existing table and are null in its existing rows. This schema evolution
        lets jobs that write different additional columns share one table.
        """

        def is_outdated(definition: Definition) -> bool:
            return (
                not definition.number
                or definition.spec.widened(spec) != definition.spec
            )

        if is_outdated((table := self._table(spec)).definition):
            with table.lock():
                if is_outdated(current := self._table(spec).definition):
                    current._replace(spec=current.spec.widened(spec)).store_as_next(
                        self._files, table.home
                    )
        return self.open(spec)

    def open(self, spec: TableSpec) -> Table:
        """Register an existing directory as a table. Raises `FileNotFoundError` if the directory is missing."""
        table = self._table(spec)
        if table.spec.widened(spec) != table.spec:
            raise ValueError(f"{spec.name} lacks columns of {spec.columns}")
        # Dropping a database deletes its directory, so its location must not be the lake root.
        create_database(
            self.spark, self.database, self._files.qualified(self.path("managed"))
        )
        table.register()
        return table

    def open_all(self, pattern: str = "*") -> list[Table]:
        """Register and return the tables under the root whose names match `pattern` (all by default)."""
        table_dirs = map(
            parent_of, self._files.glob(self.path(), f"*/{pattern}/{FIRST_DEFINITION}")
        )
        return [
            self.open(Definition.load(self._files, table_dir).spec)
            for table_dir in table_dirs
        ]

    def find(self, name: str) -> Table:
        """Look up a table by name and register it using its stored definition."""
        if matches := self.open_all(glob_escape(name)):
            return matches[0]
        raise FileNotFoundError(f"there is no table {name} below {self.root}")

    def read(self, spec: TableSpec) -> DataFrame:
        """Refresh a registered table and read the columns in `spec`. Works while a stream is writing to it."""
        self.spark.catalog.refreshTable(self.table_name(spec))
        return self.spark.table(self.table_name(spec)).select(
            *StructType.fromDDL(spec.columns).names
        )

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    def _table(self, spec: TableSpec) -> Table:
        table_dir = self.path(spec.layer, spec.name)
        definition = Definition.load(self._files, table_dir) or Definition(
            spec, self.storage
        )
        return Table(self.spark, definition, self.table_name(spec), table_dir)
