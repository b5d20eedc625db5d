"""Table schemas and storage settings. Definitions are stored alongside the data, so any catalog can be rebuilt."""

import json
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql.types import StructType

from gustline.storage.files import FileSystem

FIRST_DEFINITION = "_definition_0001.json"


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name, columns and partition column."""

    layer: str
    name: str
    columns: str
    partition: str | None = "date"

    def widened(self, other: Self) -> Self:
        """Return this spec with any new columns from `other`. Partitioning and shared column types must match."""
        if other == self:
            return self
        types, other_types = (
            {f.name: f.dataType for f in StructType.fromDDL(spec.columns)}
            for spec in (self, other)
        )
        if other.partition != self.partition or any(
            types.get(name, dtype) != dtype for name, dtype in other_types.items()
        ):
            raise ValueError(f"{self.name} was created with another definition: {self}")
        new_columns = (
            f"{name} {dtype.simpleString()}"
            for name, dtype in other_types.items()
            if name not in types
        )
        return replace(self, columns=", ".join([self.columns, *new_columns]))


@dataclass(frozen=True)
class Storage:
    """A table's Spark file `format` and its retention policy for files superseded by a rewrite.

    A run deletes superseded files that it wrote itself after `grace_seconds`, or on exit. A `followable` table
    retains appended files, because a streaming reader may not have processed them yet. `folder` is set when the
    format changes and gives the new data location relative to the table directory.
    """

    format: str = "parquet"
    followable: bool = True
    grace_seconds: int = 3600
    folder: str = ""


class Definition(NamedTuple):
    """A versioned table definition. The highest `number` is current; 0 means it has not been persisted."""

    spec: TableSpec
    storage: Storage
    number: int = 0

    @classmethod
    def load(cls, fs: FileSystem, table_dir: str) -> Self | None:
        """Load the latest definition from `table_dir`, or return None if there is none."""
        if not (definition_paths := fs.glob(table_dir, "_definition_*.json")):
            return None
        spec, storage = json.loads(fs.read_text(definition_paths[-1]))
        return cls(TableSpec(**spec), Storage(**storage), len(definition_paths))

    def store_as_next(self, fs: FileSystem, table_dir: str) -> None:
        """Persist this definition as the next version. Raises `OSError` if another writer has already created it."""
        text = json.dumps([asdict(self.spec), asdict(self.storage)])
        fs.write_text(f"{table_dir}/_definition_{self.number + 1:04d}.json", text)
