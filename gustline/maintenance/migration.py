"""Migrate a table to another file format while keeping its name."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from gustline.storage import catalog
from gustline.storage.definition import Definition
from gustline.storage.files import FileSystem
from gustline.storage.lake import Lake
from gustline.storage.layout import ANY_KIND
from gustline.storage.lock import ConcurrentWriteError
from gustline.storage.merge import overwrite
from gustline.storage.table import Table


def fingerprint(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes, used to compare two tables without shuffling either."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first()


def migrate(lake: Lake, name: str, file_format: str) -> Table:
    """Copy a table to a format that Spark can write, validate the copy, then point the table name at it.

    The source is untouched until cutover, so an interrupted migration can be rerun. A concurrent write also requires
    a rerun. Active writers switch to the new format on their next write. The old files are not deleted.
    Let downstream consumers catch up first and restart them afterwards: they see only rows appended after cutover.
    """
    source = lake.find(name)
    if source.storage.format == file_format:
        return source
    filesystem = FileSystem(lake.spark, source.home)
    snapshot = source.contents()
    source.register()
    storage = replace(
        source.storage,
        format=file_format,
        folder=f"_{file_format}_{source.definition.number + 1}",
    )
    target_definition = Definition(source.spec, replace(storage, folder=""))
    target = Table(
        lake.spark,
        target_definition,
        f"{source.name}{storage.folder}",
        f"{source.home}/{storage.folder}",
    )
    filesystem.make_folder(target.home)
    target.register()
    overwrite(target, source.read())
    fingerprints_match = fingerprint(target.read()) == fingerprint(source.read())
    catalog.drop_table(lake.spark, target.name)

    with source.lock():
        if source.contents() != snapshot or filesystem.count(
            source.home, f"_staging/*/*/{ANY_KIND}*"
        ):
            raise ConcurrentWriteError(
                f"{source.name} changed during the move or has an unfinished write"
            )
        if not fingerprints_match:
            raise ValueError(
                f"the format {file_format} does not keep all values of {source.name}, which stays as it is"
            )
        source.definition._replace(storage=storage).store_as_next(
            filesystem, source.home
        )
    return lake.find(name)
