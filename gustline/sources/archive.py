"""Archived tables: a folder with one Parquet file or directory `NAME.parquet` per table in `INPUT_TABLES`."""

from pyspark.sql import DataFrame, SparkSession

from gustline.schemas import INPUT_TABLES
from gustline.storage.files import (
    FileSystem,
    file_stream,
    glob_escape,
    basename,
    parent_of,
)

# Archives use lowercase column names; the library uses the payloads' camelCase names.
PAYLOAD_SPELLING = {"deviceid": "deviceId", "devicetype": "deviceType"}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in the archive."""
    return f"{str(folder).rstrip('/')}/{table_name}.parquet"


def read_archived(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an archived table with its declared schema to avoid a schema inference job."""
    df = spark.read.schema(INPUT_TABLES[table_name]).parquet(
        table_path(folder, table_name)
    )
    return df.withColumnsRenamed(PAYLOAD_SPELLING)


def stream_archived(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream an archived table's existing and new files; `batch_bytes` is passed to `file_stream`."""
    path = table_path(folder, table_name)
    if FileSystem(spark, path).is_file(path):
        # The streaming file source accepts only directories and globs, so use a glob matching just this file.
        path = f"{glob_escape(parent_of(path))}/{{{basename(path)}}}"
    return (
        file_stream(spark, INPUT_TABLES[table_name], batch_bytes)
        .parquet(path)
        .withColumnsRenamed(PAYLOAD_SPELLING)
    )
