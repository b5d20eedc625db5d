"""Register data directories as tables in the Spark catalog. All statements are idempotent."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from gustline.storage.definition import Definition


def _sql_literal(value: str | None) -> str:
    if value is None:
        return "null"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create a database if it does not exist, with `folder` as the location for managed tables."""
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(folder)}"
        )


def _describe_table(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def _missing_columns(metadata: dict, definition: Definition) -> list[StructField]:
    existing_columns = {column["name"] for column in metadata["columns"]}
    return [
        field
        for field in StructType.fromDDL(definition.spec.columns)
        if field.name not in existing_columns
    ]


def create_table(
    spark: SparkSession, table: str, definition: Definition, folder: str
) -> None:
    """Create an external table located at `folder`."""
    spec = definition.spec
    file_format = definition.storage.format
    statement = f"CREATE TABLE IF NOT EXISTS {table} ({spec.columns}) USING {file_format} LOCATION {_sql_literal(folder)}"
    spark.sql(
        f"{statement} PARTITIONED BY ({spec.partition})"
        if spec.partition
        else statement
    )


def is_up_to_date(
    spark: SparkSession, table: str, definition: Definition, home: str
) -> bool:
    """Return whether an existing table has the definition's format and columns. Raises if it is outside `home`."""
    metadata = _describe_table(spark, table)
    if not f"{metadata.get('location', '')}/".startswith(f"{home}/"):
        raise ValueError(
            f"cannot register {home}: the name {table} belongs to another table"
        )
    return metadata["provider"] == definition.storage.format and not _missing_columns(
        metadata, definition
    )


def update_table(
    spark: SparkSession, table: str, definition: Definition, folder: str
) -> None:
    """Add missing columns to an existing table, or recreate it at `folder` if its format has changed."""
    metadata = _describe_table(spark, table)
    if metadata["provider"] != definition.storage.format:
        drop_table(spark, table)
        create_table(spark, table, definition, folder)
    elif missing := _missing_columns(metadata, definition):
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({StructType(missing).toDDL()})")


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog without deleting its files."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def add_partitions(
    spark: SparkSession, table: str, column: str, folders: Mapping[str | None, str]
) -> None:
    """Register any missing partitions. `folders` maps partition values to their locations."""
    specs = (
        f"PARTITION ({column} = {_sql_literal(value)}) LOCATION {_sql_literal(path)}"
        for value, path in folders.items()
    )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")


def set_location(
    spark: SparkSession, table: str, column: str | None, value: str | None, folder: str
) -> None:
    """Atomically set the location of a partition or an unpartitioned table."""
    partition_clause = f"PARTITION ({column} = {_sql_literal(value)})" if column else ""
    spark.sql(
        f"ALTER TABLE {table} {partition_clause} SET LOCATION {_sql_literal(folder)}"
    )
