"""Shared test helpers for comparing results and building messages and archives."""

import datetime
import json
import math
import struct
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.schemas import INPUT_TABLES
from gustline.sources.inputs import read_table, stream_table
from gustline.storage.lake import Lake

DAY = 86_400
BASE_TIME = datetime.datetime(2025, 7, 9)


def time_at(seconds: float) -> datetime.datetime:
    """Return the naive UTC timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + datetime.timedelta(seconds=seconds)


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the session and system time zones."""
    return _arrow_to_tuples(df.toArrow())


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else side, key=_sort_key
        )
        for side in (actual, expected)
    )
    for got, want in zip(actual, expected, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an archive and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in (name for name in INPUT_TABLES if name in sql):
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql).to_arrow_table()
    return result.column_names, _arrow_to_tuples(result)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def _create_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, treating naive timestamps as UTC."""
    return spark.createDataFrame(_create_arrow_table(rows, ddl))


class Archive:
    """A directory of input tables that tests append files to, simulating a hub's capture output."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.path = spark, str(folder)
        for name in INPUT_TABLES:
            Path(folder, f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, rows: Iterable[Sequence]) -> None:
        table_dir = Path(self.path, f"{name}.parquet")
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            _create_arrow_table(rows, INPUT_TABLES[name]), table_dir / f"_{file_index}"
        )
        (table_dir / f"_{file_index}").rename(table_dir / f"{file_index}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.path, name)


def with_new_catalog(lake: Lake) -> Lake:
    """Return a lake with the same storage root and a new database that has no registered tables."""
    return replace(lake, database=f"test_{uuid.uuid4().hex}")


def get_data_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a local directory."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder.removeprefix("file:")).rglob("*.parquet")
    }


def inject_failure(
    target_class: type, method_name: str, after: int = 0
) -> AbstractContextManager:
    """Return a context manager that patches a method to raise `OSError` on all but its first `after` calls."""
    original = getattr(target_class, method_name)
    call_counter = count()

    def maybe_fail(*args, **kwargs):
        if next(call_counter) >= after:
            raise OSError("staged failure")
        return original(*args, **kwargs)

    return mock.patch.object(target_class, method_name, maybe_fail)


def payload(device: str | None, seconds: float, **signals: object) -> bytes:
    """Build a device's JSON telemetry payload."""
    return json.dumps(
        {
            "timestamp": f"{time_at(seconds):%Y-%m-%d %H:%M:%S}",
            "deviceId": device,
            **signals,
        }
    ).encode()


def encode_amqp_timestamp(timestamp: datetime.datetime) -> bytes:
    """Encode a timestamp in the AMQP format that the hub uses in message headers."""
    return b"\x83" + struct.pack(
        ">Q", round(timestamp.replace(tzinfo=datetime.UTC).timestamp() * 1000)
    )


def kafka_message(
    offset: int, seconds: float, value: bytes | None, **headers: bytes
) -> tuple:
    """Build a `kafka_messages` row in partition 0."""
    return (
        0,
        offset,
        time_at(seconds),
        "gw",
        value,
        [{"key": key, "value": data} for key, data in headers.items()],
    )


def turbine_row(
    device: str | None,
    seconds: float | None,
    rpm: float | None = 8.0,
    angle: float | None = 7.0,
) -> tuple:
    """Build a `turbine_history` row."""
    timestamp = None if seconds is None else time_at(seconds)
    return timestamp and timestamp.date(), timestamp, device, rpm, angle
