"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.llm.columns import sanitize_text, with_struct_fields
from gustline.storage.files import FileSystem
from gustline.storage.scratch import scratch_folder

# Approximate amount of text a task processes at a time. A single longer text is not split.
SLICE_BYTES = 4 * 1024**2

# A task's output: one Arrow-convertible sequence per column of its schema.
Columns = Sequence[Sequence]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        package_dir = Path(__file__).parents[1]
        # If the library runs from an archive, it was submitted with the job and the executors already have it.
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(source.relative_to(package_dir.parent)), source.read_bytes()
                    )
            path = f"{scratch_folder(spark, 'library')}/{package_dir.name}_tasks.zip"
            FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)


def _prepare_arrow_task(df: DataFrame, ddl: str) -> tuple[StructType, pa.Schema]:
    spark = df.sparkSession
    _ship_library(spark)
    # The JVM and the worker each hold several copies of a batch, so Spark's default uses hundreds of MB per core.
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of `texts`, each exceeding `target_bytes` by at most the size of its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end]


def with_text_fields(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    text_col: Column | str = "text",
    portion_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns `func` returns for each slice of texts, without a shuffle. Null texts are treated as empty."""
    schema, arrow_schema = _prepare_arrow_task(df, ddl)

    def text_fields(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(func(chunk)), schema=arrow_schema)
            for chunk in slice_by_bytes(texts, portion_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in each filter on its result.
    return with_struct_fields(
        df, arrow_udf(text_fields, schema).asNondeterministic()(sanitize_text(text_col))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition and return the rows it yields."""
    schema, arrow_schema = _prepare_arrow_task(df, ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each group. The caller must ensure that groups are small."""
    schema, arrow_schema = _prepare_arrow_task(df, ddl)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)
