"""Write, read and deduplicate web archives stored as folders of `.warc.gz` files.

Deduplication shuffles only headers, never payloads: one task streams each file, copies its records byte for byte,
and replaces each duplicate payload with a revisit record.

Executors open the files through Arrow, so the folders must be on a shared file system that Spark and Arrow
access with the same URI scheme, such as `hdfs:`, `s3:`, `gs:` or a mounted `file:`.
"""

import datetime
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from gustline.llm.columns import sanitize_text
from gustline.llm.tasks import SLICE_BYTES, Columns, map_batches
from gustline.llm.warc_records import (
    PAGE_ID_FIELD,
    RESPONSE,
    REVISIT,
    Record,
    build_warcinfo_record,
    read_records,
    build_response_record,
    build_revisit_record,
    sha1_base32,
)
from gustline.operators.joins import join_summary
from gustline.storage.files import FileSystem, glob_escape, basename
from gustline.storage.scratch import materialize, materialize_and_measure

FILE_BYTES = 1024**3

_STAGING_DIR = "_drafts"
_STAGED_FILE_DDL = "draft string, name string, n_records bigint"
_RECORD_DDL = (
    "file string, offset bigint, record_type string, record_id string, page_id bigint, url string, date string, "
    "refers_to_record string, payload_digest string, payload_bytes bigint, payload binary"
)


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(url, safe="/:@"))


def _format_warc_date(timestamp: datetime.datetime | None = None) -> str:
    return f"{(timestamp or datetime.datetime.now(datetime.UTC)).astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"


def _iter_file_records(file: str) -> Iterator[tuple[int, Record]]:
    """Yield the byte offset and record for each record in a file."""
    filesystem, path = _resolve_filesystem(file)
    offset = 0
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for record in read_records(stream):
            yield offset, record
            offset += len(record.member)


def _write_staged_file(
    folder: str, name: str, members: Iterable[bytes], byte_limit: float = float("inf")
) -> Columns:
    """Write gzip members to a staging file unique to this task attempt, stopping once `byte_limit` is reached."""
    staged_name = uuid.uuid4().hex
    filesystem, path = _resolve_filesystem(f"{folder}/{_STAGING_DIR}/{staged_name}")
    n_records = n_bytes = 0
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        stream.write(build_warcinfo_record(name, _format_warc_date()))
        for member in members:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
            if n_bytes >= byte_limit:
                break
    return [staged_name], [name], [n_records]


def _commit_staged_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[Columns]:
    filesystem, path = _resolve_filesystem(folder)
    for batch in batches:
        for entry in batch.to_pylist():
            # On a task retry, some files may already have been moved.
            if (
                filesystem.get_file_info(f"{path}/{entry['name']}").type
                == fs.FileType.NotFound
            ):
                filesystem.move(
                    f"{path}/{_STAGING_DIR}/{entry['draft']}", f"{path}/{entry['name']}"
                )
        yield [batch["n_records"]]


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the staging directory in a new or empty folder and return the folder's qualified path."""
    filesystem = FileSystem(spark, folder)
    if filesystem.count(folder, "*"):
        raise FileExistsError(
            f"archives need a new or empty folder, which {folder} is not"
        )
    filesystem.make_folder(f"{folder}/{_STAGING_DIR}")
    return filesystem.qualified(folder)


def _commit(staged_files: DataFrame, folder: str) -> int:
    """Commit the files from the one attempt Spark accepted for each task and return the total record count."""
    manifest = materialize(staged_files, "drafts")
    committed = map_batches(
        manifest, partial(_commit_staged_files, folder=folder), "n_records bigint"
    )
    n_records = committed.agg(F.sum("n_records")).first()[0] or 0
    filesystem = FileSystem(staged_files.sparkSession, folder)
    filesystem.remove(f"{folder}/{_STAGING_DIR}")
    filesystem.write_text(f"{folder}/_SUCCESS", "")
    return n_records


def _stage_pages(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    members = (
        build_response_record(page_id.as_py(), url.as_py(), date, payload.as_py())
        for batch in batches
        for page_id, url, payload in zip(*batch.columns, strict=True)
    )
    for file_index, first_member in zip(count(), members):
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        yield _write_staged_file(
            folder, name, chain([first_member], members), file_bytes
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Write one response record per (`page_id`, `url`, `html`) row to a new folder and return the record count.

    Files roll over once they reach `file_bytes`, and `_SUCCESS` marks a complete folder. The payload is the UTF-8
    encoded HTML, or empty if it is null. A null or empty URL becomes `about:blank`, and a null ID is omitted.
    Duplicate rows produce duplicate records, other columns are ignored, and empty input produces no archive files.
    """
    folder = _prepare_output_folder(pages.sparkSession, folder)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages.select(
        col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    stage_pages = partial(
        _stage_pages,
        folder=folder,
        date=_format_warc_date(captured_at),
        file_bytes=file_bytes,
    )
    return _commit(map_batches(df, stage_pages, _STAGED_FILE_DDL), folder)


def _record_to_row(file: str, offset: int, record: Record, payloads: bool) -> tuple:
    is_response = record.field("WARC-Type") == RESPONSE
    page_id = record.field(PAGE_ID_FIELD)
    header_digest = (record.field("WARC-Payload-Digest") or "").rpartition(":")[
        2
    ].upper() or None
    return (
        file,
        offset,
        record.field("WARC-Type"),
        record.field("WARC-Record-ID"),
        int(page_id) if page_id else None,
        *map(record.field, ("WARC-Target-URI", "WARC-Date", "WARC-Refers-To")),
        sha1_base32(record.payload) if is_response else header_digest,
        len(record.payload) if is_response else None,
        record.payload if is_response and payloads else None,
    )


def _scan_archives(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[Columns]:
    for file in (path for batch in batches for path in batch["file"].to_pylist()):
        captures = (
            entry
            for entry in _iter_file_records(file)
            if entry[1].field("WARC-Type") in (RESPONSE, REVISIT)
        )
        for _, chunk in groupby(captures, lambda entry: entry[0] // SLICE_BYTES):
            yield list(
                zip(
                    *(_record_to_row(file, *entry, payloads) for entry in chunk),
                    strict=True,
                )
            )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(glob_escape(folder))
    )
    return listing.select(col("path").alias("file"))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Return one row per response or revisit record in a folder, including its `file` and `offset`.

    A response's `payload_digest` is computed from its payload. A revisit has the digest from its header, the ID of
    its original in `refers_to_record`, and no payload. A corrupt file fails the job instead of dropping records.
    """
    return map_batches(
        _files(spark, folder), partial(_scan_archives, payloads=payloads), _RECORD_DDL
    )


def _rewrite_members(file: str, changes: Iterator[dict]) -> Iterator[bytes]:
    """Yield a file's members, substituting revisits per `changes` (sorted by offset, null-offset sentinel last)."""
    change = next(changes)
    for offset, record in _iter_file_records(file):
        if offset == change["offset"]:
            yield build_revisit_record(
                record, change["payload_digest"], change["original"]
            )
            change = next(changes)
        else:
            yield record.member


def _stage_deduplicated_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[Columns]:
    """Stage rewritten files, streaming their sorted changes because a file may consist entirely of duplicates."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for file, changes in groupby(rows, lambda row: row["file"]):
        yield _write_staged_file(
            folder, basename(file), _rewrite_members(file, changes)
        )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> int:
    """Copy archives to a new folder, deduplicating payloads, and return the number of revisit records created.

    Among responses sharing a payload of at least `min_bytes`, the one with the highest page ID is kept. Null IDs
    rank lowest, and ties go to the last record by file and offset. The other responses, and existing revisits of
    that payload, become revisits with new headers referencing it. All other records are copied unchanged.
    """
    target = _prepare_output_folder(spark, target)
    files = _files(spark, source)
    headers = materialize(read_archives(spark, source, payloads=False), "headers")
    originals = (
        headers.filter(
            (col("record_type") == RESPONSE) & (col("payload_bytes") >= min_bytes)
        )
        .groupBy("payload_digest")
        .agg(
            F.max(
                struct("page_id", "file", "offset", "record_id", "url", "date")
            ).alias("original")
        )
    )
    is_original = (col("file") == col("original.file")) & (
        col("offset") == col("original.offset")
    )
    matched = join_summary(
        headers.select("payload_digest", "file", "offset"),
        originals,
        ["payload_digest"],
    )
    changes, n_revisits = materialize_and_measure(
        matched.filter(~is_original), "revisits", F.count("*")
    )
    # A few rows trigger the rewrite of a whole file, so base the task count on the file count, not the data size.
    plans = changes.unionByName(files, allowMissingColumns=True).repartition(
        max(files.count(), 1), "file"
    )
    sorted_plans = plans.sortWithinPartitions("file", col("offset").asc_nulls_last())
    _commit(
        map_batches(
            sorted_plans,
            partial(_stage_deduplicated_files, folder=target),
            _STAGED_FILE_DDL,
        ),
        target,
    )
    return n_revisits


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate revisit rows from `read_archives` with their original's payload, size and page ID (`refers_to`).

    Revisits are joined on the payload digest. If several responses match, the highest page ID is used; if none
    match, all three columns are null. `refers_to` is null for responses.
    """
    records = materialize(records, "records")
    is_revisit = col("record_type") == REVISIT
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).drop("payload", "payload_bytes")
    content = struct(col("page_id").alias("refers_to"), "payload_bytes", "payload")
    originals = responses.groupBy("payload_digest").agg(F.max(content).alias("content"))
    referenced = originals.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    resolved = join_summary(
        revisits,
        referenced.select("payload_digest", "content.*"),
        ["payload_digest"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
