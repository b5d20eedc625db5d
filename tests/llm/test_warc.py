"""Tests that WARC archives round-trip and that deduplication preserves every payload."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark import TaskContext

from gustline.llm import queries, warc
from gustline.llm.warc_records import read_records, build_response_record
from tests.llm.corpus import read_corpus_table, add_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

DDL = "page_id bigint, url string, html string"
DATE = "2025-01-01T00:00:00Z"

# The fifth page and the sixth URL are crafted to look like WARC syntax.
PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (9, "http://a.example/9", "<p>same</p>"),
    (-4, None, None),
    (2, "", ""),
    (3, "http://a.example/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀"),
    (5, "http://a.example/\r\nWARC-Type: revisit", "é" * 3_000_000),
    (None, "http://a.example/none", "<p>same</p>"),
    (7, "http://a.example/7", "twice"),
    (7, "http://a.example/7", "twice"),
]


def expected_records(pages):
    records, seen = [], {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, -(page[0] or 0))
    ):
        payload = (html or "").encode()
        type_and_target = (
            ("revisit", seen[payload]) if payload in seen else ("response", None)
        )
        seen.setdefault(payload, page_id)
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_target,
            )
        )
    return records


def test_query_keeps_highest_page_id_per_payload(spark, corpus_dir, tmp_path):
    pages = PAGES + [
        (n + 10, *page)
        for n, page in enumerate(read_corpus_table(corpus_dir, "pages", "url", "html"))
    ]
    pages += [(1000 + n, "http://hot.example/", "hot") for n in range(500)]
    add_conflicting_columns(create_df(spark, pages, DDL)).repartition(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        queries.warc_revisits(spark, str(tmp_path)), expected_records(pages)
    )


def test_deduplicating_twice_preserves_all_payloads(spark, tmp_path):
    raw_dir, first_pass_dir, second_pass_dir = (
        str(tmp_path / name) for name in ("crawl [1] 50%", "once", "twice")
    )
    assert warc.write_archives(
        create_df(spark, PAGES, DDL).coalesce(1), raw_dir, file_bytes=700
    ) == len(PAGES)
    assert len(list(Path(raw_dir).glob("*.warc.gz"))) > 2
    assert warc.deduplicate_archives(spark, raw_dir, first_pass_dir, min_bytes=6) == 2
    assert warc.deduplicate_archives(spark, first_pass_dir, second_pass_dir) == 4
    records = warc.resolve_revisits(warc.read_archives(spark, second_pass_dir))
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert_same_rows(records.select("page_id", "payload"), payloads)

    response_ids = {
        record_id
        for (record_id,) in collect_rows(
            records.filter("record_type = 'response'").select("record_id")
        )
    }
    assert {
        target
        for (target,) in collect_rows(records.select("refers_to_record").dropna())
    } <= response_ids
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(second_pass_dir).glob("*.warc.gz")
    )
    assert (
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and content.count(b"<p>same</p>") == 1
    )
    assert content.count(b"WARC-Refers-To-Target-URI: http://a.example/9\r\n") == 2


def test_failed_task_attempt_leaves_no_partial_output(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("staged failure")

    pages = create_df(
        spark, [(n, "http://a.example/", f"page {n}") for n in range(50)], DDL
    ).coalesce(2)
    warc.write_archives(
        pages.mapInArrow(fail_first_attempt, DDL),
        str(tmp_path / "crawl"),
        file_bytes=1000,
    )
    assert_same_rows(
        warc.read_archives(spark, str(tmp_path / "crawl")).select("page_id"),
        [(n,) for n in range(50)],
    )
    assert not (tmp_path / "crawl" / "_drafts").exists()


def test_empty_input_returns_no_records(spark, tmp_path):
    create_df(spark, [], DDL).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.warc_revisits(spark, str(tmp_path)).collect() == []


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with pytest.raises(FileExistsError):
        warc.write_archives(create_df(spark, PAGES[:1], DDL), str(tmp_path))


def test_corrupt_files_raise_value_error():
    member = build_response_record(1, "http://a.example/", DATE, b"payload")
    assert [record.payload for record in read_records(io.BytesIO(3 * member))] == 3 * [
        b"payload"
    ]
    for corrupt_data in (
        member[:-5],
        gzip.compress(b"no record"),
        gzip.compress(2 * gzip.decompress(member)),
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupt_data)))
