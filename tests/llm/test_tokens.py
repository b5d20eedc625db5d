"""Tests for token counting and sequence packing against the tokenizer library's full-text encoding."""

import random
import struct
import zlib
from collections import defaultdict
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gustline.llm import queries, tokenizing
from gustline.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from gustline.llm.token_counts import count_tokens
from gustline.storage.scratch import materialize
from tests.llm.corpus import documents, get_physical_plan, read_corpus_table
from tests.support import assert_same_rows, create_df, collect_rows

TEXT_FRAGMENTS = [*"aBé'stİΣς1٣.<|\u0301\u00a0\u2003\x85\x1c\x00😀中 \t\n\x0b\x0c\r"]
TEXT_FRAGMENTS += ["the", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]


def edge_case_rows():
    rng = random.Random(1)
    texts = [None, "", " \n", "x" * 20_000, "many words " * 30_000]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(600)
    ]
    return [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (7, "an id twice"),
        (7, "an id twice"),
    ]


def encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*encode(tokenizer, text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validated_sequence_lengths(packed_df, capacity):
    """Return the length of each sequence, asserting that it has no gaps and does not exceed `capacity`."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == lengths[sequence_id] and offset + length <= capacity
        lengths[sequence_id] += length
    return list(lengths.values())


def test_token_counts_query_matches_tokenizer(spark, corpus_dir, production_tokenizer):
    rows = read_corpus_table(corpus_dir, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(encode(production_tokenizer, text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.token_counts(spark, corpus_dir),
        [(*row, row[2] > 2048) for row in counts],
    )


@pytest.mark.parametrize("common_bytes", [0, 600])
def test_edge_case_counts_match_tokenizer_on_both_join_paths(
    spark, tokenizer_path, common_bytes
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = edge_case_rows()
    expected = [
        (doc_id, len((text or "").encode()), len(encode(tokenizer, text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), tokenizer_path, common_bytes), expected
    )


def test_cache_eviction_does_not_change_token_ids(production_tokenizer):
    bulk_tokenizer = tokenizing.BulkTokenizer(production_tokenizer.to_str())
    with mock.patch.object(tokenizing, "_MEMORY_BYTES", 300):
        for _, text in edge_case_rows()[5:200]:
            assert bulk_tokenizer.ids(pa.array([text])).values.to_pylist() == encode(
                production_tokenizer, text
            )


def test_packing_query_wastes_under_one_percent_of_capacity(
    spark, corpus_dir, production_tokenizer
):
    packed_df = queries.packed_pieces(spark, corpus_dir)
    chunks = expected_chunks(
        production_tokenizer,
        read_corpus_table(corpus_dir, "documents", "doc_id", "text"),
        4096,
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks],
    )
    lengths = validated_sequence_lengths(packed_df, 4096)
    assert sum(lengths) > 0.99 * 4096 * len(
        lengths
    ) and "Exchange" not in get_physical_plan(packed_df)


def test_edge_case_texts_round_trip_through_packing(spark, tokenizer_path):
    rows = edge_case_rows()
    docs = materialize(documents(spark, rows), "documents")
    packed_df = pack_documents(
        docs, tokenizer_path, end_id=1, capacity=16, open_bins=4, stream_bytes=1000
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        expected_chunks(Tokenizer.from_file(tokenizer_path), rows, 16),
    )
    assert len(validated_sequence_lengths(packed_df, 16)) > 1000
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, ids in collect_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_small_partitions_are_packed_together(spark):
    docs = spark.range(0, 100, 1, 50).selectExpr("id AS doc_id", "'one word' AS text")
    assert validated_sequence_lengths(
        pack_documents(docs, queries.default_tokenizer(), 1), 4096
    ) == [300]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_packer_matches_list_based_best_fit(sizes, max_open_bins):
    packer, bin_loads = BestFitPacker(20, max_open_bins), []
    for size in sizes:
        load = max((load for load in bin_loads if load + size <= 20), default=0)
        if load or (len(bin_loads) == max_open_bins and size < 20):
            bin_loads.remove(load or max(bin_loads))
        bin_loads += [load + size] * (load + size < 20)
        assert packer.place(size)[1] == load


def test_rejects_chunk_larger_than_capacity():
    with pytest.raises(ValueError):
        BestFitPacker(8, 2).place(9)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    docs = create_df(spark, rows, "doc_id bigint, text string")
    path = queries.default_tokenizer()
    assert collect_rows(count_tokens(docs, path)) == [(1, 0, 0)] * len(rows)
    assert validated_sequence_lengths(pack_documents(docs, path, 1), 4096) == [1] * len(
        rows
    )
