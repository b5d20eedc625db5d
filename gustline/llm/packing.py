"""Pack documents into training sequences with bounded-space online best-fit bin packing (Csirik and Johnson, 2001).

Only documents longer than a sequence are split. Each task tokenizes and packs its own partition in a single
pass with a fixed number of open sequences, so there is no shuffle and memory use is independent of corpus size.
Token ids are serialized as little-endian unsigned 32-bit integers.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
)

from gustline.llm.columns import sanitize_text
from gustline.llm.tasks import Columns, map_batches, slice_by_bytes
from gustline.llm.tokenizing import (
    TOKENIZING_BYTES,
    read_tokenizer_definition,
    worker_tokenizer,
)

SEQUENCE_TOKENS = 4096
MAX_OPEN_BINS = 1024

# Each partition ends with a partially filled sequence, so small partitions are coalesced to this many bytes of text.
STREAM_BYTES = 8 * 1024**2

_ID_TYPE = np.dtype("<u4")


class _Chunk(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class BestFitPacker:
    """Places each item in the fullest open bin that fits it. Closes the fullest bin if a new one exceeds the limit."""

    def __init__(self, capacity: int, open_bins: int):
        self._capacity, self._limit = capacity, open_bins
        # Bitmask: bit f is set if an open bin has exactly f tokens of free space.
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_made = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"a piece of {size} tokens cannot go into a sequence of {self._capacity}"
            )
        if fit_mask := self._free_spaces >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._n_open == self._limit and size < self._capacity:
                self._take(_lowest_set_bit(self._free_spaces))
            free_space, bin_id = self._capacity, self._n_made
            self._n_made += 1
        if free_space > size:
            self._bins_by_space[free_space - size].append(bin_id)
            self._free_spaces |= 1 << (free_space - size)
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._n_open -= 1
        return bins.pop()


def _tokenize_into_chunks(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int
) -> Iterator[_Chunk]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in slice_by_bytes(batch["text"], TOKENIZING_BYTES):
            tokens = worker_tokenizer(definition).ids(texts)
            for doc_tokens, doc_id in zip(
                np.split(tokens.values.to_numpy(), tokens.bounds[1:-1]), doc_ids
            ):
                token_ids = np.append(doc_tokens, end_id).astype(_ID_TYPE)
                for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
                    chunk_tokens = token_ids[start : start + capacity]
                    yield _Chunk(
                        doc_id,
                        chunk_index,
                        start,
                        len(chunk_tokens),
                        chunk_tokens.tobytes(),
                    )


def _pack_stream(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    end_id: int,
    capacity: int,
    open_bins: int,
) -> Iterator[Columns]:
    chunks = _tokenize_into_chunks(batches, definition, end_id, capacity)
    packer = BestFitPacker(capacity, open_bins)
    partition_id = TaskContext.get().partitionId()
    while chunk_batch := sorted(
        islice(chunks, open_bins), key=lambda chunk: -chunk.length
    ):
        bin_ids, offsets = zip(
            *(packer.place(chunk.length) for chunk in chunk_batch), strict=True
        )
        yield *zip(*chunk_batch, strict=True), [
            partition_id << 32 | bin_id for bin_id in bin_ids
        ], offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    stream_bytes: int = STREAM_BYTES,
) -> DataFrame:
    """Tokenize each row's `text`, append `end_id`, split into chunks of at most `capacity`, and pack into sequences.

    Returns one row per chunk: `doc_id`, `piece` (the chunk index), `start` (its token offset in the document),
    `length`, `ids`, `sequence_id`, and `offset` (its position in the sequence; chunks are contiguous from 0).

    Chunks are packed in batches of `open_bins`, longest first with ties broken by row order, so that short
    chunks fill the gaps. The result therefore depends on row order: pass a stored table, so that retried tasks
    read the same rows.

    A null or empty text yields only `end_id`. Each row is a separate document, even with a null or duplicate id.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    n_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    settings = {"end_id": end_id, "capacity": capacity, "open_bins": open_bins}
    return map_batches(
        texts.coalesce(max(n_bytes // stream_bytes, 1)),
        partial(
            _pack_stream,
            definition=read_tokenizer_definition(tokenizer_path),
            **settings,
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence: `ids`, `n_tokens`, and chunk `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id")))
    return packed_chunks.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("n_tokens"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )
