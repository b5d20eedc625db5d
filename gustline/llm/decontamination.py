"""Detect benchmark contamination in training documents with suffix arrays (based on Lee et al., 2022).

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. The corpus is read once and never shuffled. Items are sent to the tasks in
size-controlled blocks; a benchmark that spans several blocks takes one pass per block.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gustline.llm.columns import unique_column_name, sanitize_text
from gustline.llm.suffix_array import BOUNDARY, NO_WORD, SuffixArray
from gustline.llm.tasks import SLICE_BYTES, Columns, with_text_fields
from gustline.llm.words import tokenize_words, group_by_text
from gustline.storage.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 16 * 1024**2


class _BenchmarkBlock:
    """A block of benchmark items encoded as one array of word IDs, with the suffixes that span a full window."""

    def __init__(self, items: pa.Table, window: int):
        words = tokenize_words(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        item_indices = words.owners()
        self.ids = items["item_id"].combine_chunks()
        self.window = window
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._ends = words.bounds[1:]
        window_sizes = np.minimum(np.diff(words.bounds), window)[item_indices]
        valid_starts = np.flatnonzero(
            np.arange(len(item_indices)) + window_sizes <= self._ends[item_indices]
        )
        self.starts = valid_starts + item_indices[valid_starts]
        self.windows = window_sizes[valid_starts]

    def numbered_like(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode words as 1-based indices into a shard's vocabulary; `NO_WORD` marks unknown words and item ends."""
        word_ids = (
            pc.add(pc.index_in(self._vocabulary, vocabulary), 1)
            .fill_null(NO_WORD)
            .to_numpy()
        )
        return np.insert(word_ids[self._codes], self._ends, NO_WORD)

    def item_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the item index for each position in the array returned by `numbered_like`."""
        return np.searchsorted(self._ends + np.arange(len(self._ends)), positions)


def _merge_overlaps(passages: np.ndarray) -> np.ndarray:
    """Merge overlapping passages of the same item, given rows of (item, start, end, longest match)."""
    items, starts, ends, longest = passages[
        np.lexsort((passages[:, 1], passages[:, 0]))
    ].T
    running_max_end = np.maximum.accumulate(items << 32 | ends)
    group_starts = np.flatnonzero(
        (items << 32 | starts) >= np.append(0, running_max_end[:-1])
    )
    return np.column_stack(
        [
            items[group_starts],
            starts[group_starts],
            *(np.maximum.reduceat(x, group_starts) for x in (ends, longest)),
        ]
    )


def _search_shard(texts: pa.Array, items: _BenchmarkBlock) -> Columns:
    words = tokenize_words(texts)
    encoded = words.values.dictionary_encode()
    suffix_array = SuffixArray(
        np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], BOUNDARY),
        items.window,
    )
    query_word_ids = items.numbered_like(encoded.dictionary)
    passages = np.empty((0, 4), np.int64)
    for query_starts, match_starts, lengths in suffix_array.longest_matches(
        query_word_ids, items.starts, items.windows
    ):
        matches = np.column_stack(
            [items.item_at(query_starts), match_starts, match_starts + lengths, lengths]
        )
        passages = _merge_overlaps(np.concatenate([passages, matches]))
    item_indices, starts, ends, longest = passages[np.argsort(passages[:, 1])].T
    text_starts = words.bounds[:-1] + np.arange(len(texts))
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    fields = {
        "start": starts - text_starts[text_indices],
        "end": ends - text_starts[text_indices],
        "item_id": items.ids.take(item_indices),
        "longest": longest,
    }
    return np.diff(words.bounds), group_by_text(fields, text_indices, len(texts))


def _build_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Hash-partition the distinct items into as many blocks as the total byte size requires (at least one)."""
    items_df = benchmark.select("item_id", sanitize_text().alias("text"))
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    for block_index in range(n_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        )
        yield _BenchmarkBlock(block_df.distinct().toArrow(), window)


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. Passages must be sorted by `start`."""

    def add_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc["reach"], passage["end"])
        total = acc["total"] + max_end - greatest(acc["reach"], passage["start"])
        return struct(total.alias("total"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    return aggregate(
        passages, struct(zero.alias("total"), zero.alias("reach")), add_passage
    )["total"]


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with the verbatim overlap between their `text` and a benchmark of (`item_id`, `text`) rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A document word is a hit
    if it is part of a match of `window` consecutive words of an item, or of all the words of a shorter item.

    - `passages`: each item's matched spans, from word `start` to `end` (exclusive), with their `longest` exact match
    - `n_words`, `n_hit`, `longest_match`, and the sorted `item_ids` of the matched items
    - `contaminated`: whether there are hits and they cover at least `min_hit_percent` of the words

    Null text has no words, and an item without words never matches. Benchmark rows with the same ID form one item;
    rows with a null ID produce hits but are omitted from `item_ids`. Each document row, including duplicates, is
    evaluated independently, and either input may be empty. Text longer than a shard is not split, so `shard_bytes`
    and `block_bytes` only affect speed and memory. Input columns are preserved unless an added one has the same name.
    """
    matches_col = unique_column_name(docs_df, "fresh")
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    ddl = f"n_words bigint, {matches_col} array<struct<start: bigint, end: bigint, item_id: {id_type}, longest: bigint>>"
    for block_index, items in enumerate(
        _build_benchmark_blocks(benchmark, window, block_bytes)
    ):
        docs_df = materialize(docs_df, "searched") if block_index else docs_df
        searched_df = with_text_fields(
            docs_df, partial(_search_shard, items=items), ddl, portion_bytes=shard_bytes
        )
        passages = concat("passages", matches_col) if block_index else col(matches_col)
        docs_df = searched_df.withColumn("passages", sort_array(passages)).drop(
            matches_col
        )
    metrics_df = docs_df.withColumns(
        {
            "n_hit": _count_covered_words(col("passages")),
            "longest_match": coalesce(array_max("passages.longest"), lit(0)),
            "item_ids": sort_array(array_distinct(array_compact("passages.item_id"))),
        }
    )
    n_hit = col("n_hit")
    return metrics_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop the rows that `find_contamination` flags with these settings and return the rest unchanged."""
    annotated_df = find_contamination(
        docs_df.select("text", struct("*").alias("row")), benchmark, **settings
    )
    return annotated_df.filter(~col("contaminated")).select("row.*")
