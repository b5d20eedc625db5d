"""Count tokens without materializing each document's token sequence.

A tokenizer splits each pre-token into subwords independently. Subwords are therefore counted once per distinct
pre-token in the corpus, and a document's count is the sum of those counts weighted by its pre-token frequencies.

A few pre-tokens occur in nearly every document, which skews the join. It is therefore split in two: a size-bounded
lookup table of the most common pre-tokens is sent to every task, and only the rare ones go through a shuffle join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from gustline.llm.columns import sanitize_text
from gustline.llm.tasks import Columns, map_batches, slice_by_bytes, with_text_fields
from gustline.llm.tokenizing import (
    TOKENIZING_BYTES,
    read_tokenizer_definition,
    worker_tokenizer,
)
from gustline.llm.words import group_by_text
from gustline.storage.scratch import materialize

# Maximum lookup table size per task. An entry takes its pre-token's bytes plus _ENTRY_BYTES for its offset and count.
COMMON_VOCAB_BYTES = 8 * 1024**2
_ENTRY_BYTES = 12


def _pre_token_frequencies(
    texts: pa.Array, definition: str
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, plus the text index, code and frequency of each (text, pre-token) pair."""
    pre_tokens = worker_tokenizer(definition).pre_tokens(texts)
    encoded = pre_tokens.values.dictionary_encode()
    pairs, frequencies = np.unique(
        pre_tokens.owners() << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, frequencies


def _document_frequencies(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[Columns]:
    for batch in batches:
        for texts in slice_by_bytes(batch["text"], TOKENIZING_BYTES):
            vocab, _, codes, _ = _pre_token_frequencies(texts, definition)
            yield vocab, np.bincount(codes, minlength=len(vocab))


def _count_subword_tokens(pre_tokens: pa.Array, definition: str) -> Columns:
    return [worker_tokenizer(definition).piece_counts(pre_tokens)]


def _vocabulary(docs_df: DataFrame, definition: str) -> DataFrame:
    """Return each distinct `pre_token` with its subword count `n_pieces` and log-scaled document frequency `level`."""
    partial_counts_df = map_batches(
        docs_df,
        partial(_document_frequencies, definition=definition),
        "pre_token string, n bigint",
    )
    levels_df = partial_counts_df.groupBy("pre_token").agg(
        floor(4 * log2(F.sum("n"))).alias("level")
    )
    vocab_df = with_text_fields(
        levels_df,
        partial(_count_subword_tokens, definition=definition),
        "n_pieces bigint",
        "pre_token",
    )
    return materialize(vocab_df, "vocabulary")


def _highest_rare_level(vocab_df: DataFrame, budget_bytes: int) -> int:
    """Return the lowest level above which all pre-tokens fit in `budget_bytes`. Collects at most 256 levels."""
    level_sizes = (
        vocab_df.groupBy("level")
        .agg(F.sum(octet_length("pre_token") + _ENTRY_BYTES))
        .collect()
    )
    for level, size in sorted(level_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            return level
    return -1


def _join_common_pre_tokens(
    texts: pa.Array, definition: str, common: pa.Table
) -> Columns:
    """Return each text's total token count for common pre-tokens and the frequencies of its rare pre-tokens."""
    vocab, text_indices, codes, frequencies = _pre_token_frequencies(texts, definition)
    subword_counts = common["n_pieces"].take(
        pc.index_in(vocab, common["pre_token"].cast(vocab.type))
    )
    n_common = np.bincount(
        text_indices,
        subword_counts.fill_null(0).to_numpy()[codes] * frequencies,
        len(texts),
    )
    is_rare = subword_counts.is_null().to_numpy()[codes]
    rare_columns = {
        "pre_token": vocab.take(codes[is_rare]),
        "frequency": frequencies[is_rare],
    }
    return n_common.astype(np.int64), group_by_text(
        rare_columns, text_indices[is_rare], len(texts)
    )


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, common_bytes: int = COMMON_VOCAB_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each (`doc_id`, `text`) row, using a `tokenizers` JSON file.

    Counts match the library's, without truncation, padding or BOS/EOS tokens; an added token counts as one.
    `common_bytes` only affects performance. Null text is treated as empty. Each row is counted independently and in
    full, even if its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    docs_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    vocab_df = _vocabulary(docs_df.select("text"), definition)
    is_common = col("level") > _highest_rare_level(vocab_df, common_bytes)
    common_vocab = vocab_df.filter(is_common).select("pre_token", "n_pieces").toArrow()

    partial_counts_df = with_text_fields(
        docs_df.withColumn("n_bytes", octet_length("text").cast("bigint")),
        partial(_join_common_pre_tokens, definition=definition, common=common_vocab),
        "n_common bigint, rare array<struct<pre_token: string, frequency: bigint>>",
        portion_bytes=TOKENIZING_BYTES,
    )
    indexed_df = materialize(
        partial_counts_df.drop("text").withColumn("row", monotonically_increasing_id()),
        "frequencies",
    )
    rare_counts_df = (
        indexed_df.select("row", inline("rare"))
        .join(vocab_df.filter(~is_common), "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("n_pieces")).alias("n_rare"))
    )
    n_tokens = col("n_common") + coalesce("n_rare", lit(0))
    return indexed_df.join(rare_counts_df, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
