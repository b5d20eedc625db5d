"""Batch tokenization with the `tokenizers` library.

Most words in a text have been seen before, so if the tokenizer ignores whitespace, each worker tokenizes each
distinct word once and caches the result. Other tokenizers are applied to whole texts.
"""

import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gustline.llm.words import RaggedArray, split_on_whitespace

# Larger than the default slice size, since each slice requires a full scan of the word cache.
TOKENIZING_BYTES = 8 * 1024**2

# Placeholder pre-token for any added token, such as an end-of-text string within a text.
_ADDED_TOKEN = ""

_MEMORY_BYTES = 32 * 1024**2
_WORDS_PER_CALL = 4096


class _BoundedCache:
    """A size-bounded cache for a function that maps words to lists."""

    def __init__(
        self, compute: Callable[[list[str]], list[list]], element_type: pa.DataType
    ):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = pa.array([], pa.list_(element_type))

    def __call__(self, words: RaggedArray) -> RaggedArray:
        encoded = words.values.cast(pa.string()).dictionary_encode()
        # Look up the cached words in the batch's smaller dictionary to keep the hash table small.
        codes = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_results = (
            pa.array(
                self._compute(misses[start : start + _WORDS_PER_CALL].to_pylist()),
                self._results.type,
            )
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._words, self._results = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._results, *new_results])
        word_results = self._results.take(cache_indices[encoded.indices.to_numpy()])
        # Frequent words tend to be cached early, so evict the newer half.
        while self._words.nbytes + self._results.nbytes > _MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return RaggedArray(
            word_results.flatten(), word_results.offsets.to_numpy()[words.bounds]
        )


class BulkTokenizer:
    """A batch tokenizer that matches the library's output without truncation, padding or BOS/EOS tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        added_strings = sorted(
            (token.content for token in self._added), key=len, reverse=True
        )
        self._added_strings = re.compile(
            "|".join(map(re.escape, added_strings)) or "(?!)"
        )
        self._by_word = self._ignores_blanks()
        self._ids = _BoundedCache(self._encode, pa.uint32())
        self._pre_tokens = _BoundedCache(self._pre_tokenize, pa.string())

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        return self._ids(self._words(texts))

    def pre_tokens(self, texts: pa.Array) -> RaggedArray:
        """Return each text's normalized pre-tokens, which the model splits into subwords independently."""
        if any(
            token.normalized or token.single_word or token.lstrip or token.rstrip
            for token in self._added
        ):
            raise ValueError(
                "pre-tokens need a tokenizer whose added tokens match their exact strings"
            )
        return self._pre_tokens(self._words(texts))

    def piece_counts(self, pre_tokens: pa.Array) -> list[int]:
        """Return the number of subword tokens in each pre-token."""
        tokenize = self._tokenizer.model.tokenize
        return [
            1 if pre_token == _ADDED_TOKEN else len(tokenize(pre_token))
            for pre_token in pre_tokens.to_pylist()
        ]

    def _ignores_blanks(self) -> bool:
        if any(
            space in token.content
            for token in self._added
            for space in string.whitespace
        ):
            return False
        words = ["Of", "the", "12", "(é).", "it's"]
        sample_texts = [
            space + space.join(words) + 2 * space for space in string.whitespace
        ]
        expected = list(chain.from_iterable(self._pre_tokenize(words)))
        return all(
            pre_tokens == expected for pre_tokens in self._pre_tokenize(sample_texts)
        )

    def _words(self, texts: pa.Array) -> RaggedArray:
        return (
            split_on_whitespace(texts)
            if self._by_word
            else RaggedArray(texts, np.arange(len(texts) + 1))
        )

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]

    def _pre_tokenize(self, words: list[str]) -> list[list[str]]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def split(part: str) -> list[str]:
            part = part if normalizer is None else normalizer.normalize_str(part)
            splits = (
                [(part, None)]
                if pre_tokenizer is None
                else pre_tokenizer.pre_tokenize_str(part)
            )
            return [pre_token for pre_token, _ in splits if pre_token]

        def split_word(word: str) -> list[str]:
            return [
                pre_token
                for part in self._added_strings.split(word)
                for pre_token in (*split(part), _ADDED_TOKEN)
            ][:-1]

        return [split_word(word) for word in words]


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON file. Its content is serialized with the tasks, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> BulkTokenizer:
    """Return this worker process's tokenizer, whose word cache is reused across tasks."""
    # Disable parallelism by default, since each task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BulkTokenizer(definition)
