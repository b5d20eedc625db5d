"""Vectorized word tokenization that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Translation table that maps every non-alphanumeric ASCII character to a space.
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


class RaggedArray(NamedTuple):
    """The flattened values of multiple texts; text i has `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_on_whitespace(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_empty = pc.binary_length(tokens).to_numpy() == 0
    return RaggedArray(
        tokens.filter(~is_empty),
        offsets - np.searchsorted(np.flatnonzero(is_empty), offsets),
    )


def tokenize_words(texts: pa.Array) -> RaggedArray:
    """Tokenize each text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    lower = pc.ascii_lower(texts)
    _, offsets, data = lower.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    return split_on_whitespace(
        pa.Array.from_buffers(
            lower.type, len(lower), [None, offsets, cleaned], offset=lower.offset
        )
    )


def group_by_text(
    fields: dict[str, object], text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    """Build one list of structs per text from the field arrays and their ascending text indices."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)), structs
    )
