"""Represent documents as sets of word shingles, each hashed to 64 bits."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gustline.llm.words import split_on_whitespace

# The multipliers and shifts of the SplitMix64 finalizer, and that generator's increment.
_MIXING_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# Matrices are built in blocks of about this many entries.
_STRIP_ENTRIES = 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    for shift, multiplier in _MIXING_ROUNDS:
        values = (values ^ (values >> shift)) * multiplier
    return values


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A shorter text produces a single shingle, or none if it has no words. Texts are split on ASCII whitespace, and
    A-Z are lowercased.
    """
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    # ngram_hashes[k][i] is the hash of the k + 1 words starting at word i.
    ngram_hashes = [vocab_hashes[encoded.indices.to_numpy()]]
    for length in range(1, width):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][length:])
    sets = []
    for start, end in pairwise(offsets.tolist()):
        last_word_offset = max(min(width, end - start) - 1, 0)
        sets.append(
            _sorted_unique(
                ngram_hashes[last_word_offset][start : end - last_word_offset]
            )
        )
    return sets


def branch_seeds(nodes: np.ndarray, n_branches: int, n_hashes: int) -> np.ndarray:
    """Derive the hash function seeds for each branch of each node, one row per branch."""
    increments = (
        np.arange(1, n_branches * n_hashes + 1, dtype=np.uint64) * _GOLDEN_RATIO_64
    )
    return mix64(nodes.view(np.uint64)[:, None] + increments).reshape(-1, n_hashes)


def hash_to_child_nodes(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return a shingle set's child node id on each branch, derived from its MinHash values for the branch's seeds.

    Two sets with Jaccard similarity s map to the same node with probability s ** k, for k hash functions per branch.
    """
    multipliers = seeds.astype(np.uint32)[:, :, None] | 1
    minhashes = np.full(seeds.shape, np.iinfo(np.uint32).max, np.uint32)
    step = max(_STRIP_ENTRIES // seeds.size, 1)
    for start in range(0, len(shingles), step):
        np.minimum(
            minhashes,
            (multipliers * shingles[start : start + step].astype(np.uint32)).min(
                axis=2
            ),
            out=minhashes,
        )
    return mix64(seeds + minhashes).sum(axis=1).view(np.int64)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Diagonal entries are not meaningful."""
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, equals_next)
    # Skip shingles that occur in only one set, since they contribute to no intersection.
    is_shared = equals_previous | np.append(equals_next, False)
    set_ids = set_ids[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    overlap_counts = np.zeros((len(sets), len(sets)))
    block_width = max(_STRIP_ENTRIES // len(sets), 1)
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(columns // block_width, prepend=-1)), len(columns)]
    ):
        incidence = np.zeros(
            (len(sets), columns[end - 1] % block_width + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] % block_width] = 1
        overlap_counts += incidence @ incidence.T
    return overlap_counts.astype(np.int64)
