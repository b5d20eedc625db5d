"""Shared test corpus builders and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "fields",
        "_fields",
        "node",
        "root",
        "one",
        "other",
        "n",
        "row",
        "lot",
        "fresh",
        "address",
        "token",
        "weight",
    ),
    *(
        "kept",
        "component_id",
        "Host",
        "pattern",
        "verdict",
        "spans",
        "passages",
        "score",
        "findings",
        "offset",
        "a.b",
    ),
)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to expose column name collisions in operators."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) rows, with conflicting extra columns."""
    return add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def read_corpus_table(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as a list of row tuples."""
    values = (
        pq.read_table(Path(folder, f"{table}.parquet"), columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def random_words(rng: random.Random, n: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(n)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` of them replaced at random."""
    replacements = dict(
        zip(rng.sample(range(len(words)), n_edits), random_words(rng, n_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(
    rows: Sequence[tuple], width: int, min_jaccard_pct: int = 80
) -> list[tuple]:
    """Return (doc_id, shingle count, component ID, keep flag) for each (doc_id, text) row."""
    shingle_ids = defaultdict(lambda: len(shingle_ids))
    shingle_sets = [
        (doc_id, {shingle_ids[shingle] for shingle in get_shingles(text, width)})
        for doc_id, text in rows
    ]
    valid_docs = sorted(
        (doc for doc in shingle_sets if doc[0] is not None and doc[1]),
        key=lambda doc: len(doc[1]),
    )
    edges = [
        (left_id, right_id)
        for (left_id, smaller), (right_id, larger) in combinations(valid_docs, 2)
        if 100 * len(smaller) >= min_jaccard_pct * len(larger)
        and 100 * (overlap := len(smaller & larger))
        >= min_jaccard_pct * (len(smaller) + len(larger) - overlap)
    ]
    component_ids = find_connected_components(
        (doc_id for doc_id, _ in shingle_sets if doc_id is not None), edges
    )
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def brute_force_contamination(
    rows: Sequence[tuple], items: Sequence[tuple], window: int = 13
) -> list[tuple]:
    """Return (doc_id, word count, matched word count, sorted item IDs, contaminated) for each (doc_id, text) row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    results = []
    for doc_id, text in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
