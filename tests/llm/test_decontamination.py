"""Tests comparing suffix array decontamination with a brute-force n-gram lookup."""

import hashlib
import random

import numpy as np
import pytest

from gustline.llm import queries
from gustline.llm.decontamination import drop_contaminated, find_contamination
from gustline.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    brute_force_contamination,
    documents,
    random_words,
    get_physical_plan,
    read_corpus_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

ITEMS_DDL = "item_id bigint, text string"
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def test_corpus_query_matches_brute_force_without_shuffle(spark, corpus_dir):
    rows = read_corpus_table(corpus_dir, "documents", "doc_id", "text")
    items = read_corpus_table(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *fields,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *fields, ids, is_contaminated in brute_force_contamination(rows, items)
    ]
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert_same_rows(result_df.drop("longest_match"), expected)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 300}])
def test_handles_repetitive_and_edge_case_texts_across_shard_and_block_sizes(
    spark, sizes
):
    rng = random.Random(1)

    def generate_text(n):
        return "".join(
            rng.choice("aBéÉ7") + rng.choice([" ", "_", ".\n", "\x00"])
            for _ in range(n)
        )

    items = [(i % 25, generate_text(rng.randint(3, 12))) for i in range(30)]
    items += [
        (100, None),
        (101, " ... "),
        (102, "Solo"),
        (102, "Solo"),
        (None, "no name"),
        (103, "z " * 40),
    ]
    rows = list(
        enumerate(
            [
                None,
                "",
                "!",
                "solo",
                "no name",
                "z " * 60_000,
                *(generate_text(n % 60) for n in range(150)),
            ]
        )
    )
    rows += [(None, "z z z"), (None, "z z z"), (3, "solo")]
    benchmark_df = add_conflicting_columns(create_df(spark, items, ITEMS_DDL))
    result_df = find_contamination(
        documents(spark, rows), benchmark_df, window=5, **sizes
    )
    assert_same_rows(
        result_df.select(*COLUMNS), brute_force_contamination(rows, items, window=5)
    )


def test_locates_passages_and_drops_documents_at_five_percent_overlap(spark):
    rng = random.Random(2)
    item_words = random_words(rng, 40)
    texts = [
        ["x"] * 5 + item_words[3:30] + ["x"],
        item_words[:12],
        item_words[:13] + ["x"] * 247,
        item_words[:13] + ["x"] * 248,
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = create_df(
        spark, [("quiz/7", " ".join(item_words))], "item_id string, text string"
    )
    passages = dict(
        collect_rows(
            find_contamination(docs_df, benchmark_df).select("doc_id", "passages")
        )
    )
    assert (
        passages[0] == [{"start": 5, "end": 32, "item_id": "quiz/7", "longest": 27}]
        and passages[1] == []
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id IN (1, 3)")
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = create_df(spark, [(1, "a")], ITEMS_DDL)
    assert collect_rows(
        find_contamination(docs_df, benchmark_df.limit(0)).select(*COLUMNS)
    ) == [(1, 2, 0, [], False)]
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_suffixes_are_sorted():
    words = np.append(np.random.default_rng(3).integers(1, 3, 500), 0)
    assert SuffixArray(words, len(words)).order.tolist() == sorted(
        range(len(words)), key=lambda i: words[i:].tolist()
    )
