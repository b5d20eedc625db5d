"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gustline.llm import near_duplicates, queries
from gustline.llm.near_duplicates import (
    ChosenPath,
    drop_near_duplicates,
    find_near_duplicates,
)
from gustline.llm.shingles import (
    branch_seeds,
    hash_to_child_nodes,
    intersection_sizes,
    shingle_sets,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_words,
    brute_force_near_duplicates,
    read_corpus_table,
)
from tests.support import assert_same_rows, collect_rows


def test_near_duplicates_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_near_duplicates(
        read_corpus_table(corpus_dir, "documents", "doc_id", "text"), width=2
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(1)
    base = random_words(rng, 11)
    long_doc = random_words(rng, 200_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "Ä",
        "ä",
        "a b",
        "a b",
        "a\x0bB",
        "b a",
        "x " * 5000,
        "x x",
    ]
    texts += [
        " ".join(words)
        for words in (
            base,
            base[:9],
            base[3:],
            long_doc,
            replace_random_words(rng, long_doc, 100),
        )
    ]
    rows = [*enumerate(texts, -3), (None, "a b"), (None, None)]
    rows += [
        (50, "twice over"),
        (50, "twice over"),
        (51, "twice over"),
        (60, "one"),
        (60, "a b"),
    ]
    result = find_near_duplicates(documents(spark, rows), ChosenPath(shingle_words=2))
    assert_same_rows(result, brute_force_near_duplicates(rows, width=2))


@pytest.mark.parametrize(
    "own_words, branches",
    [((60, 100), True), ((7, 25), False)],
    ids=["branched", "pooled"],
)
def test_oversized_nodes_match_brute_force(spark, own_words, branches):
    rng = random.Random(2)
    template = random_words(rng, 80)
    chain = [random_words(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 4))
    templated_docs = [
        template + random_words(rng, rng.randint(*own_words)) for _ in range(200)
    ]
    texts = (
        chain
        + templated_docs
        + [replace_random_words(rng, words, 6) for words in templated_docs[:60]]
    )
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    config = ChosenPath(shingle_words=2, depth=3, node_size=16, block_size=16)
    with mock.patch.object(
        near_duplicates, "_branch", wraps=near_duplicates._branch
    ) as branch_spy:
        result = find_near_duplicates(documents(spark, rows), config)
    assert branch_spy.called or not branches
    assert_same_rows(result, brute_force_near_duplicates(rows, width=2))


def test_near_misses_are_compared_with_large_cluster_once(spark):
    rng = random.Random(7)
    template = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(replace_random_words(rng, template, 1 if doc_id % 5 else 14)))
        for doc_id in range(2500)
    ]
    with mock.patch.object(
        near_duplicates, "_links_in", wraps=near_duplicates._links_in
    ) as compare_spy:
        result = find_near_duplicates(
            documents(spark, rows), ChosenPath(shingle_words=2)
        )
    assert 490 < result.filter("kept").count() <= 501
    assert compare_spy.call_args.args[0].count() < 2 * 8 * len(rows)


def test_prunes_templated_pages_just_below_threshold(spark):
    rng = random.Random(8)
    template = random_words(rng, 161)
    # Two pages that share 160 shingles are near-duplicates if they have at most 40 unshared shingles in total.
    unique_word_counts = {700: 20, 1200: 21, 1900: 20, 2500: 19}
    pages = [
        template + [f"w{page}x{i}" for i in range(unique_word_counts.get(page, 22))]
        for page in range(3000)
    ]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate([*pages, pages[50][:-1]])
    ]
    with mock.patch.object(
        near_duplicates, "_links_in", wraps=near_duplicates._links_in
    ) as compare_spy:
        result = find_near_duplicates(
            documents(spark, rows), ChosenPath(shingle_words=2)
        )
    duplicates_df = result.filter(~col("kept")).select("doc_id", "component_id")
    assert_same_rows(
        duplicates_df, [(doc_id, 50) for doc_id in (*unique_word_counts, 3000)]
    )
    assert compare_spy.call_args.args[0].distinct().count() < 2 * len(rows)


def test_pruning_templated_pages_with_edge_case_rows_matches_brute_force(spark):
    rng = random.Random(11)
    template = random_words(rng, 101)
    unique_word_counts = [*(rng.randint(14, 17) for _ in range(150)), 11, 12, 13, 12]
    *texts, second_text = (
        " ".join(template + random_words(rng, n)) for n in unique_word_counts
    )
    rows = [
        *enumerate(texts, -20),
        (5, second_text),
        (None, texts[0]),
        (-20, texts[0]),
        (999, None),
    ]
    config = ChosenPath(shingle_words=2, depth=2, node_size=16, block_size=16)
    func_name = "_distant_documents"
    with mock.patch.object(
        near_duplicates, func_name, wraps=getattr(near_duplicates, func_name)
    ) as prune_spy:
        result = find_near_duplicates(documents(spark, rows), config)
    assert prune_spy.called
    assert_same_rows(result, brute_force_near_duplicates(rows, width=2))


def test_large_cluster_is_compared_in_few_small_cells(spark):
    rng = random.Random(3)
    template = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(replace_random_words(rng, template, 1)))
        for doc_id in range(3000)
    ]
    with mock.patch.object(
        near_duplicates, "_links_in", wraps=near_duplicates._links_in
    ) as compare_spy:
        result = find_near_duplicates(documents(spark, rows))
    assert collect_rows(result.select("component_id").distinct()) == [(0,)]
    cells = (
        compare_spy.call_args_list[0]
        .args[0]
        .union(compare_spy.call_args_list[1].args[0])
        .distinct()
    )
    max_cell_size, total_rows = (
        cells.groupBy("cell").count().agg(F.max("count"), F.sum("count")).first()
    )
    assert max_cell_size < 200 and total_rows < 6 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(4), 100))
    docs = documents(
        spark,
        [
            (2, text),
            (2, text),
            (3, f"{text} more"),
            (4, None),
            (5, None),
            (None, text),
            (6, "new"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (2, 4, 5, None, 6)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_trees_reach_target_recall_at_threshold():
    rng, config = random.Random(5), ChosenPath()
    seeds = branch_seeds(np.zeros(1, np.int64), config.trees, config.tokens)
    collisions = []
    for _ in range(1000):
        words = random_words(rng, 50)
        left, right = shingle_sets(
            pa.array([" ".join(words[:45]), " ".join(words[5:])]), 1
        )
        collisions.append(
            hash_to_child_nodes(left, seeds) == hash_to_child_nodes(right, seeds)
        )
    assert np.mean(collisions) == pytest.approx(config.stay_chance, abs=0.02)
    assert np.mean(np.any(collisions, axis=1)) >= config.recall


def test_intersection_sizes_are_exact_across_multiple_chunks():
    rng = np.random.default_rng(6)
    sets = [
        np.unique(rng.integers(0, 60_000, 20_000).astype(np.uint64)) for _ in range(40)
    ]
    sizes = intersection_sizes(sets)
    assert [sizes[0, i] for i in range(1, 40)] == [
        len(np.intersect1d(sets[0], other)) for other in sets[1:]
    ]


@pytest.mark.parametrize(
    "setting", [{"min_percent": 0}, {"recall": 1.0}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        ChosenPath(**setting)
