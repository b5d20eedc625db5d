"""Tests comparing the epsilon grid order join with a brute-force all-pairs search."""

from collections import defaultdict

import numpy as np
import pytest

from gustline.llm import queries
from gustline.llm.embedding_duplicates import (
    find_similar_vectors,
    candidate_block_pairs,
    candidate_interval_pairs,
)
from tests.llm.corpus import (
    find_connected_components,
    get_physical_plan,
    read_corpus_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

DDL = "vec_id bigint, embedding array<double>"


def brute_force_duplicates(rows, min_cosine=0.9):
    indices_by_dim = defaultdict(list)
    degrees = [0] * len(rows)
    edges = []
    for index, (vec_id, vector) in enumerate(rows):
        if (
            vec_id is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            indices_by_dim[len(vector)].append(index)
    for indices in indices_by_dim.values():
        vectors = np.array([rows[index][1] for index in indices])
        norms = np.sqrt((vectors**2).sum(axis=1))
        for i, j in np.argwhere(
            vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
        ).tolist():
            degrees[indices[i]] += i != j
            edges.append((rows[indices[i]][0], rows[indices[j]][0]))
    component_ids = find_connected_components(
        (vec_id for vec_id, _ in rows if vec_id is not None), edges
    )
    return [
        (vec_id, degree, component_ids.get(vec_id), component_ids.get(vec_id) == vec_id)
        for (vec_id, _), degree in zip(rows, degrees)
    ]


def test_corpus_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_duplicates(
        read_corpus_table(corpus_dir, "embeddings", "vec_id", "embedding")
    )
    assert_same_rows(queries.similar_embeddings(spark, corpus_dir), expected)


@pytest.mark.parametrize("block_bytes", [8_000, 200_000])
def test_finds_clusters_chains_and_exact_duplicates_across_block_sizes(
    spark, block_bytes
):
    rng = np.random.default_rng(1)
    background = rng.normal(size=(1800, 16)) * np.linspace(2, 0.5, 16)
    cluster = background[0] + rng.normal(size=(500, 16)) * 0.4
    vectors = rng.permutation(
        np.vstack([background, cluster, np.tile(cluster[0], (200, 1))])
    )
    rows = list(enumerate(vectors.tolist()))
    assert_same_rows(
        find_similar_vectors(create_df(spark, rows, DDL), block_bytes=block_bytes),
        brute_force_duplicates(rows),
    )


def test_handles_blocks_spanning_partitions_and_vector_dimensions(spark):
    rng = np.random.default_rng(2)
    vectors = [
        vector for dim in (3, 4, 5) for vector in rng.normal(size=(300, dim)).tolist()
    ]
    rows = list(enumerate(vectors))
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    no_coalesce_session.conf.set("spark.sql.shuffle.partitions", 13)
    assert_same_rows(
        find_similar_vectors(create_df(no_coalesce_session, rows, DDL), 0.99),
        brute_force_duplicates(rows, 0.99),
    )


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [inf, 1.0],
    ]
    vectors += [
        [1.0, 0.0],
        [1.0, -0.0],
        [5.0, 0.1],
        [-1.0, 0.0],
        [1.0],
        [2.0],
        [1.0, 0.0, 0.0],
    ]
    vectors += [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [9.0, -3.0, -3.0, -1.000001],
    ]
    rows = [
        *enumerate(vectors, -2),
        (None, [1.0, 0.0]),
        (50, [0.0, 1.0]),
        (50, [0.0, 1.0]),
        (50, [3.0]),
    ]
    assert_same_rows(
        find_similar_vectors(add_conflicting_columns(create_df(spark, rows, DDL))),
        brute_force_duplicates(rows),
    )


def test_extreme_magnitudes_do_not_overflow_or_underflow(spark):
    rows = [(1, [1e300, 1e300]), (2, [1e-300, 1e-300]), (3, [1e300, -1e300])]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_same_rows(find_similar_vectors(create_df(spark, rows, DDL)), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_valid_vectors(spark, rows):
    assert_same_rows(
        find_similar_vectors(create_df(spark, rows, DDL)), brute_force_duplicates(rows)
    )


def test_prunes_distant_block_pairs_without_cross_join(spark):
    bounding_boxes = [(i, [float(i)], [i + 0.75]) for i in range(2000)]
    pairs_df = candidate_block_pairs(
        create_df(
            spark, bounding_boxes, "place bigint, low array<double>, high array<double>"
        ),
        1999,
        1,
        0.5,
    )
    assert "Cartesian" not in get_physical_plan(
        pairs_df
    ) and "NestedLoop" not in get_physical_plan(pairs_df)
    assert_same_rows(
        pairs_df, [(i, j) for i in range(2000) for j in (i, i + 1) if j < 2000]
    )


def test_prunes_distant_interval_pairs_within_block():
    positions = np.arange(8192.0)[:, None]
    assert (
        len(
            list(
                candidate_interval_pairs(
                    positions, range(8192), range(8192), epsilon=1.0
                )
            )
        )
        == 16 + 15
    )
