"""Tests for the named corpus queries against independent reference implementations in DuckDB SQL."""

import math
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gustline.llm import queries
from gustline.plans.expected import load_statements
from tests.llm.corpus import replace_random_words, random_words
from tests.support import assert_same_rows

STATEMENTS = load_statements(queries.SQL_FOLDER)


@pytest.fixture(scope="module")
def edges_dir(tmp_path_factory):
    """Write a corpus of nulls, duplicates and boundary cases. All texts and addresses are synthetic."""
    rng = random.Random(3)
    words = random_words(rng, 60)
    variants = [
        words,
        words,
        replace_random_words(rng, words, 1),
        words[:49],
        words[:38],
        words[:12],
        words[5:25] + words[:13],
    ]
    texts = [
        None,
        "",
        " \t",
        "One",
        "one",
        "É",
        "é",
        "b, a b; A-B",
        *map(" ".join, variants),
    ]
    sites = [
        "net",
        "net/",
        "a.EXAMPLE.net/en/x",
        "example.net/EN/",
        "xexample.com/de/",
        "a.org/fr/ads/",
        "a.b?/ADS-",
    ]
    urls = [None, "", "example.net/", *(f"https://{site}" for site in sites)]
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1],
        [1, 0],
        [1, 0],
        [9, 4],
        [7, 7],
        [-1, 0],
    ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {
            "item_id": [9, 10, 10, None, 11],
            "text": [" ".join(words[:30]), "a b", words[3], "one", None],
        },
        "pages": {
            "page_id": range(len(urls)),
            "url": urls,
            "html": 2 * [None, "", "é", "<p>", "<p>\r\n\r\n"],
        },
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    data_dir = tmp_path_factory.mktemp("edges")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["corpus_dir", "edges_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, corpus):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(STATEMENTS[name])
        columns = expected.columns
        rows = expected.fetchall()
    result = getattr(queries, name)(spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)
