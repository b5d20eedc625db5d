"""End-to-end tests for the five pipeline stages on a corpus with injected cases. All addresses are synthetic."""

import random
import struct

import pytest

import corpus_pipeline
from gustline.storage.scratch import materialize
from tests.llm.corpus import replace_random_words, random_words, add_conflicting_columns
from tests.support import create_df, collect_rows

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_corpus(spark, folder, rows, items):
    add_conflicting_columns(create_df(spark, rows, DDL)).write.parquet(
        str(folder / "documents.parquet")
    )
    create_df(spark, items, "item_id bigint, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path, production_tokenizer):
    rng = random.Random(1)
    vocabulary = random_words(rng, 300)
    clean_docs = [rng.choices(vocabulary, k=150) for _ in range(40)] + [
        rng.choices(vocabulary, k=50_000)
    ]
    benchmark_item = rng.choices(vocabulary, k=30)
    injected_docs = {
        100: None,
        101: "",
        102: "η γρήγορη καφέ αλεπού πηδά πάνω από τον σκύλο",
        103: " ".join(clean_docs[0]),
        104: " ".join(replace_random_words(rng, clean_docs[1], 1)),
        105: " ".join(rng.choices(vocabulary, k=100) + benchmark_item),
        106: " ".join([*rng.choices(vocabulary, k=100), "jane.roe@mail.example.com"]),
    }
    rows = [
        (doc_id, " ".join(words), "xx", "web", 1)
        for doc_id, words in enumerate(clean_docs)
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in injected_docs.items()]
    rows += [
        rows[2],
        (None, " ".join(rng.choices(vocabulary, k=100)), None, None, None),
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, " ".join(benchmark_item))])

    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(
            stage(spark, add_conflicting_columns(docs), data_dir), name
        )
        assert output_df.dtypes == create_df(spark, [], DDL).dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in collect_rows(
                    docs.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            )
        )
        docs = output_df
    assert dropped_ids == [[100, 101, 102], [2, 103, 104], [105], []]
    redacted = injected_docs[106].replace("jane.roe@mail.example.com", "[EMAIL]")
    assert set(collect_rows(docs)) - set(rows) == {
        (106, redacted, None, None, len(redacted))
    }

    packed_rows = collect_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "piece", "ids")
    )
    for doc_id, text in collect_rows(docs.select("doc_id", "text")):
        ids = [*production_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        chunks = sorted(row[1:] for row in packed_rows if row[0] == doc_id)
        assert b"".join(data for _, data in chunks) == struct.pack(
            f"<{len(ids)}I", *ids
        )
    assert {row[0] for row in packed_rows} == {
        doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
    }


@pytest.mark.parametrize("rows", [[], 2 * [(None, None, None, None, None)]])
def test_each_stage_handles_empty_and_all_null_tables(spark, tmp_path, rows):
    data_dir = write_corpus(spark, tmp_path, rows, [])
    counts = [
        stage(spark, create_df(spark, rows, DDL), data_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([0, 1, 2, 2, 2] if rows else [0] * 5)
