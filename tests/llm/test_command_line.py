"""Tests for the corpus query CLI."""

import pytest

from gustline.llm.__main__ import QUERIES, main


def test_query_writes_all_rows(spark, corpus_dir, tmp_path):
    main(
        [
            "url_verdicts",
            "--corpus",
            corpus_dir,
            "--output",
            str(tmp_path / "verdicts"),
        ],
        spark,
    )
    pages_df, verdicts_df = (
        spark.read.parquet(path)
        for path in (f"{corpus_dir}/pages.parquet", f"{tmp_path}/verdicts")
    )
    assert verdicts_df.count() == pages_df.count()


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(QUERIES) == 10 and all(name in help_text for name in QUERIES)
