"""Tests for license detection, using synthetic text with injected license statements."""

import random
import re
import textwrap

import pytest

from gustline.llm import queries
from gustline.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from gustline.llm.licenses import scan_licenses
from tests.llm.corpus import documents, random_words, read_corpus_table
from tests.support import assert_same_rows, collect_rows

STATEMENTS = {
    "Apache-2.0": r"under the apache license version 2\.0",
    "CC-BY-NC-4.0": r"under cc by nc 4\.0",
    "GPL-3.0": "under the gnu general public license version 3",
    ALL_RIGHTS_RESERVED: "all rights reserved",
    "MIT": "under the mit license",
}
MIT_TEXT = " ".join(TEMPLATES[0].text.split())


def collect_license_findings(spark, texts):
    findings = dict(
        collect_rows(
            scan_licenses(documents(spark, enumerate(texts))).select(
                "doc_id", "findings"
            )
        )
    )
    return [findings[doc_id] for doc_id in range(len(texts))]


def test_license_findings_query_matches_regex_search(spark, corpus_dir):
    def expected_licenses(text):
        names = (
            name
            for name, pattern in STATEMENTS.items()
            if re.search(pattern.replace(" ", r"\W+"), text.lower())
        )
        return ",".join(names)

    expected = [
        (doc_id, expected_licenses(text))
        for doc_id, text in read_corpus_table(corpus_dir, "documents", "doc_id", "text")
    ]
    assert sum(bool(licenses) for _, licenses in expected) > 10
    assert_same_rows(
        queries.license_findings(spark, corpus_dir).select("doc_id", "licenses"),
        expected,
    )


def test_identifies_each_template_unambiguously_in_code_comment(spark):
    rng, texts = random.Random(1), []
    for template in TEMPLATES:
        comment = textwrap.indent(
            textwrap.fill(" ".join(template.text.upper().split()), 60), " * "
        )
        before, after = (
            " ".join(random_words(rng, rng.choice([0, 20, 900]))) for _ in range(2)
        )
        texts.append(f"é😀 {before}\n{comment}\n{after}")
    for template, text, findings in zip(
        TEMPLATES, texts, collect_license_findings(spark, texts), strict=True
    ):
        assert [
            (finding["license"], finding["differences"]) for finding in findings
        ] == [(template.license, [])], template
        statement = text[findings[0]["start"] : findings[0]["end"]]
        assert re.findall(r"\w+", statement) == re.findall(
            r"\w+", template.text.upper()
        )


def test_reports_minor_edits_and_rejects_material_changes(spark):
    reworded, *rejected = collect_license_findings(
        spark,
        [
            MIT_TEXT.replace("any person", "anyone").replace("merge, ", ""),
            MIT_TEXT.replace("is hereby granted", "is hereby not granted"),
            MIT_TEXT.replace("the rights to use", "the non-commercial rights to use"),
            MIT_TEXT[:200],
            "Licensed under the Apache License, Version 1.1.",
            "This is not released under the MIT License.",
            "She lost her driving license and all voting rights.",
        ],
    )
    changes = [
        (change["expected"], change["found"]) for change in reworded[0]["differences"]
    ]
    assert changes == [("any person", "anyone"), ("merge", "")]
    assert rejected == [[]] * len(rejected)


def test_handles_edge_case_rows_and_long_text_with_many_statements(spark):
    long_text = (
        "filler " * 200_000
        + f"All rights reserved. {MIT_TEXT} Also under CC BY-SA 4.0. " * 60
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "all RIGHTS reserved"),
        (None, "all RIGHTS reserved"),
        (3, long_text),
        (4, "license"),
    ]
    scanned_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "licenses", "size(findings)"
    )
    expected = [
        (1, [], 0),
        (2, [], 0),
        (4, [], 0),
        (3, ["CC-BY-SA-4.0", ALL_RIGHTS_RESERVED, "MIT"], 180),
    ]
    assert_same_rows(scanned_df, expected + 2 * [(None, [ALL_RIGHTS_RESERVED], 1)])
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_cue_word(spark):
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Mine", "Do as you please")]
        )
