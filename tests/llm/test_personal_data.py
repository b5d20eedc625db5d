"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from gustline.llm import queries
from gustline.llm.pii.boosting import BoostedTrees
from gustline.llm.pii.examples import ANNOTATED_DDL, generate_synthetic_sentences
from gustline.llm.pii.model import fit_span_model
from gustline.llm.pii.redaction import find_personal_data, redact_personal_data
from tests.llm.corpus import documents, get_physical_plan, read_corpus_table
from tests.support import assert_same_rows, create_df, collect_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text):
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_validated_spans_match_reference_patterns(spark, corpus_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a@b.co",
        "@",
        "x.y",
        ".",
        "_",
        "+",
        " ",
        "-",
        "(",
        ")",
        "é",
        "😀",
        "\n",
        "1",
        "0255",
        "256",
        "10.0.0.1",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4222222222222",
        "+49 30 1234567",
        "99999999999",
    ]
    fuzzed = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f+g@h.i",
        *fuzzed,
        *(text for (text,) in read_corpus_table(corpus_dir, "documents", "text")),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_rows(queries.personal_data(spark, str(tmp_path)))
    assert len(result) == len(texts)
    for doc_id, *counts, digest, spans in result:
        expected = find_validated_spans(texts[doc_id])
        assert counts == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in REFERENCE_PATTERNS
        ], texts[doc_id]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected


def test_model_recall_and_precision_on_held_out_sentences(spark):
    predictions = find_personal_data(
        generate_synthetic_sentences(spark, 2000, seed=99).withColumnRenamed(
            "spans", "truth"
        )
    )
    outcomes = collect_rows(predictions.select(size("truth") > 0, size("spans") > 0))
    true_positives = outcomes.count((True, True))
    assert true_positives / (true_positives + outcomes.count((True, False))) > 0.95
    assert true_positives / (true_positives + outcomes.count((False, True))) > 0.93


def test_redaction_uses_format_and_context(spark):
    non_pii_texts = [
        *(
            None,
            "",
            "Order 4155550123 shipped on 2024-03-15 at 10:30:45.",
            "Pi is about 3.14159265.",
        ),
        "commit 5f2b9c0e7a1d4e6f8a3b5c7d9e1f2a4b6c8d0e1f fixed it",
    ]
    cases = {
        "Call 4155550123 today": "Call [PHONE] today",
        "😀 jane.roe@mail.example.com, 192.0.2.17.": "😀 [EMAIL], [IP].",
        "ask jane [at] example [dot] org": "ask [EMAIL]",
        'token = "5f2b9c0e7a1d4e6f8a3b5c7d9e1f2a4b6c8d0e1f"': 'token = "[SECRET]"',
        "pay +4222222222222 now": "pay [PHONE] now",
        "IBAN DE00 1234 5678 9012 3456 78, SSN 000-12-3456": "IBAN [IBAN], SSN [SSN]",
        "from 2001:db8:85a3::8a2e:370:7334 again": "from [IP] again",
        **{text: text for text in non_pii_texts},
    }
    docs = documents(spark, [(None, text) for text in 2 * list(cases)])
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        redacted_df.select("text", "spans"),
        [(text, "extra") for text in 2 * list(cases.values())],
    )


def test_long_texts_avoid_quadratic_runtime_and_stack_overflow(spark):
    unchanged = ["a" * 300_000 + "@", "1 " * 100_000, "+1" + "(" * 200_000]
    cases = {
        "é x@y.zz " * 20_000: "é [EMAIL] " * 20_000,
        "x@y" + ".z" * 100_000: "[EMAIL]",
    }
    docs = documents(spark, enumerate([*cases, *unchanged]))
    assert_same_rows(
        redact_personal_data(docs).select("doc_id", "text"),
        enumerate([*cases.values(), *unchanged]),
    )


def test_query_plan_has_no_python_udf_or_shuffle(spark, corpus_dir):
    assert not re.search(
        "Python|Arrow|Exchange|RDD",
        get_physical_plan(queries.personal_data(spark, corpus_dir)),
    )


def test_empty_tables(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(create_df(spark, [(None, None)], ANNOTATED_DDL))


def test_compiled_trees_match_fitted_model_and_are_calibrated(spark):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 10, (6000, 3))
    true_probs = np.where((features[:, 0] > 4) ^ (features[:, 1] > 6), 0.9, 0.2)
    labels = rng.random(len(true_probs)) < true_probs
    model = BoostedTrees.fit(features[:4000], labels[:4000], n_trees=4, depth=2)
    model = model.calibrated(features[4000:], labels[4000:])
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03
    features_df = create_df(
        spark, [(row,) for row in features[:50].tolist()], "features array<int>"
    )
    expected = zip(model.probabilities(features[:50]).tolist())
    assert_same_rows(features_df.select(model.probability(col("features"))), expected)
