"""Tests for language identification, evaluated on held-out documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from gustline.llm import queries
from gustline.llm.language_id import fit_languages, identify_languages
from tests.llm.corpus import documents, read_corpus_table, add_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

DDL = "lang string, text string"

# Two synthetic languages, the second of which is written in two scripts.
SYLLABLES = [
    ("ka", "ka ki ko ta to na mi"),
    ("su", "sul ver den bra lum or"),
    ("su", "сул вер ден бра лум ор"),
]


def random_sentence(rng, syllables, n_words=30):
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_sentence(rng, syllables))
        for lang, syllables in SYLLABLES
        for _ in range(200)
    ]
    rows += [("su", random_sentence(rng, SYLLABLES[0][1])) for _ in range(25)]
    rows += [(None, "zzz"), ("digits", "123"), ("nothing", None), *rows[:1] * 300]
    return add_conflicting_columns(create_df(spark, rows, DDL))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled, sample_per_language=150)


def test_held_out_accuracy_on_corpus(spark, corpus_dir):
    true_labels = dict(read_corpus_table(corpus_dir, "documents", "doc_id", "lang"))
    result = collect_rows(queries.language_predictions(spark, corpus_dir))
    assert sorted(row[:2] for row in result) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, *_ in result
                if held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score, _ in result)
    assert np.mean([rejected for *_, rejected in result]) < 0.005


def test_multiple_centroids_cover_two_scripts_despite_label_noise(model):
    rng = random.Random(2)
    for lang, syllables in SYLLABLES:
        predictions = [
            model.identify(random_sentence(rng, syllables, n_words))
            for n_words in range(2, 100)
        ]
        assert {
            (predicted_lang, rejected) for predicted_lang, _, rejected in predictions
        } == {(lang, False)}


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_languages(labelled.repartition(5), sample_per_language=150)
    assert (
        np.array_equal(refit_model.centroids, model.centroids)
        and refit_model.least_scores == model.least_scores
    )


def test_handles_edge_case_texts_and_unknown_languages(spark, model):
    known_lang_text = random_sentence(random.Random(3), SYLLABLES[0][1], 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ = 😀"),
        (None, known_lang_text),
        (None, known_lang_text.upper()),
        (4, "η γρήγορη καφέ αλεπού πηδά"),
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    expected = [(doc_id, True, True, True) for doc_id in (1, 2, 3)]
    expected += [
        (None, False, False, False),
        (None, False, False, False),
        (4, False, False, True),
    ]
    assert_same_rows(
        predictions_df.select(
            "doc_id", col("lang_pred") == "und", col("score") == 0, "rejected"
        ),
        expected,
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    model = fit_languages(create_df(spark, [(None, "some words")], DDL))
    assert [model.identify(text) for text in ("words", "42")] == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def test_fit_raises_on_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_languages(create_df(spark, [(str(n), "word") for n in range(300)], DDL))
