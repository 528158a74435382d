"""Tests for language identification, evaluated by accuracy on held-out documents."""

import unicodedata
import zlib

import numpy as np
import pandas as pd
import pytest

from riskfold.llm import jobs
from riskfold.llm.language import (
    UNDETERMINED,
    drop_rejected,
    fit_languages,
    identify_languages,
)
from tests.helpers import as_pandas, as_tuples, read_table_rows
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

# The synthetic language "xx" is written in two scripts.
LANGUAGE_STYLE_PAIRS = [("en", "en"), ("de", "de"), ("xx", "ru"), ("xx", "el")]
EXAMPLES = [
    (seed, generate_text(seed, 20 + 5 * seed, style), lang)
    for seed in range(60)
    for lang, style in LANGUAGE_STYLE_PAIRS
]
INVALID_EXAMPLES = [
    (None, None, "zz"),
    (1, "123", "zz"),
    (2, generate_text(0, 50, "fi"), None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        with_clashing_columns(documents(spark, EXAMPLES + INVALID_EXAMPLES))
    )


def test_fits_centroid_per_script_and_accepts_short_texts(spark, model):
    held_out = [
        (n, generate_text(100 + n, n, style), lang)
        for n in (6, 12, 50, 400, 20_000)
        for lang, style in LANGUAGE_STYLE_PAIRS
    ]
    predictions = as_pandas(
        identify_languages(documents(spark, held_out), model).drop("text"), "doc_id"
    )
    assert set(model.languages) == {"de", "en", "xx"}
    assert (
        predictions.lang_pred == predictions.lang
    ).all() and not predictions.rejected.any()
    greek_df = documents(spark, held_out[-1:])
    single_centroid_model = fit_languages(documents(spark, EXAMPLES), 1)
    score, single_centroid_score = (
        identify_languages(greek_df, m).first().score
        for m in (model, single_centroid_model)
    )
    assert score > 1.25 * single_centroid_score


def test_vowel_signs_distinguish_languages_with_same_consonants(spark):
    rows = [
        (seed, generate_text(seed, 40, lang), lang)
        for seed in range(30)
        for lang in ("hi", "mr")
    ]
    predictions = identify_languages(
        documents(spark, rows[40:]), fit_languages(documents(spark, rows[:40]))
    )
    assert predictions.where("lang_pred = lang AND NOT rejected").count() == 20


def test_normalizes_accents_and_ignores_standalone_combining_marks(spark, model):
    text = generate_text(999, 50, "de")
    docs = documents(
        spark,
        enumerate([text, unicodedata.normalize("NFD", text), "\u0301 1\ufe0f\u20e3"]),
    )
    composed, decomposed, marks_only = as_tuples(
        identify_languages(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert "ü" in text and composed[1:] == decomposed[1:]
    assert marks_only[1:] == (UNDETERMINED, 0)


def test_unknown_languages_are_rejected(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(0, 200, "fi")),
            (2, "これは日本語の文章です。" * 9),
            (3, generate_text(999, 200)),
        ],
    )
    assert as_tuples(drop_rejected(docs, model).select("doc_id")) == [(3,)]
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} <= set(
        model.languages
    )


def test_edge_case_rows_get_well_defined_predictions(spark, model):
    text = generate_text(999, 50, "de")
    rows = [
        (None, text, None, None),
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 ½"),
        (4, text),
        (4, text),
    ]
    predictions = identify_languages(
        with_clashing_columns(documents(spark, rows)).selectExpr("*", "'old' AS score"),
        model,
    )
    actual = as_tuples(
        predictions.selectExpr("doc_id", "lang_pred", "score > 0", "rejected")
    )
    known = ("de", True, False)
    unknown = (UNDETERMINED, False, True)
    assert [row[1:] for row in actual] == [
        known,
        unknown,
        unknown,
        unknown,
        known,
        known,
    ]
    assert preserves_clashing_columns(predictions)
    assert (
        identify_languages(documents(spark, [(1, "ü")]), model).first().lang_pred
        == "de"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_training_sample_is_independent_of_partitioning_and_duplicates(spark):
    baseline_model, shuffled_model = (
        fit_languages(df, max_examples_per_language=10)
        for df in (
            documents(spark, EXAMPLES),
            documents(spark, EXAMPLES[::-1] + EXAMPLES[:1] * 200).repartition(5),
        )
    )
    assert (
        np.array_equal(baseline_model.centroids, shuffled_model.centroids)
        and baseline_model.typical == shuffled_model.typical
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert {
        row.lang_pred for row in identify_languages(docs, fit_languages(docs)).collect()
    } == {"a"}
    assert (
        identify_languages(docs, fit_languages(documents(spark, []))).first().lang_pred
        == UNDETERMINED
    )


def test_job_is_accurate_on_held_out_set_and_accepts_high_quality_documents(
    spark, small_data
):
    predictions = as_pandas(jobs.language_predictions(spark, small_data), "doc_id")
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(1000)
    ]
    assert predictions.score.between(0, 1).all()
    held_out = predictions[predictions.held_out].merge(
        pd.DataFrame(read_table_rows(small_data, "documents"))
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert (
        not predictions.merge(pd.DataFrame(read_table_rows(small_data, "labels")))
        .query("quality == 1")
        .rejected.any()
    )
