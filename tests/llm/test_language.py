"""Tests for language identification, including held-out accuracy and score calibration."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc, explode, lit, regexp_extract_all

from runrate.llm import language, queries
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

FAST_TRAINING_CONFIG = language.TrainingConfig(steps=2000, buckets=1 << 14)
LANGS = [*SYLLABLES] * 40


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [generate_text(n, 40, lang) for n, lang in enumerate(LANGS)]
    return documents(
        spark, [*texts, None, "123", "unlabelled"], lang=[*LANGS, "xx", "xx", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.train(with_conflicting_columns(labelled), FAST_TRAINING_CONFIG)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, model):
    texts = [generate_text(f"new {n}", 8, lang) for n, lang in enumerate(LANGS)]
    unknown_lang_texts = [
        "Αυτό είναι ένα ελληνικό κείμενο",
        "これは日本語の文章です",
        "نص عربي قصير هنا",
    ]
    predictions_df = language.identify_language(
        documents(spark, texts + unknown_lang_texts), model
    )
    actual = collect_by_doc_id(predictions_df, "lang_pred", "rejected")
    assert actual[: len(LANGS)] == [(lang, False) for lang in LANGS]
    assert all(
        lang in SYLLABLES and rejected for lang, rejected in actual[len(LANGS) :]
    )


def test_prediction_uses_full_text(spark, model):
    docs = documents(
        spark, [f"{generate_text(1, 2000, 'en')} {generate_text(2, 300_000, 'de')}"]
    )
    assert collect_by_doc_id(language.identify_language(docs, model), "lang_pred") == [
        "de"
    ]


def test_handles_texts_without_letters_duplicates_and_extra_columns(spark, model):
    texts = [None, "", "12 + 3", "😀 \u0301", "schung", "schung"]
    docs = with_conflicting_columns(documents(spark, texts, [None] * 6), "score")
    rows = language.identify_language(docs, model).collect()
    assert_conflicting_columns_preserved(rows)
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:4]] == [
        ("und", 0, True)
    ] * 4
    assert rows[4] == rows[5] and rows[4].lang_pred == "de"


def test_training_is_independent_of_row_order(labelled, model):
    retrained_model = language.train(
        labelled.orderBy(desc("text")).repartition(3), FAST_TRAINING_CONFIG
    )
    assert retrained_model.languages == model.languages == ["de", "en", "ru"]
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_small_training_sample_includes_rare_language(spark):
    langs = ["en"] * 600 + ["de"] * 4
    docs = documents(
        spark, [generate_text(n, 30, lang) for n, lang in enumerate(langs)], lang=langs
    )
    small_model = language.train(
        docs, language.TrainingConfig(max_texts=20, steps=1000, buckets=1 << 12)
    )
    assert (
        collect_by_doc_id(language.identify_language(docs, small_model), "lang_pred")
        == langs
    )


def test_handles_empty_and_single_document_training_sets(spark):
    docs = documents(spark, ["hello"], lang=["en"])
    empty_model = language.train(docs.limit(0), FAST_TRAINING_CONFIG)
    single_lang_model = language.train(docs, FAST_TRAINING_CONFIG)
    assert collect_by_doc_id(
        language.identify_language(docs, empty_model), "lang_pred", "rejected"
    ) == [("und", True)]
    assert collect_by_doc_id(
        language.identify_language(docs, single_lang_model), "lang_pred", "rejected"
    ) == [("en", False)]
    assert language.identify_language(docs.limit(0), single_lang_model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    predictions_df = queries.languages(spark, source).join(
        queries.read(spark, source), "doc_id"
    )
    held_out_rows = predictions_df.filter("held_out").collect()
    assert len(held_out_rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) >= 0.98
    assert np.mean([row.rejected for row in held_out_rows]) <= 0.02


def test_scores_of_short_excerpts_are_calibrated(spark, data_dir):
    docs = queries.read(spark, str(data_dir / "sf0.01"))
    trained_model = language.train(
        docs.filter("doc_id % 2 = 0"), language.TrainingConfig(steps=5000)
    )
    word_pairs = explode(regexp_extract_all("text", lit(r"\p{L}+ \p{L}+"), 0))
    excerpts = docs.filter("doc_id % 2 = 1").select("lang", word_pairs.alias("text"))
    is_correct = (col("lang_pred") == col("lang")).cast("double")
    groups = language.identify_language(excerpts, trained_model).groupBy("rejected")
    (_, *accepted), (_, *rejected) = sorted(
        groups.agg(avg("score"), avg(is_correct)).collect()
    )
    assert accepted[0] == pytest.approx(accepted[1], abs=0.03)
    assert rejected[0] == pytest.approx(rejected[1], abs=0.15)
