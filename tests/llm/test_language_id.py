import math
import zlib

import pytest

from tests.llm.corpus import make_documents_df, make_dirty_documents
from tests.support import make_df
from weirlake.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    fit_language_profiles,
)
from weirlake.llm.queries import document_languages

LABELLED_TEXT_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [
        ("aa", "both both both kala"),
        ("bb", "both tuo tuo ruxkalar"),
        (None, "zzz"),
    ]
    return fit_language_profiles(
        make_df(spark, [*texts, ("cc", None)], LABELLED_TEXT_SCHEMA)
    )


def collect_predictions(spark, profiles, texts):
    predictions_df = identify_languages(
        make_documents_df(spark, texts), profiles
    ).orderBy("doc_id")
    return [tuple(row) for row in predictions_df.select("lang_pred", "score").collect()]


def test_held_out_accuracy(spark, corpus):
    labels_df = spark.read.parquet(f"{corpus}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = document_languages(spark, corpus).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_known_words_are_scored_by_frequency(spark, profiles):
    # "both" is three times as frequent in aa, and n occurrences have a total weight of sqrt(n).
    assert collect_predictions(spark, profiles, ["Both!", "both both both both"]) == [
        ("aa", pytest.approx(3 / 4)),
        ("aa", pytest.approx(9 / 10)),
    ]


def test_unseen_words_back_off_to_longest_known_ngrams(spark, profiles):
    texts = ["kala", "uxkala", "qxq", "qqq " * 300_000 + "tuo"]
    languages = [
        language for language, _ in collect_predictions(spark, profiles, texts)
    ]
    assert languages == ["aa", "bb", "bb", "bb"]


def test_texts_without_known_features_score_zero(spark, profiles):
    texts = [None, "", "12 ?! ́", "zzz 漢字"]
    assert collect_predictions(spark, profiles, texts) == [("und", 0)] * 3 + [("aa", 0)]


def test_model_size_respects_max_entries(spark, corpus):
    profiles = fit_language_profiles(
        spark.read.parquet(f"{corpus}/documents.parquet"), max_entries=2000
    )
    assert 0 < len(profiles.gains) <= 2000 and all(map(math.isfinite, profiles.gains))


def test_filter_returns_dirty_rows_unchanged(spark, profiles):
    docs = make_dirty_documents(make_documents_df(spark, ["kala", None, "漢字"]))
    assert (
        filter_by_language_score(docs, profiles).collect()
        == docs.where("text = 'kala'").collect()
    )


def test_handles_empty_training_data(spark, empty_corpus):
    assert document_languages(spark, empty_corpus).count() == 0
    assert collect_predictions(
        spark, fit_language_profiles(make_df(spark, [], LABELLED_TEXT_SCHEMA)), ["kala"]
    ) == [("und", 0)]
