import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, connect_duckdb, make_dirty_documents
from tests.support import assert_same_rows, make_df, get_query_plan
from weirlake.llm.divergence import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from weirlake.llm.duckdb_sql import TEXT_COUNTS
from weirlake.llm.queries import document_quality

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize("tables", ["corpus", "odd_corpus", "empty_corpus"])
def test_counts_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(data_dir).sql(TEXT_COUNTS).to_arrow_table()
    actual = document_quality(spark, data_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert not any(row["kept"] and row["base_failed"] for row in actual.to_pylist())


def test_distance_of_known_distributions():
    counts = np.array([[3, 3, 0], [0, 0, 5], [1, 0, 0]])
    expected = [0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5]
    assert jensen_shannon_distance(counts, np.array([1, 1, 0])) == pytest.approx(
        expected
    )


def test_accepts_high_quality_and_rejects_most_low_quality_documents(spark, corpus):
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    quality_df = (
        document_quality(spark, corpus)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates_df = (
        quality_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.35


def test_histogram_checks_reject_independently_and_skip_short_texts(spark):
    rng = np.random.default_rng(1)
    nouns = ["".join(rng.choice(list("abcdefgh"), 7)) for _ in range(200_000)]
    phrases = [
        f"{'the of and to'.split()[i % 4]} {noun}" for i, noun in enumerate(nouns)
    ]
    training_df = make_df(
        spark, [("xx", " ".join(phrases)), (None, "?")], "lang string, text string"
    )
    sample = " ".join(phrases[:100])
    texts = [
        " ".join(phrases),
        sample,
        sample.upper(),
        " ".join(nouns[:200]),
        " ".join(nouns[:12]),
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, texts), build_language_references(training_df)
    )
    rows = sorted(
        quality_df.select("doc_id", "kept", "n_words", "word_distance").collect()
    )
    assert [row.kept for row in rows] == [True, True, False, False, True]
    assert rows[0].n_words == 400_000 and rows[4].word_distance is None
    assert "Exchange" not in get_query_plan(quality_df)


def test_dirty_rows_fall_back_to_base_checks_without_references(spark):
    rows = evaluate_quality(
        make_dirty_documents(make_documents_df(spark, ["a b c d e f g h i j"])), []
    ).collect()
    assert [(row.kept, row.reference, row.words) for row in rows] == [
        (True, None, "mine")
    ] * 3
