"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    BENCHMARK_QUESTION,
    make_documents_df,
    connect_duckdb,
    make_dirty_documents,
)
from tests.support import make_df, get_query_plan
from weirlake.llm.decontamination import (
    LeakDetectionConfig,
    drop_contaminated,
    find_leaks,
)
from weirlake.llm.queries import contaminated_documents
from weirlake.llm.wand import InvertedIndex

pytestmark = pytest.mark.usefixtures("side_by_side")

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ANSWER = "it is the slow green Marrow"


def make_filler_text(length, prefix="f"):
    return " ".join(f"{prefix}{i}" for i in range(length))


def collect_leaks(spark, texts, benchmark_df, config=LeakDetectionConfig()):
    leaks_df = find_leaks(make_documents_df(spark, texts), benchmark_df, config).select(
        "doc_id", "leaks"
    )
    return [row.leaks for row in sorted(leaks_df.collect())]


@pytest.mark.parametrize("block_size", [1, 4, 32])
@pytest.mark.parametrize("threshold", [1, 150, 400, 10_000])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    density = 1 / np.arange(1, 41)[:, None]
    weights = rng.integers(1, 12, (40, 300)) ** 2 * (rng.random((40, 300)) < density)
    queries = rng.random((50, 40)) < 0.4
    index = InvertedIndex(*np.nonzero(weights), weights[weights > 0], block_size)
    query_ids, terms = np.nonzero(queries & weights.any(axis=1))
    actual = index.retrieve(query_ids, index.terms.get_indexer(terms), threshold)
    scores = queries @ weights
    expected = [[*pair, scores[*pair]] for pair in np.argwhere(scores >= threshold)]
    assert sorted(actual.T.tolist()) == expected


def test_detects_all_exact_matches_and_no_unrelated_documents(spark, corpus):
    rows = contaminated_documents(spark, corpus).collect()
    detected_pairs = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    join_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON "
    prefix_or_suffix_condition = (
        "contains(d.text, left(b.text, 30)) OR contains(d.text, right(b.text, 30))"
    )
    exact_matches, partial_matches = (
        set(connect_duckdb(corpus).sql(join_sql + condition).fetchall())
        for condition in ("contains(d.text, b.text)", prefix_or_suffix_condition)
    )
    assert exact_matches and exact_matches <= detected_pairs <= partial_matches


def test_score_is_normalized_bm25(spark):
    items = ["a a b c d e f g h i j k", "a b x y z", "a q r s t u v"]
    lengths = [len(item.split()) for item in items]
    term_counts = Counter(items[0].split())

    def bm25(term):
        doc_freq = sum(term in item.split() for item in items)
        length_norm = 1.2 * (0.25 + 0.75 * lengths[0] / np.mean(lengths))
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_counts[term] * 2.2 / (term_counts[term] + length_norm)

    benchmark_df = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    [[leak]] = collect_leaks(
        spark, ["a a b c d e f g h"], benchmark_df, LeakDetectionConfig(term_words=1)
    )
    expected_score = sum(map(bm25, "abcdefgh")) / sum(map(bm25, term_counts))
    assert leak == (0, pytest.approx(expected_score, abs=1e-4), 1, 1 / 4)


def test_question_and_answer_are_verified_separately(spark):
    items = [
        (7, BENCHMARK_QUESTION, BENCHMARK_ANSWER),
        (8, make_filler_text(9, "q"), None),
        (9, None, None),
        (6, "Why?", make_filler_text(9)),
    ]
    benchmark_df = make_df(spark, items, "item_id long, question string, answer string")
    words = BENCHMARK_QUESTION.split()
    texts = [
        f"{BENCHMARK_QUESTION.title()}?\n- {BENCHMARK_ANSWER}.",
        BENCHMARK_QUESTION,
        BENCHMARK_QUESTION.replace("Quillbrook", "Elsewhere"),
        " x ".join(" ".join(words[start : start + 3]) for start in range(12)),
        BENCHMARK_ANSWER,
        make_filler_text(9, "q"),
        make_filler_text(9),
    ]
    overlaps = [
        [(leak[0], *leak[2:]) for leak in leaks]
        for leaks in collect_leaks(spark, texts, benchmark_df)
    ]
    assert overlaps[:5] == [[(7, 1, 1)], [(7, 1, 0)], [(7, 13 / 14, 0)], [], []]
    assert overlaps[5:] == [[(8, 1, None)], [(6, 0, 1)]]


def test_detects_leaks_regardless_of_offset_and_shard_count(spark):
    long_question = make_filler_text(300, "e")
    benchmark_df = make_df(
        spark,
        [
            (1, BENCHMARK_QUESTION),
            (1, BENCHMARK_QUESTION),
            (2, long_question),
            (None, "too short"),
        ],
        BENCHMARK_SCHEMA,
    )
    texts = [
        f"{make_filler_text(length)} {BENCHMARK_QUESTION} {make_filler_text(70)}"
        for length in (*range(50, 130), 200_000)
    ]
    text_at_threshold = make_filler_text(100, "e")
    text_below_threshold = make_filler_text(99, "e")
    texts += [
        f"{BENCHMARK_QUESTION} {long_question}",
        text_at_threshold,
        text_below_threshold,
        BENCHMARK_QUESTION[:30],
        "too short",
    ]
    leaks_by_doc = collect_leaks(spark, texts, benchmark_df)
    expected = [[1]] * 81 + [[1, 2], [2], [], [], []]
    assert [[leak.item_id for leak in leaks] for leaks in leaks_by_doc] == expected
    assert (
        collect_leaks(spark, texts, benchmark_df, LeakDetectionConfig(shard_terms=120))
        == leaks_by_doc
    )


def test_filter_preserves_dirty_rows_without_shuffle(spark):
    docs = make_documents_df(spark, [None, "", BENCHMARK_QUESTION, "clean"])
    benchmark_df = make_df(spark, [(None, BENCHMARK_QUESTION)], BENCHMARK_SCHEMA)
    actual = drop_contaminated(make_dirty_documents(docs), benchmark_df).collect()
    assert actual == [
        row
        for row in make_dirty_documents(docs).collect()
        if row.text != BENCHMARK_QUESTION
    ]
    assert "Exchange" not in get_query_plan(drop_contaminated(docs, benchmark_df))


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    assert collect_leaks(
        spark, [BENCHMARK_QUESTION], make_df(spark, [], BENCHMARK_SCHEMA)
    ) == [[]]
    assert (
        collect_leaks(
            spark, [], make_df(spark, [(1, BENCHMARK_QUESTION)], BENCHMARK_SCHEMA)
        )
        == []
    )
