import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    connect_duckdb,
    make_edge_case_texts,
    make_dirty_documents,
    split_words,
)
from tests.support import assert_same_rows
from weirlake.llm.arrays import argsort_hashes, mix
from weirlake.llm.duckdb_sql import WORDS_WITHOUT_REPEATS
from weirlake.llm.queries import documents_without_repeats
from weirlake.llm.substrings import _CANDIDATE_DTYPE, _levels, remove_repeated_spans

pytestmark = pytest.mark.usefixtures("side_by_side")


def windows(text, length):
    words = split_words(text)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


@pytest.mark.parametrize("tables", ["corpus", "empty_corpus"])
def test_remaining_words_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(data_dir).sql(WORDS_WITHOUT_REPEATS).to_arrow_table()
    assert_same_rows(
        documents_without_repeats(spark, data_dir).drop("longest_repeat"), expected
    )


def test_edge_case_texts_match_reference_across_buckets_and_levels(vast, odd_corpus):
    result = documents_without_repeats(vast, odd_corpus).toArrow().sort_by("doc_id")
    expected = connect_duckdb(odd_corpus).sql(WORDS_WITHOUT_REPEATS).to_arrow_table()
    assert_same_rows(result.drop_columns("longest_repeat"), expected)

    texts = make_edge_case_texts()
    longest_repeats = [0] * len(texts)
    for length in (20, 40, 80, 160, 320):
        counts = Counter(window for text in texts for window in windows(text, length))
        for doc_id, text in enumerate(texts):
            if any(counts[window] > 1 for window in windows(text, length)):
                longest_repeats[doc_id] = length
    assert (
        result["longest_repeat"].to_pylist() == longest_repeats
        and max(longest_repeats) == 160
    )


def test_removed_spans_and_whitespace_on_dirty_input(spark):
    texts = [" a b c ", "x\n\na b  c\ty\nz a b c", "A b c a b", None, "q q q q q"]
    rows = sorted(
        remove_repeated_spans(
            make_dirty_documents(make_documents_df(spark, texts)), min_words=3
        ).collect()
    )
    assert [(row.text, row.removed) for row in rows] == [
        (" a b c ", []),
        ("x\n\ny\nz ", [(1, 4), (6, 9)]),
        ("A b c a b", []),
        (None, []),
        ("q ", [(1, 5)]),
    ]


def test_removes_repeat_at_end_of_very_long_text(spark):
    text = " ".join(f"w{i % 300_000}" for i in range(300_025))
    (row,) = remove_repeated_spans(make_documents_df(spark, [text])).collect()
    assert row.removed == [(300_000, 300_025)] and row.text.endswith("w299999 ")


def make_overlapping_texts(seed, count):
    """Generate synthetic texts with overlapping, nested, periodic and near-duplicate passages."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 3)):
            new_words = [f"w{rng.randrange(40)}" for _ in range(rng.randint(1, 50))]
            existing = rng.choice(rng.choice([texts, texts[-3:]]) or [new_words])
            index = rng.randrange(len(existing))
            edited = [*existing[:index], "edit", *existing[index + 1 :]]
            periodic = new_words[: rng.randint(1, 3)] * rng.randint(2, 20)
            words += rng.choice(
                [
                    new_words,
                    existing,
                    existing[index:],
                    existing[: index + 1],
                    edited,
                    periodic,
                ]
            )
        texts.append(words[:100])
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("min_words", [3, 8])
def test_longest_repeats_of_overlapping_passages(vast, min_words):
    texts = make_overlapping_texts(seed=min_words, count=60)
    longest_repeats = [0] * len(texts)
    for length in (min_words * 2**level for level in range(6)):
        counts = Counter(window for text in texts for window in windows(text, length))
        for doc_id, text in enumerate(texts):
            if any(counts[window] > 1 for window in windows(text, length)):
                longest_repeats[doc_id] = length
    rows = sorted(
        remove_repeated_spans(make_documents_df(vast, texts), min_words).collect()
    )
    assert [row.longest_repeat for row in rows] == longest_repeats


def test_long_repeats_do_not_generate_a_candidate_per_word(spark):
    text = " ".join(f"w{i}" for i in range(400))
    num_copies = 12
    candidate_counts = {
        2
        * length: sum(len(row.candidates) for row in level_df.collect())
        // _CANDIDATE_DTYPE.itemsize
        for length, level_df in _levels(
            make_documents_df(spark, [text] * num_copies), min_words=20
        )
    }
    assert [
        candidate_counts[length] / num_copies for length in (40, 80, 160, 320, 640)
    ] == [10, 9, 7, 3, 0]


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_argsort_orders_hashes_that_differ_only_in_low_bits(count):
    rng = np.random.default_rng(count)
    hashes = mix(rng.integers(0, 50, count)) ^ rng.integers(0, 4, count)
    assert np.array_equal(argsort_hashes(hashes), np.argsort(hashes, kind="stable"))
