"""Test that the trigram model limits per-token sorting and searching while remaining exact."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_documents_df, make_edge_case_texts
from weirlake.llm import arrays, vocabulary
from weirlake.llm.elias_fano import EliasFano, PackedInts
from weirlake.llm.language_model import (
    Smoothing,
    TrigramModel,
    _ModelStatistics,
    _sum_trigram_counts,
)
from weirlake.llm.parcels import ShuffleRouter, get_records_per_bucket, unpack
from weirlake.llm.trie import Trie, encode_level, write_trie
from weirlake.operators.sizing import BUCKET_ROWS

NUM_TOKENS = 50_000


@pytest.fixture
def compared(monkeypatch):
    """Record the lengths of the 64-bit arrays passed to NumPy sorts and binary searches."""
    lengths = []

    def install_spy(name, arg_index):
        original = getattr(np, name)

        def spy(*args, **kwargs):
            if args[arg_index].itemsize == 8:
                lengths.append(len(args[arg_index]))
            return original(*args, **kwargs)

        monkeypatch.setattr(np, name, spy)

    for name, arg_index in (("unique", 0), ("argsort", 0), ("searchsorted", 1)):
        install_spy(name, arg_index)
    return lengths


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the number of records sent to each bucket in every trigram shuffle."""
    bucket_sizes = []
    original_receive = ShuffleRouter.receive

    def receive_spy(router, packed_df, *args):
        if router.fields > 3:
            bucket_ids = [
                unpack(row.records, router.fields)[0] for row in packed_df.collect()
            ]
            bucket_sizes.append(np.bincount(np.concatenate(bucket_ids)))
        return original_receive(router, packed_df, *args)

    monkeypatch.setattr(ShuffleRouter, "receive", receive_spy)
    return bucket_sizes


def make_diverse_texts():
    """Generate synthetic texts with no frequent trigrams."""
    return [
        " ".join(map(str, row))
        for row in np.random.default_rng(5).integers(0, 60, (40, 49))
    ]


def make_skewed_trigrams(seed):
    """Generate skewed word IDs, a few of which collide with common IDs in their low 32 bits."""
    rng = np.random.default_rng(seed)
    return rng.zipf(1.5, (3, NUM_TOKENS)) % 2**20 + 2**32 * (
        rng.random((3, NUM_TOKENS)) < 0.01
    )


def test_trie_traversal_avoids_per_level_sorts(tmp_path, compared):
    stored_paths, levels, values, parents = (
        make_skewed_trigrams(1).T.tolist(),
        [],
        {},
        {(): 0},
    )
    for depth in (1, 2, 3):
        nodes = sorted({tuple(path[:depth]) for path in stored_paths})
        values |= {node: index % 101 - 50 for index, node in enumerate(nodes)}
        fields = np.array(
            [(parents[node[:-1]], node[-1], values[node]) for node in nodes]
        )
        levels.append(encode_level(len(parents), *fields.T))
        parents = {node: index for index, node in enumerate(nodes)}
    write_trie(f"{tmp_path}/trie", levels)

    query_paths = make_skewed_trigrams(2)
    assert Trie(f"{tmp_path}/trie").path_sums(query_paths).tolist() == [
        sum(values.get(tuple(path[:depth]), 0) for depth in (1, 2, 3))
        for path in query_paths.T.tolist()
    ]
    assert sum(compared) <= NUM_TOKENS


@pytest.mark.parametrize("words", [2**20, 2**40])
def test_duplicate_trigrams_are_merged_without_per_level_sorts(compared, words):
    paths = make_skewed_trigrams(3) % words
    keys = np.vstack([paths[0] % 7, paths])
    merged = _sum_trigram_counts(
        np.vstack([keys, np.full(NUM_TOKENS, 2**30)]), range(7)
    )
    key_counts = Counter(map(tuple, keys.T.tolist()))
    assert sorted(merged.T.tolist()) == sorted(
        [*key, n * 2**30] for key, n in key_counts.items()
    )
    assert sum(compared) <= NUM_TOKENS


def test_most_unigram_and_bigram_lookups_avoid_binary_search(compared):
    word_ids, prev_word_ids, _ = make_skewed_trigrams(4)
    last_ids = np.array([0, 1, 9, 2**18, 2**33])
    counts = np.array([0, 90, 40, 2, 1])
    hot_bigrams = {(5, 6): 30, (6, 5): 20, (40, 1): 10}
    bigram_keys = np.array(
        [word_id << 31 | prev_word_id for word_id, prev_word_id in hot_bigrams]
    )
    stats = _ModelStatistics(
        Smoothing(),
        1,
        1,
        last_ids,
        counts,
        1,
        bigram_keys,
        np.array([*hot_bigrams.values()]),
    )
    word_ids[:4] = 0, 2**18 - 1, 2**18, 2**18 + 1

    assert np.array_equal(
        stats.count(word_ids), counts[(word_ids[:, None] > last_ids).sum(axis=1)]
    )
    assert list(stats.hot_count(word_ids, prev_word_ids)) == [
        hot_bigrams.get(p, 0) for p in zip(word_ids, prev_word_ids)
    ]
    assert sum(compared) < NUM_TOKENS / 2


def test_fit_and_score_shuffles_tokens_once(vast, tmp_path, shuffled):
    docs_df = make_documents_df(vast, make_diverse_texts())
    model = TrigramModel(vast, str(tmp_path))
    rows = sorted(model.fit_and_score(docs_df, col("doc_id") % 10 != 0).collect())
    assert [bucket_sizes.sum() for bucket_sizes in shuffled] == [
        sum(row.n_tokens for row in rows)
    ]
    assert rows == sorted(model.score(docs_df).collect())


def test_frequent_trigram_scores_consistently_without_bucket_skew(
    vast, tmp_path, shuffled
):
    docs_df = make_documents_df(vast, [*make_diverse_texts(), *["1 " * 50] * 70])
    model = TrigramModel(vast, str(tmp_path))
    rows = sorted(model.fit_and_score(docs_df, col("doc_id") % 10 != 0).collect())
    assert max(
        bucket_sizes.max() for bucket_sizes in shuffled
    ) < 2 * get_records_per_bucket(vast)
    assert rows == sorted(model.score(docs_df).collect())


@pytest.mark.parametrize("step", [1, 50])
def test_dense_and_sparse_searches_only_match_within_bounds(step):
    values = np.cumsum(np.random.default_rng(6).zipf(1.5, 5000))
    targets = np.concatenate([values[1000:4000:step], values[1000:4000:step] + 1])
    bounds = np.full(len(targets), 2000), np.full(len(targets), 3000)
    indices, is_equal = EliasFano(memoryview(EliasFano.encode(values))).successor(
        targets, bounds
    )
    assert np.array_equal(is_equal, np.isin(targets, values[2000:3000]))
    assert np.array_equal(values[indices[is_equal]], targets[is_equal])


def test_large_vocabulary_uses_shuffled_hash_join(vast, tmp_path, monkeypatch):
    def compute_scores(session, name):
        docs_df = make_documents_df(session, make_edge_case_texts()).withColumn(
            "doc_id", (col("doc_id") - 5) * 2**40
        )
        model = TrigramModel(session, f"{tmp_path}/{name}")
        return sorted(model.fit_and_score(docs_df, col("doc_id") % 3 != 0).collect())

    def checkpoint_spy(df, checkpoint=vocabulary.checkpoint):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    session = vast.newSession()
    plans = []
    expected = compute_scores(vast, "whole")
    session.conf.set(BUCKET_ROWS, 20)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(vocabulary, "checkpoint", checkpoint_spy)
    assert compute_scores(session, "in_parts") == expected
    assert "ShuffledHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]


@pytest.mark.parametrize("count", [0, 1, 1023, 1024])
@pytest.mark.parametrize(
    "widths", [(0, 3), (5, 54), (23, 23, 23), (63, 63, 63), (40, 0, 14)]
)
def test_radix_argsort_matches_lexsort(count, widths):
    rng = np.random.default_rng(count)
    keys = [rng.choice(rng.integers(0, 2**width, 12), count) for width in widths]
    assert np.array_equal(arrays.radix_argsort(*keys), np.lexsort(keys[::-1]))


@pytest.mark.parametrize("count", [0, 1, 8, 61])
def test_packed_ints_round_trip_at_every_bit_width(count):
    for width in range(57):
        values = np.random.default_rng(width).integers(0, 2**width, count) - 7
        packed = PackedInts(memoryview(PackedInts.encode(values)))
        assert np.array_equal(packed[np.arange(count)], values)
