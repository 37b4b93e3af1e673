import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    connect_duckdb,
    make_edge_case_texts,
    make_dirty_documents,
    split_words,
)
from tests.support import assert_same_rows
from weirlake.llm.duckdb_sql import UNIGRAM_SCORES
from weirlake.llm.elias_fano import EliasFano, PackedInts
from weirlake.llm.language_model import QUANTIZATION_STEP, Smoothing, TrigramModel
from weirlake.llm.queries import document_log_probabilities

pytestmark = pytest.mark.usefixtures("side_by_side")

SMOOTHING = Smoothing(bigram=3, trigram=2)
NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, 2**50), min_size=1)


class ReferenceModel:
    """Dictionary-based reference implementation of ``TrigramModel``. ``None`` is the EOS token."""

    def __init__(self, texts):
        self.counts, self.contexts = Counter(), Counter()
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            for start in range(len(ngram)):
                self.counts[ngram[start:]] += 1
                self.contexts[ngram[start:-1]] += 1
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def ngrams(text):
        tokens = [None, *split_words(ascii_lower(text)), None]
        return [
            tuple(tokens[max(0, end - 3) : end]) for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        ngram_count = self.counts[ngram]
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (ngram_count + 0.1) / (
                context_count + 0.1 * (len(self.vocabulary) + 1)
            )
        prior = SMOOTHING.bigram if len(ngram) == 2 else SMOOTHING.trigram
        return (ngram_count + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def expects(self, text):
        ngrams = self.ngrams(text)
        score = sum(log10(self.probability(ngram)) for ngram in ngrams)
        return pytest.approx(score, abs=QUANTIZATION_STEP * len(ngrams))


@settings(deadline=None, database=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_indexing_and_search_match_numpy(values, targets):
    values = np.sort(values)
    targets = np.concatenate([targets, values, values + 1])
    sequence = EliasFano(memoryview(EliasFano.encode(values)))
    indices, is_equal = sequence.successor(targets)
    assert np.array_equal(sequence[np.arange(len(values))], values)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))


def test_encoded_sequences_are_compact():
    values = np.random.default_rng(1).integers(-500, 500, 8000)
    packed = PackedInts.encode(values)
    assert np.array_equal(PackedInts(memoryview(packed))[np.arange(8000)], values)
    assert len(packed) < 10_100
    assert len(EliasFano.encode(np.cumsum(values + 500))) < 11_100


def test_scores_match_reference_model_with_shards_and_hot_bigrams(vast, tmp_path):
    texts = [
        *make_edge_case_texts(),
        " ".join(f"w{n % 50} hot pair" for n in range(300)),
        "never seen",
    ]
    is_training = col("doc_id") % 4 != 3
    model = TrigramModel(vast, str(tmp_path))
    rows = sorted(
        model.fit_and_score(
            make_documents_df(vast, texts), is_training, SMOOTHING
        ).collect()
    )
    reference_model = ReferenceModel(
        text for doc_id, text in enumerate(texts) if doc_id % 4 != 3
    )
    assert [row.score for row in rows] == list(map(reference_model.expects, texts))
    assert (
        model.shards().count() > 3
        and vast.read.parquet(f"{tmp_path}/hot_pairs").count() > 0
    )
    for context in [(None,), (None, "echo"), ("hot", "pair"), ("never", "seen")]:
        next_word_probs = [
            reference_model.probability((*context, word))
            for word in [*reference_model.vocabulary, "other"]
        ]
        assert sum(next_word_probs) == pytest.approx(1)


def test_saved_model_scores_unseen_and_dirty_documents(spark, tmp_path):
    training_texts = ["a b c a b d", None, "b c a"]
    texts = ["A b c x a b " * 50_000, None, "c a b"]
    TrigramModel(spark, tmp_path.as_uri()).fit(
        make_dirty_documents(make_documents_df(spark, training_texts)), SMOOTHING
    )
    rows = (
        TrigramModel(spark, str(tmp_path))
        .score(make_dirty_documents(make_documents_df(spark, texts)))
        .collect()
    )
    assert [row.score for row in sorted(rows)] == list(
        map(ReferenceModel(training_texts).expects, texts)
    )


def test_unigram_columns_match_sql_and_trigrams_improve_held_out_scores(spark, corpus):
    scores = document_log_probabilities(spark, corpus).toArrow()
    held_out_ids = [
        doc_id
        for doc_id in scores["doc_id"].to_pylist()
        if zlib.crc32(b"%d" % doc_id) % 10 == 0
    ]
    connection = connect_duckdb(corpus)
    connection.execute(f"CREATE TABLE held_out AS SELECT unnest({held_out_ids})")
    assert_same_rows(
        scores.drop_columns("score"), connection.sql(UNIGRAM_SCORES).to_arrow_table()
    )
    held_out_rows = scores.filter(scores["held_out"]).to_pylist()
    assert sum(row["score"] - row["base_score"] for row in held_out_rows) > 0


def test_handles_empty_training_data(spark, tmp_path):
    model = TrigramModel(spark, str(tmp_path))
    assert model.fit_and_score(make_documents_df(spark, []), lit(True)).collect() == []
    assert model.score(make_documents_df(spark, ["a b"])).collect() == [
        (0, 3, 0, 0, 0, 0)
    ]
