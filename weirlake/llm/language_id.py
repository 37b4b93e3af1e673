"""Language identification using word frequencies with character n-gram backoff.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification"
(2016). A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its known character n-grams, using the
longest length with a match. Each text is assigned the language with the best mean word score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log10, struct

from weirlake.llm.arrays import (
    mix,
    offsets,
    run_indices,
    concat_ranges,
    run_offsets,
    rolling_hashes,
)
from weirlake.llm.cluster import checkpoint
from weirlake.llm.documents import with_struct_fields
from weirlake.llm.words import (
    NOT_LETTERS,
    TokenizedTexts,
    code_points,
    count_by_language,
    apply_text_udf,
    hash_strings,
)
from weirlake.operators.joins import join_parent
from weirlake.storage.scratch import discard

UNDETERMINED = "und"

_WHOLE_WORD = 0


@dataclass(frozen=True)
class LanguageProfiles:
    """Sparse mapping from hashed words and n-grams to their per-language ``gains``.

    The entries for feature ``i`` are at ``bounds[i]:bounds[i + 1]``. A gain is a log10 frequency
    minus the penalty value that a language receives for an unseen feature.
    """

    languages: list[str]
    max_ngram: int
    features: pd.Index
    bounds: np.ndarray
    known_by: np.ndarray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        terms = _extract_terms(TokenizedTexts.of(texts))
        gains, has_match = self._word_gains(terms.vocabulary)
        predicted = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        if self.languages:
            sizes = np.maximum(terms.sizes, 1)
            # Words in a text are highly correlated, so logits grow only as sqrt(word count).
            logits = np.array([terms.total(row) for row in gains]) / np.sqrt(sizes)
            confidence = 1 / (10 ** (logits - logits.max(axis=0))).sum(axis=0)
            scores = confidence * terms.total(has_match) / sizes
            best_language = np.array(self.languages, dtype=object)[
                logits.argmax(axis=0)
            ]
            predicted = np.where(terms.sizes > 0, best_language, predicted)
        columns = [pa.array(predicted, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _word_gains(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's gain per language, and whether any of its features matched."""
        gains = np.zeros((len(self.languages), len(words)))
        match_counts = np.zeros(len(words), dtype=np.int64)
        for length in (_WHOLE_WORD, *range(self.max_ngram, 0, -1)):
            unmatched = np.flatnonzero(match_counts == 0)
            word_idx, hashes = _extract_features(words.take(unmatched), length)
            feature_idx = self.features.get_indexer(hashes)
            word_idx = unmatched[word_idx[feature_idx >= 0]]
            feature_idx = feature_idx[feature_idx >= 0]
            sizes = self.bounds[feature_idx + 1] - self.bounds[feature_idx]
            entries = concat_ranges(self.bounds[feature_idx], sizes)
            flat_indices = self.known_by[entries] * len(words) + np.repeat(
                word_idx, sizes
            )
            np.add.at(gains.reshape(-1), flat_indices, self.gains[entries])
            match_counts += np.bincount(word_idx, minlength=len(words))
        return gains / np.maximum(match_counts, 1), match_counts > 0


def fit_language_profiles(
    docs: DataFrame, max_ngram: int = 5, max_entries: int = 4_000_000
) -> LanguageProfiles:
    """Fit word and n-gram profiles on every ``text`` with a ``lang``, including duplicate rows.

    ``max_entries`` is split into equal quotas per language and feature length, and only features
    with a frequency of at least 1 / quota are kept. Their number cannot exceed the quota, which
    bounds the data collected and broadcast for any corpus. Rarer words back off like unseen ones.
    """
    word_counts = count_by_language(docs, _term_counts)
    features = word_counts.mapInArrow(
        partial(_count_features, max_ngram),
        "lang string, length long, hash long, count long",
    )
    counts = checkpoint(
        features.groupBy("lang", "length", "hash").agg(F.sum("count").alias("n"))
    )
    totals = checkpoint(counts.groupBy("lang", "length").agg(F.sum("n").alias("total")))
    min_frequency = max(totals.count(), 1) / max_entries
    frequency_ratio = col("n") / col("total") / min_frequency
    entries = (
        join_parent(counts, totals, ["lang", "length"], "inner", spread_by="hash")
        .where(frequency_ratio >= 1)
        .select("hash", "lang", (1 + log10(frequency_ratio)).alias("gain"))
        .toArrow()
        .sort_by("hash")
    )
    discard(counts, totals)
    languages = entries["lang"].unique().sort()
    hashes = entries["hash"].to_numpy()
    bounds = run_offsets(hashes)
    return LanguageProfiles(
        languages=languages.to_pylist(),
        max_ngram=max_ngram,
        features=pd.Index(hashes[bounds[:-1]]),
        bounds=bounds,
        known_by=pc.index_in(entries["lang"], languages).to_numpy().astype(np.int64),
        gains=entries["gain"].to_numpy(),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, based only on each row's full ``text``.

    The score, from 0 to 1, is the language's softmax probability times the fraction of words with
    a known feature, so text in an unknown script scores 0. Ties go to the first language in sort
    order. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    profiles are empty. No shuffle is needed. Duplicate rows are preserved, ids are not used, and
    other columns pass through unless a new column overwrites them.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "struct<lang_pred string, score double>"
    return with_struct_fields(
        docs,
        apply_text_udf(docs, lambda texts: profiles_bc.value.predict(texts), schema),
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows that score at least ``min_score`` for a known language."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), profiles
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.where(is_confident).select("row.*")


def _extract_terms(words: TokenizedTexts) -> TokenizedTexts:
    terms = words.terms(NOT_LETTERS)
    return terms.where(pc.match_substring_regex(terms.vocabulary, r"\pL"))


def _term_counts(words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    terms = _extract_terms(words)
    return terms.vocabulary, terms.counts


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash. For n > 1, space padding marks word boundaries."""
    if length == _WHOLE_WORD:
        return np.arange(len(words)), hash_strings(words)
    padding = " " if length > 1 else ""
    chars, sizes = code_points(pc.binary_join_element_wise(padding, words, padding, ""))
    counts = np.maximum(sizes - length + 1, 0)
    return (
        run_indices(counts),
        rolling_hashes(mix(chars), length)[concat_ranges(offsets(sizes)[:-1], counts)],
    )


def _count_features(
    max_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in range(max_ngram + 1):
            word_idx, hashes = _extract_features(batch["feature"], length)
            features = pa.table(batch.select(["lang", "count"]).take(word_idx))
            grouped = features.append_column("hash", [hashes]).group_by(
                ["lang", "hash"], False
            )
            counts = grouped.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
            yield from counts.add_column(
                1, "length", [np.full(len(counts), length)]
            ).to_batches()
