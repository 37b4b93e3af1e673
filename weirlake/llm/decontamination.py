"""Benchmark decontamination by BM25 retrieval.

Spark builds an inverted index of the test items. Every passage of every document is a query against
it, and block-max WAND retrieves all items that score above a threshold. Each candidate is then
verified: enough of its question, its answer, or both combined must appear in those passages.
The corpus is read in place and never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    lit,
    log,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from weirlake.llm.arrays import offsets, rolling_hashes
from weirlake.llm.cluster import checkpoint
from weirlake.llm.wand import InvertedIndex
from weirlake.llm.words import NOT_LETTERS_OR_DIGITS, TokenizedTexts, apply_text_udf
from weirlake.operators.joins import join_parent
from weirlake.storage.scratch import discard

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

# Each entry's weights are integers summing to roughly this value, so sums and bounds are exact.
_SCORE_SCALE = 2**20

_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
_LEAKS_SCHEMA = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Leak detection settings. Words are runs of letters and digits, compared in lower case.

    A term is an n-gram of ``term_words`` words. Each item is indexed as entries of at most
    ``entry_terms`` terms. Passages are twice as long and overlap by half, so every copy of an
    entry is fully contained in a passage. ``min_score`` is a fraction of an entry's BM25 score
    against its own text. Overlap is the fraction of words covered by n-grams of ``match_words``
    words that also occur in the passages. A leak must reach both ``min_overlap`` and ``min_words``
    covered words, or cover every word of a shorter item.

    The index is broadcast in shards of about ``shard_terms`` terms, based on an upfront count. Each
    additional shard costs one more pass over the corpus but does not affect the results.
    """

    term_words: int = 2
    entry_terms: int = 64
    min_score: float = 0.3
    match_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    shard_terms: int = 2_000_000


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Add a ``leaks`` column with the id, score and overlaps of each item found in ``text``.

    ``items`` needs an integer ``item_id`` and either ``question`` and ``answer`` columns or a
    ``text`` column, whose last third is treated as the answer. The overlap of a missing part is
    null. Items with fewer than ``match_words`` words are indistinguishable from ordinary text and
    are ignored. Duplicate items count once.

    ``leaks`` is sorted by item id, and is empty if there are no items or the text is null or empty.
    Texts are never truncated. Duplicate rows are preserved, document ids are not used, and other
    columns pass through. An existing ``leaks`` column is overwritten.
    """
    postings, num_terms = _build_weighted_postings(
        _tokenize_items(items, config), config
    )
    num_shards = math.ceil(num_terms / config.shard_terms)
    result = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    for shard in range(num_shards):
        if shard:
            result = checkpoint(result)
        shard_items = postings.where(pmod("item", lit(num_shards)) == shard).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _ItemIndex(shard_items, config)
        )
        shard_leaks = apply_text_udf(docs, partial(_search, index), _LEAKS_SCHEMA)
        result = result.withColumn("leaks", sort_array(concat("leaks", shard_leaks)))
    discard(postings)
    return result


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds an item, leaving the other rows unchanged."""
    with_leaks = find_leaks(
        docs.select("text", struct("*").alias("row")), items, config
    )
    return with_leaks.where(size("leaks") == 0).select("row.*")


def _tokenize_items(items: DataFrame, config: LeakDetectionConfig) -> DataFrame:
    """Tokenize and deduplicate items. The first ``asked`` hashed ``words`` are the question."""

    def hash_tokens(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts).terms(NOT_LETTERS_OR_DIGITS)
        hashes, (text_indices, starts) = words.hashes(), words.windows(
            config.term_words
        )
        terms = rolling_hashes(hashes, config.term_words)[starts]
        term_bounds = offsets(np.bincount(text_indices, minlength=len(texts)))
        list_arrays = map(
            pa.ListArray.from_arrays, (words.bounds, term_bounds), (hashes, terms)
        )
        return pa.StructArray.from_arrays(list(list_arrays), ["words", "terms"])

    def tokenize(df: DataFrame) -> Column:
        return apply_text_udf(
            df, hash_tokens, "struct<words array<long>, terms array<long>>"
        )

    if {"question", "answer"} <= set(items.columns):
        questions = items.withColumn("text", col("question"))
        full_text = concat_ws(" ", "question", "answer").alias("text")
        items = questions.select(
            "item_id", full_text, size(tokenize(questions).words).alias("asked")
        )
    else:
        items = items.select("item_id", "text", lit(None).cast("int").alias("asked"))
    return (
        items.withColumn("parsed", tokenize(items))
        .selectExpr(
            "CAST(item_id AS long) AS item_id",
            "parsed.*",
            "coalesce(asked, size(parsed.words) - size(parsed.words) DIV 3) AS asked",
        )
        .where(size("words") >= max(config.match_words, config.term_words))
        .distinct()
        .withColumn("item", xxhash64("item_id", "words", "asked"))
    )


def _build_weighted_postings(
    items: DataFrame, config: LeakDetectionConfig
) -> tuple[DataFrame, int]:
    """Return per-item ``postings``, BM25-weighted across all items, and the total term count."""
    items = checkpoint(items)
    # The last entry of a long item overlaps the previous one so that all have the same length.
    entries = items.selectExpr(
        "item",
        "terms",
        f"explode(sequence(0, size(terms) - 1, {config.entry_terms})) AS entry",
    ).selectExpr(
        "item",
        "entry",
        f"""slice(terms, greatest(0, least(entry, size(terms) - {config.entry_terms})) + 1,
                  {config.entry_terms}) AS terms""",
    )
    num_entries, num_terms = entries.select(count("*"), F.sum(size("terms"))).first()
    if not num_entries:
        return items, 0
    occurrences = entries.select(
        "item", "entry", size("terms").alias("length"), explode("terms").alias("term")
    )
    postings = occurrences.groupBy("item", "entry", "length", "term").count()
    doc_freqs = postings.groupBy("term").agg(count("*").alias("entries"))
    idf = log(1 + (num_entries - col("entries") + 0.5) / (col("entries") + 0.5))
    length_norm = _K1 * (1 - _B + _B * col("length") * num_entries / num_terms)
    bm25 = idf * col("count") * (_K1 + 1) / (col("count") + length_norm)
    scaled_postings_sql = f"""transform(postings, p -> struct(
        entry, p.term, CAST(ceil(p.bm25 * {_SCORE_SCALE}D / own_score) AS long) AS weight))"""
    weighted = (
        join_parent(postings, doc_freqs, "term", "inner", spread_by="item")
        .withColumn("bm25", ceil(bm25 * _SCORE_SCALE))
        .groupBy("item", "entry")
        .agg(
            collect_list(struct("term", "bm25")).alias("postings"),
            F.sum("bm25").alias("own_score"),
        )
        .groupBy("item")
        .agg(flatten(collect_list(expr(scaled_postings_sql))).alias("postings"))
    )
    return checkpoint(items.drop("terms").join(weighted, "item")), num_terms


def _search(index: Broadcast, texts: pa.Array) -> pa.Array:
    return index.value.search(texts)


class _ItemIndex:
    """Inverted index for one shard of items, with their words for verifying candidates."""

    def __init__(self, items: pa.Table, config: LeakDetectionConfig):
        self._rules = config
        self._ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_numpy()
        self._words = items["words"].combine_chunks()
        postings = items["postings"].combine_chunks()
        entry_offsets, terms, weights = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        keys = pc.list_parent_indices(postings).to_numpy() << 32 | entry_offsets
        keys, entries = np.unique(keys, return_inverse=True)
        self._item_of_entry = keys >> 32
        self._index = InvertedIndex(terms, entries, weights)

    def search(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts).terms(NOT_LETTERS_OR_DIGITS)
        hashes = words.hashes()
        hits = defaultdict(dict)
        for start, entry, score in self._retrieve(words, hashes).T.tolist():
            text_idx = np.searchsorted(words.bounds, start, side="right") - 1
            scores = hits[text_idx, self._item_of_entry[entry]]
            scores[start] = max(score, scores.get(start, 0))

        leaks = [[] for _ in texts]
        stride = self._rules.entry_terms
        for (text_idx, item_idx), scores in hits.items():
            text_start, text_end = words.bounds[text_idx : text_idx + 2]
            passages = [
                hashes[max(text_start, pos - stride) : min(text_end, pos + 3 * stride)]
                for pos in scores
            ]
            if overlaps := self._verify(item_idx, passages):
                score = min(1.0, max(scores.values()) / _SCORE_SCALE)
                leaks[text_idx].append((self._ids[item_idx], score, *overlaps))
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _retrieve(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Query the index with every passage, using the offset of its first word as the query id."""
        stride = self._rules.entry_terms
        vocab_size = len(self._index.terms)
        text_indices, positions = words.windows(self._rules.term_words)
        terms = self._index.terms.get_indexer(
            rolling_hashes(hashes, self._rules.term_words)[positions]
        )
        text_starts, positions, terms = (
            arr[terms >= 0] for arr in (words.bounds[text_indices], positions, terms)
        )
        passage_starts = positions - (positions - text_starts) % stride
        passages = np.concatenate(
            [passage_starts, np.maximum(passage_starts - stride, text_starts)]
        )
        queries = np.divmod(
            np.unique(passages * vocab_size + np.tile(terms, 2)), vocab_size
        )
        return self._index.retrieve(
            *queries, math.ceil(self._rules.min_score * _SCORE_SCALE)
        )

    def _verify(
        self, item_idx: int, passages: list[np.ndarray]
    ) -> list[float | None] | None:
        """Return the question and answer overlaps if they indicate a leak, otherwise None."""
        config = self._rules
        words = self._words[item_idx].values.to_numpy()
        passage_ngrams = np.concatenate(
            [rolling_hashes(passage, config.match_words) for passage in passages]
        )
        matches = np.isin(rolling_hashes(words, config.match_words), passage_ngrams)
        covered = np.convolve(matches, np.ones(config.match_words)) > 0
        question, answer = np.split(covered, [self._asked[item_idx]])
        is_leak = covered.all() or any(
            part.sum() >= max(config.min_words, config.min_overlap * len(part))
            for part in (question, answer, covered)
        )
        overlaps = [part.mean() if len(part) else None for part in (question, answer)]
        return overlaps if is_leak else None
