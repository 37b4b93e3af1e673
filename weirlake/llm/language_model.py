"""Score texts with a trigram model stored as a sharded Elias-Fano trie.

Every n-gram in the training texts is counted, with no pruning. Each order is smoothed towards the
next lower order by a Dirichlet prior (MacKay and Peto, 1995)::

    P(w)       = (c(w) + 0.1) / (N + 0.1 * (V + 1))
    P(w | v)   = (c(v w) + a * P(w)) / (c(v) + a)
    P(w | u v) = (c(u v w) + b * P(w | v)) / (c(u v) + b)

A text starts after an end token, so its first word has only that token as context.

The trie stores n-grams in reverse, from a word to its predecessors. A node holds its n-gram's
smoothed log probability relative to the backed-off estimate, plus the backoff weight for the next
word. A text's log probability is therefore its unigram score plus the sum of all nodes on its
tokens' paths, and each token needs only one shard, keyed by its last two words. The trie is never
collected or broadcast. Tokens are shuffled to the shards, which return per-document sums. Fitting
and scoring in one call share that shuffle: the task that writes a shard also looks up its tokens.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, when

from weirlake.llm.arrays import (
    argsort_hashes,
    apply_in_chunks,
    mix,
    offsets,
    run_indices,
    run_offsets,
    run_sums,
    radix_argsort,
)
from weirlake.llm.cluster import checkpoint
from weirlake.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleRouter,
    get_records_per_bucket,
    choose_num_buckets,
)
from weirlake.llm.trie import Trie, encode_level, write_trie
from weirlake.llm.vocabulary import (
    END,
    UNKNOWN,
    TokenBlock,
    encode_blocks,
    map_blocks,
    build_vocabulary,
    build_word_blocks,
)
from weirlake.storage.files import Folder
from weirlake.storage.scratch import discard

# Stored log10 values are quantized to multiples of this step and take about 12 bits each.
QUANTIZATION_STEP = 2.0**-9

_PSEUDOCOUNT = 0.1

# A hot bigram accounts for at least this fraction of all tokens, so there are at most a million.
_HOT_BIGRAM_FRACTION = 1e-6

# Bounds the broadcast of one value per shard. Past this limit, shards grow in size instead.
_MAX_SHARDS = 2**22

# Lookup table size for the most frequent words, which cover most tokens. Others use binary search.
_LOOKUP_TABLE_WORDS = 2**18

_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, backoff double, steps long"

# The build emits one row of sizes per shard, and one row per shuffle block of lookup results.
_SHARD_SIZE_COLUMNS = ("shard", "bigrams", "trigrams", "bytes")
_SHARD_RESULT_SCHEMA = pa.schema(
    dict.fromkeys([*_SHARD_SIZE_COLUMNS, "bucket"], pa.int64())
    | {"records": pa.binary()}
)


@dataclass(frozen=True)
class Smoothing:
    """Prior weights ``a`` and ``b``: the context counts at which data and prior weigh equally."""

    bigram: float = 2000.0
    trigram: float = 200.0


@dataclass(frozen=True)
class TrigramModel:
    """A trigram model stored as a vocabulary and trie shards in a folder shared by all executors.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended; a null or
    empty text has only the end token. Texts are never truncated. Rows with a null ``doc_id`` are
    dropped, rows are deduplicated by ``doc_id`` keeping the maximum text, and other columns are
    ignored. A model fitted on empty input gives every text a log probability of 0.
    """

    spark: SparkSession
    path: str

    def fit(self, docs: DataFrame, smoothing: Smoothing = Smoothing()) -> TrigramModel:
        """Fit the model on all ``docs``. The folder must not already contain a model."""
        encoded, shared = self._learn_words(
            build_word_blocks(docs, lit(True)), smoothing
        )
        discard(
            self._build(encoded, shared, np.zeros(shared.value.shards, dtype=np.int64))
        )
        discard(encoded)
        return self

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``score``, the log10 probability of its text.

        ``base_score`` is the unigram-only score. ``n_known`` of the document's ``n_tokens`` tokens
        are in the vocabulary, and ``train_tokens`` is the token count of the training corpus.
        """
        blocks = build_word_blocks(docs, lit(False))
        encoded = encode_blocks(blocks, self._read("vocabulary"))
        discard(blocks)
        settings = json.loads(Folder(self.spark, self.path).read_text("model.json"))
        statistics = _ModelStatistics.of(
            self._read("vocabulary"), Smoothing(**settings["smoothing"])
        )
        statistics = statistics.sharded(settings["shards"], self._read("hot_pairs"))
        shared = self.spark.sparkContext.broadcast(statistics)
        reader_counts = self._readers(encoded, shared)
        result_router = self._way_back(reader_counts)
        return _compute_scores(
            encoded,
            shared,
            self._ask(encoded, shared, reader_counts, result_router),
            result_router,
        )

    def fit_and_score(
        self, docs: DataFrame, is_training: Column, smoothing: Smoothing = Smoothing()
    ) -> DataFrame:
        """Fit on documents matching ``is_training`` and score all, reading the texts only once."""
        encoded, shared = self._learn_words(
            build_word_blocks(docs, is_training), smoothing
        )
        reader_counts = self._readers(encoded, shared)
        result_router = self._way_back(reader_counts)
        skewed_reader_counts = reader_counts * (reader_counts > 1)
        results = (
            self._build(encoded, shared, reader_counts)
            .select("bucket", "records")
            .dropna()
        )
        if skewed_reader_counts.any():
            results = results.union(
                self._ask(encoded, shared, skewed_reader_counts, result_router)
            )
        return _compute_scores(encoded, shared, results, result_router)

    def shards(self) -> DataFrame:
        """Return the ``bigrams``, ``trigrams`` and ``bytes`` counts of each non-empty ``shard``."""
        return self._read("shards")

    def _learn_words(
        self, blocks: DataFrame, smoothing: Smoothing
    ) -> tuple[DataFrame, Broadcast]:
        """Write the vocabulary and hot bigrams. Return encoded blocks and broadcast statistics."""
        vocabulary = self._write("vocabulary", build_vocabulary(blocks))
        encoded = encode_blocks(blocks, vocabulary)
        discard(blocks)
        statistics = _ModelStatistics.of(vocabulary, smoothing)
        hot_bigrams = self._write("hot_pairs", _find_hot_bigrams(encoded, statistics))
        num_shards = min(choose_num_buckets(self.spark, statistics.tokens), _MAX_SHARDS)
        return encoded, self.spark.sparkContext.broadcast(
            statistics.sharded(num_shards, hot_bigrams)
        )

    def _build(
        self, encoded: DataFrame, shared: Broadcast, reader_counts: np.ndarray
    ) -> DataFrame:
        """Write the trie, and query shards that need exactly one reader in the same pass.

        Other shards receive only pre-aggregated counts, so frequent trigrams don't cause skew.
        """
        Folder(self.spark, f"{self.path}/trie").create()
        query_on_build = self.spark.sparkContext.broadcast(reader_counts == 1)
        result_router = self._way_back(reader_counts)
        shard_router = ShuffleRouter.to(
            self.spark,
            len(reader_counts),
            6,
            partial(_combine_count_only_records, query_on_build),
        )
        shuffle_blocks = map_blocks(
            encoded,
            partial(_route_trigrams, shared, query_on_build, shard_router),
            SHUFFLE_BLOCK_SCHEMA,
        )
        build_shard = partial(
            _build_and_query_shard, shared, query_on_build, self.path, result_router
        )
        output_schema = ", ".join(
            [*(f"{name} long" for name in _SHARD_SIZE_COLUMNS), SHUFFLE_BLOCK_SCHEMA]
        )
        shard_results = checkpoint(
            shard_router.receive(shuffle_blocks, build_shard, output_schema)
        )
        self._write("shards", shard_results.select(*_SHARD_SIZE_COLUMNS).dropna())
        settings = {
            "shards": len(reader_counts),
            "smoothing": asdict(shared.value.smoothing),
        }
        Folder(self.spark, self.path).write_once("model.json", json.dumps(settings))
        return shard_results

    def _ask(
        self,
        encoded: DataFrame,
        shared: Broadcast,
        reader_counts: np.ndarray,
        back: ShuffleRouter,
    ) -> DataFrame:
        """Query the written shards with ``reader_counts`` buckets each. Return shuffle blocks."""
        is_written = np.zeros(len(reader_counts), dtype=bool)
        is_written[self.shards().select("shard").toArrow()["shard"].to_numpy()] = True
        bucket_offsets = self.spark.sparkContext.broadcast(
            offsets(reader_counts * is_written)
        )
        query_router = ShuffleRouter.to(
            self.spark, max(int(bucket_offsets.value[-1]), 1), 5
        )
        queries = map_blocks(
            encoded,
            partial(_route_queries, shared, bucket_offsets, query_router),
            SHUFFLE_BLOCK_SCHEMA,
        )
        return query_router.receive(
            queries,
            partial(_query_shard, bucket_offsets, self.path, back),
            SHUFFLE_BLOCK_SCHEMA,
        )

    def _readers(self, encoded: DataFrame, shared: Broadcast) -> np.ndarray:
        """Return the number of reader buckets each shard needs for its token count."""
        token_counts = map_blocks(
            encoded, partial(_count_tokens_per_shard, shared), "shard long, tokens long"
        )
        num_readers = ceil(
            F.sum("tokens") / (1.25 * get_records_per_bucket(self.spark))
        ).alias("readers")
        readers_by_shard = token_counts.groupBy("shard").agg(num_readers).toArrow()
        reader_counts = np.zeros(shared.value.shards, dtype=np.int64)
        reader_counts[readers_by_shard["shard"].to_numpy()] = readers_by_shard[
            "readers"
        ].to_numpy()
        return reader_counts

    def _way_back(self, reader_counts: np.ndarray) -> ShuffleRouter:
        return ShuffleRouter.to(self.spark, max(int(reader_counts.sum()), 1), 3)

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self._read(name)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


@dataclass(frozen=True)
class _ModelStatistics:
    """Model statistics that are small enough to broadcast to every task.

    Word ids are assigned by descending count, so a word's count can be derived from ``last_ids``,
    the last id of each distinct count. ``N`` tokens have fewer than ``sqrt(2 * N)`` distinct counts.

    Trigrams that end in a hot bigram are salted across all shards. No single shard can count such a
    bigram, so its count is stored here and its node value is added on the map side.
    """

    smoothing: Smoothing
    tokens: int
    end: int
    last_ids: np.ndarray
    counts: np.ndarray
    shards: int = 1
    hot_pairs: np.ndarray | None = None
    hot_counts: np.ndarray | None = None

    @classmethod
    def of(cls, vocabulary: DataFrame, smoothing: Smoothing) -> _ModelStatistics:
        end_id = F.max(when(col("word") == END, col("id")).otherwise(UNKNOWN)).alias(
            "end"
        )
        count_groups = (
            vocabulary.groupBy("count").agg(F.max("id").alias("id"), end_id).toArrow()
        )
        count_groups = count_groups.sort_by("id")
        last_ids = np.append(UNKNOWN, count_groups["id"].to_numpy())
        counts = np.append(0, count_groups["count"].to_numpy())
        num_tokens = int(np.diff(last_ids) @ counts[1:])
        return cls(
            smoothing,
            num_tokens,
            int(count_groups["end"].to_numpy().sum()),
            last_ids,
            counts,
        )

    def sharded(self, num_shards: int, hot_bigrams: DataFrame) -> _ModelStatistics:
        keys, counts = (
            column.to_numpy() for column in hot_bigrams.toArrow().sort_by("pair")
        )
        return replace(self, shards=num_shards, hot_pairs=keys, hot_counts=counts)

    def count(self, words: np.ndarray) -> np.ndarray:
        return self.counts[self.count_places(words)]

    def count_places(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index into ``counts``."""
        indices = self._tabled_places.take(words, mode="clip")
        rare_positions = np.flatnonzero(words >= _LOOKUP_TABLE_WORDS)
        indices[rare_positions] = np.searchsorted(self.last_ids, words[rare_positions])
        return indices

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + _PSEUDOCOUNT) / (
            self.tokens + _PSEUDOCOUNT * (self.last_ids[-1] + 1)
        )

    def bigram(
        self, words: np.ndarray, prev_words: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothed probability and trie node value of each observed bigram."""
        prior = self.smoothing.bigram * self.unigram(self.count(words))
        backoff = self.smoothing.trigram / (
            counts * (words != self.end) + self.smoothing.trigram
        )
        probability = (counts + prior) / (
            self.count(prev_words) + self.smoothing.bigram
        )
        return probability, _quantise_log_ratios((1 + counts / prior) * backoff)

    def hot_count(self, words: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
        """Return the count of each bigram if it is hot, otherwise 0."""
        keys = _bigram_keys(words, prev_words)
        hot_filter = self._hot_marks
        candidates = np.flatnonzero(hot_filter[_hash_slots(keys, len(hot_filter))])
        indices = np.searchsorted(self.hot_pairs[:-1], keys[candidates])
        counts = np.zeros_like(keys)
        counts[candidates] = self.hot_counts[indices] * (
            self.hot_pairs[indices] == keys[candidates]
        )
        return counts

    def shard(
        self, words: np.ndarray, prev_words: np.ndarray, prev2_words: np.ndarray
    ) -> np.ndarray:
        return apply_in_chunks(self._shard, words, prev_words, prev2_words)

    def _shard(
        self, words: np.ndarray, prev_words: np.ndarray, prev2_words: np.ndarray
    ) -> np.ndarray:
        salt = prev2_words * (self.hot_count(words, prev_words) > 0)
        return mix(mix(mix(words) + prev_words) + salt) % self.shards

    @cached_property
    def _tabled_places(self) -> np.ndarray:
        return run_indices(
            np.diff(np.minimum(self.last_ids + 1, _LOOKUP_TABLE_WORDS), prepend=0)
        )

    @cached_property
    def _hot_marks(self) -> np.ndarray:
        """A single-hash Bloom filter of the hot bigrams, which rules out most other bigrams."""
        hot_filter = np.zeros(16 << len(self.hot_pairs).bit_length(), dtype=bool)
        hot_filter[_hash_slots(self.hot_pairs, len(hot_filter))] = True
        return hot_filter


def _hash_slots(keys: np.ndarray, size: int) -> np.ndarray:
    """Map keys to table slots with a multiplicative hash. ``size`` must be a power of two."""
    return (keys * 0x2545F4914F6CDD1D >> (65 - size.bit_length())) & (size - 1)


def _quantise_log_ratios(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(ratios) / QUANTIZATION_STEP).astype(np.int64)


def _extract_trigrams(block: TokenBlock, end_id: int) -> np.ndarray:
    """Return three rows: the tokens, and the tokens lagged by one and by two positions."""
    doc_starts = block.bounds[:-1]
    trigrams = np.empty((3, len(block.tokens)), dtype=np.int64)
    trigrams[0] = block.tokens
    for lag, padding_id in ((1, end_id), (2, UNKNOWN)):
        trigrams[lag, 1:] = trigrams[lag - 1, :-1]
        trigrams[lag, doc_starts] = padding_id
    return trigrams


def _can_match(trigrams: np.ndarray) -> np.ndarray:
    return (trigrams[0] != UNKNOWN) & (trigrams[1] != UNKNOWN)


def _bigram_keys(words: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
    """Pack each bigram into an integer key. Ids over 31 bits are too rare to be hot, and give 0."""
    return np.where((words | prev_words) < 2**31, words << 31 | prev_words, 0)


def _find_hot_bigrams(encoded: DataFrame, statistics: _ModelStatistics) -> DataFrame:
    """Return the exact ``count`` of each bigram (``pair``) frequent enough to skew a shard.

    Candidates are selected by their counts in the blocks where they repeat. Missing a borderline
    hot bigram only changes which shards store its trigrams.
    """
    spark = encoded.sparkSession
    end_id = statistics.end
    min_count = max(
        get_records_per_bucket(spark) / 16, _HOT_BIGRAM_FRACTION * statistics.tokens
    )
    min_fraction = min_count / max(statistics.tokens, 1)
    # A bigram can't be more frequent than either of its words.
    max_frequent_id = statistics.last_ids[statistics.counts >= min_count].max(
        initial=UNKNOWN
    )

    def count_bigrams(candidates: Broadcast | None) -> DataFrame:
        def count_in_block(block: TokenBlock) -> pa.RecordBatch:
            words, prev_words, _ = _extract_trigrams(block, end_id)
            is_training = block.per_token(block.is_training)
            eligible = np.flatnonzero(
                is_training & (np.maximum(words, prev_words) <= max_frequent_id)
            )
            keys, counts = np.unique(
                _bigram_keys(words[eligible], prev_words[eligible]), return_counts=True
            )
            is_frequent = counts > max(
                1, min_fraction * np.count_nonzero(is_training) / 2
            )
            is_candidate = (
                is_frequent if candidates is None else np.isin(keys, candidates.value)
            )
            return pa.record_batch(
                {"pair": keys[is_candidate], "count": counts[is_candidate]}
            )

        partial_counts = map_blocks(encoded, count_in_block, "pair long, count long")
        return partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))

    candidate_keys = (
        count_bigrams(None)
        .where(col("count") >= min_count)
        .toArrow()["pair"]
        .to_numpy()
    )
    return count_bigrams(spark.sparkContext.broadcast(candidate_keys))


def _route_trigrams(
    shared: Broadcast, at_once: Broadcast, route: ShuffleRouter, block: TokenBlock
) -> pa.RecordBatch:
    """Route (shard, trigram, doc id, training count) records to their shards.

    The doc id is 0 unless ``at_once`` flags the shard to be queried during the build.
    """
    trigrams = _extract_trigrams(block, shared.value.end)
    is_training = block.per_token(block.is_training)
    shards = shared.value.shard(*trigrams)
    is_query = at_once.value.take(shards)
    records = _stack_fields(
        [shards, *trigrams, block.per_token(block.doc_ids) * is_query, is_training]
    )
    return route.send(records, int(mix(block.doc_ids)[0]))


def _combine_count_only_records(
    at_once: Broadcast, records: np.ndarray, within: range
) -> np.ndarray:
    """Keep query records that can match, and pre-aggregate the count-only records."""
    is_query = at_once.value.take(records[0])
    queries = records.compress(is_query & _can_match(records[1:4]), axis=1)
    count_only = records.compress(~is_query & (records[5] > 0), axis=1)
    return (
        np.hstack([queries, _sum_trigram_counts(count_only, within)])
        if count_only.size
        else queries
    )


def _sum_trigram_counts(records: np.ndarray, _: range) -> np.ndarray:
    return _stack_fields(_sum_by_key(records, radix_argsort(*records[1:4])))


def _stack_fields(fields: list[np.ndarray]) -> np.ndarray:
    """Stack fields into records, using int32 if all values fit because it is faster to reorder."""
    fits_int32 = all(np.bitwise_or.reduce(field) >> 31 == 0 for field in fields)
    return np.stack(fields, dtype=np.int32 if fits_int32 else np.int64)


def _sum_by_key(records: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
    """Reorder records by ``order`` and sum the last field over runs where all others are equal."""
    *keys, counts = (field[order] for field in records)
    bounds = run_offsets(*keys)
    return [*(key[bounds[:-1]] for key in keys), _integer_run_sums(counts, bounds)]


def _integer_run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run like ``run_sums``, but for integers only and faster on short runs."""
    return np.diff(offsets(values)[bounds])


def _build_and_query_shard(
    shared: Broadcast,
    at_once: Broadcast,
    path: str,
    back: ShuffleRouter,
    records: np.ndarray,
) -> pa.Table:
    """Build a shard and return ``_SHARD_RESULT_SCHEMA`` rows. Counting and lookup share a sort."""
    shard = int(records[0, 0])
    order = radix_argsort(*records[1:4])
    sorted_records = _stack_fields([*records[1:4], records[5]]).take(order, axis=1)
    bounds = run_offsets(*sorted_records[:3])
    trigrams = sorted_records[:3].take(bounds[:-1], axis=1)
    counts = _integer_run_sums(sorted_records[3], bounds)
    observed = np.flatnonzero(counts > 0)
    shard_path = _shard_path(path, shard)
    if not len(observed):
        return _SHARD_RESULT_SCHEMA.empty_table()
    sizes = _write_shard(
        shared.value, shard_path, trigrams.take(observed, axis=1), counts[observed]
    )
    size_table = pa.Table.from_pylist(
        [dict(zip(_SHARD_SIZE_COLUMNS, (shard, *sizes)))], _SHARD_RESULT_SCHEMA
    )
    if not at_once.value[shard]:
        return size_table
    trigram_sums = Trie(shard_path).grouped_path_sums(trigrams).astype(np.int32)
    path_sums = np.empty(len(order), dtype=np.int32)
    path_sums[order] = trigram_sums.repeat(np.diff(bounds))
    results = pa.table(_route_results(back, records[4], path_sums, shard))
    return pa.concat_tables([size_table, results], promote_options="default")


def _write_shard(
    statistics: _ModelStatistics,
    shard_path: str,
    sorted_trigrams: np.ndarray,
    counts: np.ndarray,
) -> tuple[int, int, int]:
    """Write distinct, sorted trigrams. Return the bigram, trigram and byte counts."""
    words, prev_words, prev2_words = sorted_trigrams
    bigram_bounds = run_offsets(words, prev_words)
    words, bigrams = (
        ids[bigram_bounds[:-1]].astype(np.int64) for ids in (words, prev_words)
    )
    word_bounds = run_offsets(words)
    unigrams = words[word_bounds[:-1]]
    parents = run_indices(np.diff(word_bounds))
    hot_counts = apply_in_chunks(statistics.hot_count, words, bigrams)
    bigram_counts = np.where(
        hot_counts > 0, hot_counts, _integer_run_sums(counts, bigram_bounds)
    )
    probabilities, bigram_values = statistics.bigram(words, bigrams, bigram_counts)

    has_full_context = prev2_words != UNKNOWN
    contexts = run_indices(np.diff(bigram_bounds))[has_full_context]
    trigrams = prev2_words[has_full_context].astype(np.int64)
    priors = statistics.smoothing.trigram * probabilities[contexts]
    trigram_values = _quantise_log_ratios(1 + counts[has_full_context] / priors)

    levels = [
        encode_level(1, np.zeros_like(unigrams), unigrams, np.zeros_like(unigrams)),
        encode_level(
            len(unigrams), parents, bigrams, np.where(hot_counts > 0, 0, bigram_values)
        ),
        encode_level(len(bigrams), contexts, trigrams, trigram_values),
    ]
    return len(bigrams), len(trigrams), write_trie(shard_path, levels)


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/trie/shard-{shard}.arrow"


def _count_tokens_per_shard(shared: Broadcast, block: TokenBlock) -> pa.RecordBatch:
    counts = np.bincount(
        shared.value.shard(*_extract_trigrams(block, shared.value.end))
    )
    return pa.record_batch(
        {"shard": np.flatnonzero(counts), "tokens": counts[counts > 0]}
    )


def _route_queries(
    shared: Broadcast, firsts: Broadcast, route: ShuffleRouter, block: TokenBlock
) -> pa.RecordBatch:
    """Route tokens to shards that have readers. ``firsts`` holds each shard's bucket offset."""
    trigrams = _extract_trigrams(block, shared.value.end)
    reader_counts = np.diff(firsts.value)
    shards = shared.value.shard(*trigrams)
    query_indices = np.flatnonzero(
        (reader_counts > 0).take(shards) & _can_match(trigrams)
    )
    shards = shards.take(query_indices)
    doc_ids = block.per_token(block.doc_ids).take(query_indices)
    buckets = firsts.value.take(shards) + apply_in_chunks(
        mix, doc_ids
    ) % reader_counts.take(shards)
    records = _stack_fields([buckets, *trigrams.take(query_indices, axis=1), doc_ids])
    return route.send(records, int(mix(block.doc_ids)[0]))


def _query_shard(
    firsts: Broadcast, path: str, back: ShuffleRouter, records: np.ndarray
) -> pa.RecordBatch:
    buckets, *trigrams, doc_ids = records
    shard = np.searchsorted(firsts.value, buckets[0], side="right") - 1
    path_sums = Trie(_shard_path(path, shard)).path_sums(trigrams)
    return _route_results(back, doc_ids, path_sums, int(buckets[0]))


def _route_results(
    back: ShuffleRouter, doc_ids: np.ndarray, path_sums: np.ndarray, sender_id: int
) -> pa.RecordBatch:
    ids, doc_sums = _sum_by_document(doc_ids, path_sums)
    return back.send(np.stack([mix(ids) % back.buckets, ids, doc_sums]), sender_id)


def _compute_scores(
    encoded: DataFrame, shared: Broadcast, results: DataFrame, back: ShuffleRouter
) -> DataFrame:
    doc_sums = back.receive(results, _sum_lookup_results, "doc_id long, found long")
    steps = col("steps") + coalesce("found", lit(0))
    return (
        map_blocks(encoded, partial(_score_unigrams, shared), _SCORES_SCHEMA)
        .join(doc_sums, "doc_id", "left")
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(shared.value.tokens).cast("long").alias("train_tokens"),
            "base_score",
            (col("base_score") + col("backoff") + QUANTIZATION_STEP * steps).alias(
                "score"
            ),
        )
    )


def _sum_lookup_results(records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        _sum_by_key(records[1:], argsort_hashes(mix(records[1]))), ["doc_id", "found"]
    )


def _sum_by_document(
    doc_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum values per run of equal doc ids. Shuffle blocks keep a document's tokens contiguous."""
    bounds = run_offsets(doc_ids)
    return doc_ids[bounds[:-1]], _integer_run_sums(values, bounds)


def _score_unigrams(shared: Broadcast, block: TokenBlock) -> pa.RecordBatch:
    """Compute the score terms that need no shard: unigrams, their backoff, and hot bigrams."""
    statistics = shared.value
    words, prev_words, _ = _extract_trigrams(block, statistics.end)
    count_indices = statistics.count_places(words)
    steps = statistics.hot_count(words, prev_words)
    hot_indices = np.flatnonzero(steps)
    steps[hot_indices] = statistics.bigram(
        words[hot_indices], prev_words[hot_indices], steps[hot_indices]
    )[1]
    per_token = {
        "n_known": words != UNKNOWN,
        "base_score": np.log10(statistics.unigram(statistics.counts))[count_indices],
        "backoff": -np.log10(1 + statistics.counts / statistics.smoothing.bigram)[
            count_indices
        ],
        "steps": steps,
    }
    sums = {name: run_sums(values, block.bounds) for name, values in per_token.items()}
    return pa.record_batch(
        {"doc_id": block.doc_ids, "n_tokens": np.diff(block.bounds), **sums}
    )
