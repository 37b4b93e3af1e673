"""Substring deduplication by level-wise window doubling.

A window can only be repeated if both of its halves are, so only short windows are counted over the
whole corpus. Repeated windows are combined into windows of twice the length and counted again,
until none remain. Each longer window's hash (its "name" in Karp, Miller and Rosenberg, 1972) is
computed from the hashes of its halves, so later levels never reread the text.

Levels above the removal threshold only measure each document's longest repeat. They use contiguous,
non-overlapping windows from the start of a repeat, rather than a sliding window at every word.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    octet_length,
    regexp_extract_all,
    size,
    when,
)

from weirlake.llm.arrays import (
    argsort_hashes,
    mix,
    offsets,
    run_offsets,
    rolling_hashes,
)
from weirlake.llm.cluster import checkpoint
from weirlake.llm.documents import deduplicate_by_id
from weirlake.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleRouter, choose_num_buckets
from weirlake.llm.words import TokenizedTexts, block_slices, sanitize_text
from weirlake.reporting import create_report_df
from weirlake.storage.scratch import discard

# Each record is one window: shuffle bucket, hash (name), document id, start offset and match status.
_BUCKET, _NAME, _DOC, _START, _STATUS = _FIELDS = range(5)
_UNMATCHED, _EARLIEST, _COPY = range(3)

# The last sliding-window level also stores hashes of the preceding window and the following run.
# A repeat can only start where the preceding window is unknown or differs between matching windows.
_BEFORE, _AFTER = _CONTEXT = range(5, 7)
_UNKNOWN = 0

_CANDIDATE_DTYPE = np.dtype([("start", "<i4"), ("name", "<i8"), ("check", "<u2")])
_SPANS_SCHEMA = "array<struct<start long, end long>>"
_LEVEL_SCHEMA = f"doc_id long, copies {_SPANS_SCHEMA}, candidates binary"

# Nearly all shorter windows are repeated, so they would prune nothing.
_MIN_WINDOW_LENGTH = 4
_BYTES_PER_WORD = 6

_REMOVE_SPANS_SQL = r"""
    array_join(flatten(zip_with(
        array_prepend(removed.end, 0L),
        array_append(removed.start, size(words)),
        (first, stop) -> slice(words, int(first) + 1, int(stop - first))
    )), '')"""


def remove_repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every window of ``min_words`` consecutive words that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. Words are split on ASCII whitespace and compared exactly. Windows are matched against
    the original input, regardless of its length.

    Returns ``doc_id``, the remaining ``text`` with each word's trailing whitespace preserved, and
    ``removed`` and ``longest_repeat`` as in ``find_repeated_spans``. Text with nothing to remove,
    such as null, empty or short text, is returned unchanged. Rows with a null id are dropped,
    duplicate ids keep the row with the maximum text, and other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    has_removals = size("removed") > 0
    words_with_whitespace = regexp_extract_all("text", lit(r"\S+\s*"), 0)
    return (
        docs.join(find_repeated_spans(docs, min_words), "doc_id", "left")
        .withColumn("words", when(has_removals, words_with_whitespace))
        .select(
            "doc_id",
            when(has_removals, expr(_REMOVE_SPANS_SQL))
            .otherwise(col("text"))
            .alias("text"),
            coalesce("removed", array()).alias("removed"),
            coalesce("longest_repeat", lit(0)).alias("longest_repeat"),
        )
    )


def find_repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return one row per document with a repeated span of ``min_words`` words. Ids must be unique.

    ``removed`` lists the word ranges ``[start, end)`` that duplicate earlier ones.
    ``longest_repeat`` is the largest window length at which the document still had a match, so its
    longest repeat, whether original or duplicate, has between that many words and twice as many.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    level_results = [
        create_report_df(
            docs.sparkSession, [], f"doc_id long, length long, copies {_SPANS_SCHEMA}"
        )
    ]
    for length, level_df in _levels(docs, min_words):
        if length >= min_words:
            duplicate_spans = when(lit(length == min_words), col("copies")).alias(
                "copies"
            )
            level_results.append(
                checkpoint(
                    level_df.select(
                        "doc_id", lit(length).alias("length"), duplicate_spans
                    )
                )
            )
    by_document = reduce(DataFrame.union, level_results).groupBy("doc_id")
    spans = by_document.agg(min_by("copies", "length"), F.max("length"))
    return checkpoint(spans.toDF("doc_id", "removed", "longest_repeat"))


def _levels(docs: DataFrame, min_words: int) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length and its ``_LEVEL_SCHEMA`` table, valid until the next is written."""
    spark = docs.sparkSession
    length = min_words
    while length % 2 == 0 and length // 2 >= _MIN_WINDOW_LENGTH:
        length //= 2
    # Sort so that task retries produce the same blocks, which determine how duplicates are routed.
    source_df = docs.select(
        "doc_id", sanitize_text("text").alias("text")
    ).sortWithinPartitions("doc_id")
    num_windows = -(-_total_bytes(docs, "text") // _BYTES_PER_WORD)
    # A first level that only prunes can use shorter hashes: one false positive per million.
    name_bits = 64 if length == min_words else min(64, num_windows.bit_length() + 20)
    route_batches = partial(_route_initial_windows, length, name_bits)
    last_full = max(min_words, 2 * length)
    while num_windows:
        # Python task startup costs as much as processing a small bucket, and there are many levels.
        num_buckets = choose_num_buckets(
            spark, num_windows, spark.sparkContext.defaultParallelism
        )
        num_fields = len(_FIELDS) + (len(_CONTEXT) if length == last_full else 0)
        hash_router = ShuffleRouter.to(
            spark, num_buckets, num_fields, _redistribute_duplicates
        )
        doc_router = ShuffleRouter.to(spark, num_buckets, num_fields)
        shuffle_blocks = source_df.mapInArrow(
            partial(route_batches, hash_router), SHUFFLE_BLOCK_SCHEMA
        )
        repeated = hash_router.receive(
            shuffle_blocks,
            partial(_route_repeated_windows, doc_router),
            SHUFFLE_BLOCK_SCHEMA,
        )
        double_windows = partial(_double_windows, length, last_full)
        level_df = checkpoint(
            doc_router.receive(repeated, double_windows, _LEVEL_SCHEMA)
        )
        discard(source_df)
        yield length, level_df
        source_df, length = level_df, 2 * length
        route_batches = partial(_route_candidates, length == last_full)
        num_windows = _total_bytes(level_df, "candidates") // _CANDIDATE_DTYPE.itemsize
    discard(source_df)


def _total_bytes(df: DataFrame, column: str) -> int:
    return df.select(F.sum(octet_length(column))).first()[0] or 0


def _route_initial_windows(
    length: int, name_bits: int, route: ShuffleRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in block_slices(batch["text"]):
            words = TokenizedTexts.of(batch["text"][block])
            doc_ids = batch["doc_id"][block].to_numpy()
            doc_indices, positions = words.windows(length)
            hashes = rolling_hashes(words.hashes(), length)[positions] << (
                64 - name_bits
            )
            yield _route_windows(
                route,
                hashes,
                0,
                doc_ids[doc_indices],
                positions - words.bounds[doc_indices],
            )


def _route_candidates(
    with_context: bool, route: ShuffleRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in block_slices(batch["candidates"]):
            serialized = batch["candidates"][block].to_pylist()
            windows = np.frombuffer(b"".join(serialized), _CANDIDATE_DTYPE)
            window_counts = [
                len(blob) // _CANDIDATE_DTYPE.itemsize for blob in serialized
            ]
            doc_ids = np.repeat(batch["doc_id"][block].to_numpy(), window_counts)
            hashes, starts = windows["name"], windows["start"]
            context = _window_context(hashes, doc_ids, starts) if with_context else ()
            yield _route_windows(
                route, hashes, windows["check"], doc_ids, starts, *context
            )


def _window_context(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's predecessor hash and suffix hash in its run of consecutive windows."""
    indices = np.arange(len(hashes))
    run_bounds = run_offsets(doc_ids, starts - indices)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[run_bounds[:-1]] = _UNKNOWN
    run_ends = run_bounds[1:].repeat(np.diff(run_bounds))
    prefix_sums = offsets(mix(hashes + run_ends - indices))
    return prev_hashes, prefix_sums[run_ends] - prefix_sums[:-1]


def _route_windows(
    route: ShuffleRouter,
    hashes: np.ndarray,
    check_bits: np.ndarray | int,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    *context: np.ndarray,
) -> pa.RecordBatch:
    """Bucket windows by hash and check bits.

    Windows only match within a bucket, so the check bits effectively widen the hash.
    """
    buckets = mix(hashes + check_bits) % route.buckets
    records = np.stack(
        [buckets, hashes, doc_ids, starts, np.full(len(doc_ids), _UNMATCHED), *context]
    )
    return route.send(records, int(mix(doc_ids[:1]).sum()))


def _mark_duplicate_windows(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark the earliest occurrence and its duplicates among windows with the same hash and bucket.

    Returns the indices of the matched windows and, for each, the index of its earliest occurrence.
    """
    buckets, hashes, doc_ids, starts, status, *_ = records
    unresolved = np.flatnonzero(status != _COPY)
    order = unresolved[argsort_hashes(hashes[unresolved])]
    sizes = np.diff(run_offsets(hashes[order], buckets[order]))
    matched = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    is_earliest = np.ones(len(matched), dtype=bool)
    for sort_key in (doc_ids[matched], starts[matched]):
        masked_key = np.where(is_earliest, sort_key, np.iinfo(np.int64).max)
        is_earliest &= sort_key == np.minimum.reduceat(
            masked_key, offsets(sizes)[:-1]
        ).repeat(sizes)
    status[matched] = np.where(is_earliest, _EARLIEST, _COPY)
    return matched, matched[is_earliest].repeat(sizes)


def _mark_repeat_starts(
    records: np.ndarray, matched: np.ndarray, earliest: np.ndarray, all_met: bool
) -> None:
    """Mark possible repeat starts by clearing their predecessor hash. No-op without context fields.

    A duplicate resolved before the shuffle (``all_met=False``) is never compared with the
    predecessors of its other matches. It is therefore treated as a repeat start, unless its
    earliest occurrence has the same suffix and can represent it.
    """
    if len(records) == len(_FIELDS):
        return
    prev_hashes = records[_BEFORE]
    suffix_hashes = records[_AFTER]
    prev_hashes[earliest[prev_hashes[matched] != prev_hashes[earliest]]] = _UNKNOWN
    prev_hashes[matched] = prev_hashes[earliest]
    if not all_met:
        may_diverge = (suffix_hashes[matched] != suffix_hashes[earliest]) | (
            suffix_hashes[matched] == _UNKNOWN
        )
        prev_hashes[matched[may_diverge & (matched != earliest)]] = _UNKNOWN
    # Zero out context that is no longer needed, since zeros take no space in a shuffle block.
    suffix_hashes[:] = _UNKNOWN
    if all_met:
        prev_hashes[:] = prev_hashes != _UNKNOWN


def _redistribute_duplicates(records: np.ndarray, buckets: range) -> np.ndarray:
    """Mark duplicates map-side and redistribute them, as known duplicates can use any bucket."""
    _mark_repeat_starts(records, *_mark_duplicate_windows(records), all_met=False)
    duplicates = np.flatnonzero(records[_STATUS] == _COPY)
    salts = mix(records[_DOC, duplicates]) + records[_START, duplicates] // 256
    records[_BUCKET, duplicates] = buckets.start + salts % len(buckets)
    return records


def _route_repeated_windows(
    route: ShuffleRouter, records: np.ndarray
) -> pa.RecordBatch:
    bucket = int(records[_BUCKET, 0])
    _mark_repeat_starts(records, *_mark_duplicate_windows(records), all_met=True)
    repeated = records.compress(records[_STATUS] != _UNMATCHED, axis=1)
    repeated[_BUCKET] = mix(repeated[_DOC]) % route.buckets
    return route.send(repeated, bucket)


def _double_windows(length: int, last_full: int, records: np.ndarray) -> pa.RecordBatch:
    """Build each document's duplicate spans and next-level candidates from its repeated windows."""
    doc_indices, doc_ids = pd.factorize(records[_DOC])
    positions = doc_indices << 32 | records[_START]
    order = np.argsort(positions)
    positions = positions[order]
    hashes = records[_NAME, order]
    is_duplicate = records[_STATUS, order] == _COPY

    if length <= last_full:
        # Every window between the two halves of a repeated window is repeated too.
        left = np.flatnonzero(positions[length:] - positions[:-length] == length)
        if length == last_full:
            is_repeat_start = records[_BEFORE, order[left]] == _UNKNOWN
            left = left[
                _select_contiguous_windows(positions[left], is_repeat_start, 2 * length)
            ]
        right = left + length
    else:
        right = np.searchsorted(positions, positions + length)
        left = np.flatnonzero(positions.take(right, mode="clip") == positions + length)
        right = right[left]
    candidates = np.empty(len(left), _CANDIDATE_DTYPE)
    candidates["start"] = positions[left] & 0xFFFFFFFF
    candidates["name"] = mix(mix(hashes[left]) + hashes[right])
    candidates["check"] = mix(hashes[left] ^ mix(hashes[right])) & 0xFFFF
    byte_offsets = (
        _document_offsets(positions[left], len(doc_ids)) * _CANDIDATE_DTYPE.itemsize
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(candidates.tobytes())]
    serialized = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
    duplicate_spans = _merge_windows_into_spans(
        positions[is_duplicate], length, len(doc_ids)
    )
    return pa.record_batch(
        {"doc_id": doc_ids, "copies": duplicate_spans, "candidates": serialized}
    )


def _select_contiguous_windows(
    positions: np.ndarray, is_repeat_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of contiguous, non-overlapping windows from each repeat start.

    Both occurrences of a repeat begin at a repeat start, so both are split into the same windows.
    """
    order = np.argsort(positions % length, kind="stable")
    indices = np.arange(len(positions))
    run_bounds = run_offsets(positions[order] - length * indices)
    last_repeat_start = np.maximum.accumulate(
        np.where(is_repeat_start[order], indices, -1)
    )
    return np.sort(
        order[last_repeat_start >= run_bounds[:-1].repeat(np.diff(run_bounds))]
    )


def _merge_windows_into_spans(
    positions: np.ndarray, length: int, num_docs: int
) -> pa.ListArray:
    """Merge adjacent or overlapping windows into a list of spans per document."""
    bounds = run_offsets(np.cumsum(np.diff(positions, prepend=positions[:1]) > length))
    first_positions = positions[bounds[:-1]]
    last_positions = positions[bounds[1:] - 1]
    endpoints = [first_positions & 0xFFFFFFFF, (last_positions & 0xFFFFFFFF) + length]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    return pa.ListArray.from_arrays(_document_offsets(first_positions, num_docs), spans)


def _document_offsets(positions: np.ndarray, num_docs: int) -> np.ndarray:
    return offsets(np.bincount(positions >> 32, minlength=num_docs)).astype(np.int32)
