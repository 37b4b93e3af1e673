"""Best-fit packing of documents into training sequences, using exact complements.

Pieces of equal length are interchangeable, so a single plan for the whole corpus is built from the
length histogram, which has at most ``capacity`` rows. Spark then ranks the pieces within each
length, and the rank determines each piece's sequence and offset.
"""

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from weirlake.llm.cluster import checkpoint
from weirlake.llm.complements import PackingPattern, plan_patterns
from weirlake.operators.sizing import shuffle_partitions

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` has one row per ``doc_id`` and ``piece``, as produced by ``tokenize_into_pieces``. A
    ``length`` that is null or outside 1 to ``capacity`` raises ``ValueError``. Pieces of equal
    length are ordered by a hash of their ids, so the result doesn't depend on partitioning. Other
    columns pass through, unless one of the two new columns overwrites them. Empty input returns
    no rows.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    piece_lengths = pieces.select("doc_id", "piece", "length")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    plan = pa.Table.from_pylist(
        list(_generate_slots(plan_patterns(histogram, capacity))), schema
    )
    slots = pieces.sparkSession.createDataFrame(plan)
    assignments = (
        _rank_within_length(
            piece_lengths, [histogram.get(length, 0) for length in range(capacity + 1)]
        )
        .join(broadcast(slots), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "doc_id",
            "piece",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary ``ids``, ``doc_ids`` and piece ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _rank_within_length(piece_lengths: DataFrame, counts: list[int]) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same length.

    To avoid skew, frequent lengths are split into hash-range buckets (``lane``), each sized for one
    task. Buckets are ranked independently and offset by the sizes of the preceding buckets. There
    is at most one bucket per length plus one per task, which bounds the broadcast size.
    """
    rows_per_task = max(sum(counts) / shuffle_partitions(piece_lengths.sparkSession), 1)
    buckets_per_length = from_json(
        lit(str([math.ceil(n / rows_per_task) for n in counts])), "array<long>"
    )
    hashed = piece_lengths.withColumn(
        "draw", shiftrightunsigned(xxhash64("doc_id", "piece"), 32)
    )
    bucketed = hashed.withColumn(
        "lane", shiftright(col("draw") * get(buckets_per_length, "length"), 32)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane").count().withColumn("before", preceding_count)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "draw", "doc_id", "piece"
    )
    return (
        bucketed.withColumn("rank", row_number().over(bucket_window) - 1)
        .join(broadcast(bucket_offsets), ["length", "lane"])
        .selectExpr("doc_id", "piece", "length", "before + rank AS rank")
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the rank range and starting position for each length in each pattern."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.copies.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * pattern.sequences
            slot = (
                length,
                first_rank,
                assigned_counts[length],
                copies,
                first_sequence,
                offset,
            )
            yield dict(zip(_SLOT_COLUMNS, slot))
            offset += copies * length
        first_sequence += pattern.sequences
