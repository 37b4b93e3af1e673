"""Shuffle one small record per word of a corpus.

One Spark row per word would take ten times the corpus size on disk. Instead, each task packs all
its records for a bucket into one compressed binary value, a shuffle block, and Spark shuffles those.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from weirlake.llm.arrays import run_offsets
from weirlake.llm.cluster import ship_library
from weirlake.operators.sizing import shuffle_partitions

BUCKET_RECORDS_CONF = "spark.weirlake.llm.bucketRecords"
FAN_OUT_CONF = "spark.weirlake.llm.fanOut"

SHUFFLE_BLOCK_SCHEMA = "bucket long, records binary"


def pack(records: np.ndarray) -> bytes:
    """Compress an integer array that has one row per field.

    Bytes of equal significance are grouped into byte planes, and all-zero planes are omitted.
    """
    records = np.ascontiguousarray(records, dtype="<i8")
    is_used = np.bitwise_or.reduce(records, axis=1).view(np.uint8).reshape(-1, 8) > 0
    # Always keep one plane, since its length encodes the record count.
    is_used[0, 0] = True
    planes = (
        records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)[is_used]
    )
    return np.packbits(is_used).tobytes() + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, fields: int) -> np.ndarray:
    is_used = (
        np.unpackbits(np.frombuffer(packed, np.uint8, fields)).view(bool).reshape(-1, 8)
    )
    planes = np.frombuffer(zstandard.decompress(packed[fields:]), np.uint8)
    planes = planes.reshape(np.count_nonzero(is_used), -1)
    record_bytes = np.zeros((fields, planes.shape[1], 8), np.uint8)
    record_bytes.transpose(0, 2, 1)[is_used] = planes
    return record_bytes.view("<i8")[:, :, 0]


def get_records_per_bucket(spark: SparkSession) -> int:
    """Return the target number of records for a task to hold in memory at once."""
    return int(spark.conf.get(BUCKET_RECORDS_CONF, "750000"))


def choose_num_buckets(
    spark: SparkSession, num_records: int, num_cores: int | None = None
) -> int:
    """Choose enough buckets to bound their size, and to use all cores unless that makes them tiny.

    ``num_cores`` defaults to the number of shuffle partitions.
    """
    min_buckets = num_records / get_records_per_bucket(spark)
    num_cores = num_cores or shuffle_partitions(spark)
    return max(1, math.ceil(min_buckets), min(num_cores, math.ceil(8 * min_buckets)))


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records of ``fields`` integers to the bucket given by their first field.

    Each sender emits at most ``fan_out`` shuffle blocks, so blocks stay large at any corpus size.
    With more buckets than that, records are routed in multiple hops, each of which narrows the
    bucket range. Before every hop, ``combine`` may merge records or reassign them within the
    range to mitigate skew from hot keys.
    """

    buckets: int
    fields: int
    fan_out: int
    combine: Callable[[np.ndarray, range], np.ndarray] | None = None

    @classmethod
    def to(
        cls,
        spark: SparkSession,
        buckets: int,
        fields: int,
        combine: Callable[[np.ndarray, range], np.ndarray] | None = None,
    ) -> ShuffleRouter:
        ship_library(spark)
        fan_out = int(spark.conf.get(FAN_OUT_CONF, "1024"))
        if not 2 <= fan_out <= 2**16:
            raise ValueError(f"{FAN_OUT_CONF} must be from 2 to {2**16}")
        return cls(buckets, fields, fan_out, combine)

    def send(self, records: np.ndarray, sender_id: int) -> pa.RecordBatch:
        """Pack records into ``SHUFFLE_BLOCK_SCHEMA`` rows.

        ``sender_id`` is any deterministic integer that varies between senders.
        """
        return self._parcels(records, range(self.buckets), self._widths()[0], sender_id)

    def receive(
        self,
        shuffle_blocks: DataFrame,
        handler: Callable[[np.ndarray], pa.RecordBatch],
        output_schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and call ``handler`` on the records of each non-empty bucket."""
        for width, next_width in pairwise(self._widths()):
            shuffle_blocks = self._by_bucket(
                shuffle_blocks,
                partial(self._forward, width, next_width),
                SHUFFLE_BLOCK_SCHEMA,
            )
        return self._by_bucket(
            shuffle_blocks, lambda records, _: handler(records), output_schema
        )

    def _widths(self) -> list[int]:
        """Return the width of the bucket range containing a record's destination after each hop."""
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _forward(
        self, width: int, next_width: int, records: np.ndarray, bucket: int
    ) -> pa.RecordBatch:
        start = bucket - bucket % width
        return self._parcels(
            records, range(self.buckets)[start : start + width], next_width, bucket
        )

    def _parcels(
        self, records: np.ndarray, bucket_range: range, width: int, sender_id: int
    ) -> pa.RecordBatch:
        if self.combine:
            records = self.combine(records, bucket_range)
        targets = ((records[0] - bucket_range.start) // width).astype(np.uint16)
        order = np.argsort(targets, kind="stable")
        records = records.take(order, axis=1)
        targets = targets[order]
        bucket_ids, payloads = [], []
        for start, end in pairwise(run_offsets(targets)):
            target_range = bucket_range[int(targets[start]) * width :][:width]
            bucket_ids.append(target_range[sender_id % len(target_range)])
            payloads.append(pack(records[:, start:end]))
        columns = [pa.array(bucket_ids, pa.int64()), pa.array(payloads, pa.binary())]
        return pa.record_batch(columns, ["bucket", "records"])

    def _by_bucket(
        self,
        shuffle_blocks: DataFrame,
        handler: Callable[[np.ndarray, int], pa.RecordBatch],
        output_schema: str,
    ) -> DataFrame:
        def process_bucket(group: pa.Table) -> pa.Table:
            records = np.hstack(
                [unpack(payload.as_py(), self.fields) for payload in group["records"]]
            )
            return pa.table(handler(records, group["bucket"][0].as_py()))

        num_partitions = min(
            self.buckets, shuffle_partitions(shuffle_blocks.sparkSession)
        )
        return (
            shuffle_blocks.withColumn(
                "task", (shuffle_blocks["bucket"] % num_partitions).cast("int")
            )
            .repartitionById(num_partitions, "task")
            .groupBy("task", "bucket")
            .applyInArrow(process_bucket, output_schema)
        )
