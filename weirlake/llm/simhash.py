"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``r`` have a midpoint within half that radius of both. Each
distinct fingerprint therefore emits all variants within half the radius, and fingerprints that
share a variant are compared. A variant's bucket is bounded by its Hamming ball (65 fingerprints for
``r = 2``), so there are no hot buckets, however many duplicates a text has.
"""

from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    explode,
    first,
    from_json,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from weirlake.llm.cluster import checkpoint
from weirlake.llm.documents import deduplicate_by_id
from weirlake.llm.words import apply_text_udf
from weirlake.operators.graph import connected_components
from weirlake.operators.joins import join_parent
from weirlake.operators.sizing import shuffle_partitions

# At this distance a fingerprint has 2,081 variants; at the next it would have 43,745.
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as the bitwise majority of the shingles' XXH64 hashes; ties give 0.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(shingle_size))))
    bit_votes = np.zeros(64, dtype=np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8)).reshape(
            -1, 64
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return int(np.packbits(bit_votes > 0).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    component is identified by its minimum id. Text is never truncated. Null and empty texts have
    fingerprint 0 and are matched like any other. Rows with a null id are dropped, duplicate ids
    keep the row with the maximum text, and other columns are ignored.
    """
    return _assign_components(
        deduplicate_by_id(docs.select("doc_id", "text")), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the minimum id in each group from ``find_near_duplicate_groups``."""
    docs = deduplicate_by_id(docs)
    duplicates = _assign_components(docs, shingle_words, max_distance).where(
        "doc_id <> component_id"
    )
    return docs.join(checkpoint(duplicates.select("doc_id")), "doc_id", "anti").select(
        docs["*"]
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``node`` id pairs that connect all distinct fingerprints within ``max_distance``.

    Fingerprints that share a variant are paired only with the one nearest to that variant. If any
    two are within the threshold via the variant, both are also within the threshold of the nearest,
    so the connected components match those of an all-pairs comparison.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    flip_masks = from_json(
        lit(str(_bit_flip_masks((max_distance + 1) // 2))), "array<long>"
    )
    variants = fingerprints.withColumn("flips", explode(flip_masks)).selectExpr(
        "node", "flips", "fingerprint ^ flips AS variant"
    )
    variant_window = Window.partitionBy("variant").orderBy(bit_count("flips"), "node")
    nearest = first(struct("node", "flips")).over(
        variant_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        variants.withColumn("nearest", nearest)
        .where(
            f"node <> nearest.node AND bit_count(flips ^ nearest.flips) <= {max_distance}"
        )
        .selectExpr("node", "nearest.node AS neighbour")
        .distinct()
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array([simhash(text, shingle_words) for text in encoded], pa.int64())

    hashed_docs = checkpoint(
        docs.select(
            "doc_id",
            apply_text_udf(docs, compute_fingerprints, "long").alias("fingerprint"),
        )
    )
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    # Fingerprints are small but explode into many variants, so file-based partitions are too coarse.
    repartitioned = fingerprints.repartition(
        shuffle_partitions(docs.sparkSession), "node"
    )
    roots = connected_components(
        checkpoint(find_near_duplicate_edges(repartitioned, max_distance))
    )
    components = fingerprints.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    members = join_parent(
        hashed_docs, components, "fingerprint", "inner", spread_by="doc_id"
    )
    return members.select("doc_id", "fingerprint", "component_id")


def _bit_flip_masks(radius: int) -> list[int]:
    """Return all signed 64-bit integers with at most ``radius`` bits set."""
    bit_combinations = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    masks = [sum(1 << bit for bit in bits) for bits in bit_combinations]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()
