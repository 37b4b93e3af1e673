"""Encode a corpus as word ids using a vocabulary that may not fit on a single machine.

Texts are first dictionary-encoded per batch. Only each batch's distinct words are joined with the
vocabulary, which avoids skew: a word appears at most once per batch, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, lit, posexplode

from weirlake.llm.arrays import offsets
from weirlake.llm.cluster import checkpoint, ship_library
from weirlake.llm.documents import deduplicate_by_id
from weirlake.llm.parcels import pack, unpack
from weirlake.llm.words import TokenizedTexts, block_slices, sanitize_text
from weirlake.operators.ordered import OrderedGroups, count_before
from weirlake.operators.sizing import join_partition_count, shuffle_partitions

UNKNOWN = 0

# End-of-text token. It is whitespace, so it cannot collide with a real word.
END = " "

_BLOCK_SCHEMA = "batch long, documents binary, tokens binary"


@dataclass(frozen=True)
class TokenBlock:
    """Word ids for a block of documents; document ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``."""

    doc_ids: np.ndarray
    is_training: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, np.diff(self.bounds))


def build_word_blocks(docs_df: DataFrame, is_training: Column) -> DataFrame:
    """Dictionary-encode documents and return one row per block.

    The first row of each batch holds the batch's ``words`` and ``counts``. A text's tokens are its
    ASCII-lowercased words followed by ``END``. Only tokens from training texts are counted.
    """
    ship_library(docs_df.sparkSession)
    training_flag = coalesce(is_training, lit(False)).alias("training")
    texts_df = deduplicate_by_id(
        docs_df.select("doc_id", sanitize_text("text").alias("text"), training_flag)
    )
    schema = f"{_BLOCK_SCHEMA}, words array<string>, counts array<long>"
    return checkpoint(texts_df.mapInArrow(_dictionary_encode_blocks, schema))


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and a 1-based ``id`` by descending count."""
    # Words are already distinct within a batch, so map-side aggregation would gain very little.
    counts_df = checkpoint(
        blocks.select(inline(arrays_zip("words", "counts")))
        .where("counts > 0")
        .repartition("words")
        .groupBy(col("words").alias("word"))
        .agg((-F.sum("counts")).alias("rarity"))
    )
    ranked_df = (
        OrderedGroups.of(counts_df, [], ["rarity", "word"])
        .scan(rank=count_before())
        .rows
    )
    return ranked_df.selectExpr("word", "-rarity AS count", "rank + 1 AS id")


def encode_blocks(blocks: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Map each block's tokens to vocabulary ids, using ``UNKNOWN`` for out-of-vocabulary words."""
    words_df = blocks.select("batch", posexplode("words").alias("code", "word"))
    if num_partitions := join_partition_count(
        blocks.sparkSession, vocabulary_df.count()
    ):
        # Bounded partitions fit in a hash table, so a shuffle hash join avoids sorting all words.
        num_partitions = max(num_partitions, shuffle_partitions(blocks.sparkSession))
        words_df = words_df.repartition(num_partitions, "word")
        vocabulary_df = vocabulary_df.repartition(num_partitions, "word").hint(
            "shuffle_hash"
        )
    # Each word has at most one row per batch, so the join has no hot keys.
    word_ids_df = words_df.join(vocabulary_df, "word")
    return checkpoint(
        blocks.select("batch", "documents", "tokens")
        .groupBy("batch")
        .cogroup(
            word_ids_df.selectExpr("batch AS owner", "code", "id").groupBy("owner")
        )
        .applyInArrow(_remap_token_ids, _BLOCK_SCHEMA)
    )


def map_blocks(
    encoded_df: DataFrame, function: Callable[[TokenBlock], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, tokens in zip(batch["documents"], batch["tokens"]):
                doc_ids, is_training, doc_lengths = unpack(documents.as_py(), 3)
                (word_ids,) = unpack(tokens.as_py(), 1)
                yield function(
                    TokenBlock(
                        doc_ids,
                        is_training.astype(bool),
                        offsets(doc_lengths),
                        word_ids,
                    )
                )

    return encoded_df.mapInArrow(map_partition, schema)


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [batch[block_slice] for block_slice in block_slices(batch["text"])]
        tokenized_blocks = [
            TokenizedTexts.of(pc.ascii_lower(block["text"])) for block in blocks
        ]
        all_words = pa.concat_arrays(
            [pa.array([END]), *(words.vocabulary for words in tokenized_blocks)]
        )
        encoded = all_words.dictionary_encode()
        dictionary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        vocab_offsets = 1 + offsets(
            [len(words.vocabulary) for words in tokenized_blocks]
        )

        counts = np.zeros(len(dictionary), dtype=np.int64)
        documents = []
        tokens = []
        for block, words, vocab_offset in zip(blocks, tokenized_blocks, vocab_offsets):
            is_training = np.asarray(block["training"])
            doc_lengths = words.sizes + 1
            terminated_codes = np.insert(
                codes[vocab_offset + words.codes], words.bounds[1:], codes[0]
            )
            counts += np.bincount(
                terminated_codes[np.repeat(is_training, doc_lengths)],
                minlength=len(counts),
            )
            documents.append(
                pack(np.stack([block["doc_id"].to_numpy(), is_training, doc_lengths]))
            )
            tokens.append(pack(terminated_codes[None]))
        list_offsets = [0] + [len(counts)] * len(blocks)
        columns = {
            "batch": pa.repeat(batch["doc_id"][0], len(blocks)),
            "documents": documents,
            "tokens": tokens,
            "words": pa.ListArray.from_arrays(list_offsets, dictionary),
            "counts": pa.ListArray.from_arrays(list_offsets, counts),
        }
        yield pa.record_batch(columns)


def _remap_token_ids(blocks: pa.Table, known: pa.Table) -> pa.Table:
    codes = known["code"].to_numpy()
    # Codes above the largest known code are clipped to a trailing UNKNOWN slot.
    code_to_id = np.full(codes.max(initial=0) + 2, UNKNOWN)
    code_to_id[codes] = known["id"].to_numpy()
    tokens = [
        pack(code_to_id.take(unpack(packed.as_py(), 1), mode="clip"))
        for packed in blocks["tokens"]
    ]
    return blocks.select(["batch", "documents"]).append_column("tokens", [tokens])
