"""Tokenize documents with the ``tokenizers`` library and split the token ids into pieces."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from weirlake.llm.arrays import offsets, concat_ranges
from weirlake.llm.cluster import ship_library
from weirlake.llm.documents import deduplicate_by_id
from weirlake.llm.words import TokenizedTexts, block_slices, sanitize_text

TOKEN_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1_000_000
_WORD_BATCH_SIZE = 500
_TRAILING_PUNCTUATION = r"([A-Za-z])([.,;:!?]+)$"
_PRETOKENIZER_PROBE = " One,  two.\n\nthree's;\t4 5 . . six: seven!? etc.. "


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Return one row per piece, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded in full without special tokens, then ``end_id`` is appended; null or
    empty text yields only that id. Only documents longer than ``max_length`` are split, into
    full-length pieces and a remainder. ``ids`` is a binary buffer of ``TOKEN_DTYPE`` values. Rows
    with a null id are dropped, duplicate ids keep the lexicographically greatest text, and other
    columns are ignored.
    """
    ship_library(docs_df.sparkSession)
    definition = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                token_ids, bounds = _get_cached_encoder(definition.value).encode(
                    batch["text"][block]
                )
                terminated_ids = np.insert(token_ids, bounds[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][block],
                    terminated_ids,
                    np.diff(bounds) + 1,
                    max_length,
                )

    texts_df = deduplicate_by_id(
        docs_df.select("doc_id", sanitize_text("text").alias("text"))
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class TextEncoder:
    """Text encoder that caches token ids per word when doing so does not change the result.

    Caching requires a tokenizer that drops whitespace and splits off punctuation, which is
    detected with a probe string. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe_ids = self._encode_by_word(pa.array([_PRETOKENIZER_PROBE])).to_pylist()
        self._splits_words = probe_ids == [self._encode_text(_PRETOKENIZER_PROBE)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._splits_words:
            id_lists = self._encode_by_word(texts)
        else:
            id_lists = pa.array(
                map(self._encode_text, texts.to_pylist()), self._ids.type
            )
        return id_lists.flatten().to_numpy(), offsets(
            id_lists.value_lengths().to_numpy()
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.of(texts)
        spaced_words = pc.replace_substring_regex(
            words.vocabulary, _TRAILING_PUNCTUATION, r"\1 \2"
        )
        pretokens = TokenizedTexts.of(spaced_words)
        return _concat_word_token_ids(
            words, _concat_word_token_ids(pretokens, self._ids_of(pretokens.vocabulary))
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Keep the hash table small: build it from the requested words and probe with the cache.
        request_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = np.flatnonzero(
            request_indices.is_valid()
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        encoded = map(
            self._encode_words, batched(cache_misses.to_pylist(), _WORD_BATCH_SIZE)
        )
        token_ids = pa.concat_arrays([self._ids, *encoded])
        if len(token_ids) <= _WORD_CACHE_SIZE:
            self._words, self._ids = (
                pa.concat_arrays([self._words, cache_misses]),
                token_ids,
            )
        return token_ids.take(cache_indices)

    def _encode_words(self, words: list[str] | tuple[str, ...]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(
            np.array(encoding.word_ids, dtype=np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            offsets(sizes), np.array(encoding.ids, dtype=np.uint32)
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder:
    """Return one encoder per Python worker so that its tasks share the word cache."""
    return TextEncoder(Tokenizer.from_str(definition))


def _concat_word_token_ids(
    words: TokenizedTexts, token_ids: pa.ListArray
) -> pa.ListArray:
    """Build each text's token ids from the token ids of each vocabulary word."""
    id_lists = token_ids.take(words.codes)
    return pa.ListArray.from_arrays(
        id_lists.offsets.take(words.bounds), id_lists.values
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(
        np.repeat(doc_lengths, piece_counts) - piece_indices * max_length, max_length
    )
    byte_offsets = (offsets(lengths) * TOKEN_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype(TOKEN_DTYPE)),
    ]
    pieces = {
        "doc_id": np.repeat(doc_ids.to_numpy(), piece_counts),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * max_length,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    }
    return pa.record_batch(pieces)
