"""Tokenize texts into words within a task, in blocks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, isnotnull, lit, make_valid_utf8
from xxhash import xxh3_64_intdigest

from weirlake.llm.arrays import (
    offsets,
    run_indices,
    concat_ranges,
    run_offsets,
    run_sums,
)
from weirlake.llm.cluster import ship_library

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_LETTERS = r"[^\pL\pM]+"
NOT_LETTERS_OR_DIGITS = r"[^\pL\pM\pN]+"

_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts, stored as ``codes`` into a ``vocabulary`` of distinct words.

    Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``. Per-word values are computed once for the
    vocabulary and then gathered by code.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words matching ``WORD_PATTERN``. Texts must not be null."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode lists of strings, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        bounds = offsets(word_lists.value_lengths().to_numpy())
        words = cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)
        return words.where(pc.not_equal(words.vocabulary, ""))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of occurrences of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def where(self, mask: pa.BooleanArray) -> TokenizedTexts:
        """Filter words by a boolean mask over the vocabulary."""
        if not mask.false_count:
            return self
        vocab_mask = mask.to_numpy(zero_copy_only=False)
        token_mask = vocab_mask[self.codes]
        codes = offsets(vocab_mask)[self.codes[token_mask]]
        return TokenizedTexts(
            self.vocabulary.filter(mask), codes, offsets(token_mask)[self.bounds]
        )

    def terms(self, separator: str) -> TokenizedTexts:
        """Lowercase the words and split them further on the ``separator`` regex."""
        parts = TokenizedTexts.of_lists(
            pc.split_pattern_regex(pc.utf8_lower(self.vocabulary), separator)
        )
        sizes = parts.sizes[self.codes]
        codes = parts.codes[concat_ranges(parts.bounds[self.codes], sizes)]
        return TokenizedTexts(parts.vocabulary, codes, offsets(sizes)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over each text, given one value per vocabulary word."""
        return run_sums(word_values[self.codes], self.bounds)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the start offset in ``codes`` of each n-gram."""
        counts = np.maximum(self.sizes - ngram_size + 1, 0)
        return run_indices(counts), concat_ranges(self.bounds[:-1], counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded)).view(
        np.int64
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of all strings and each string's length in code points."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), "")[
        0
    ].as_py()
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(strings).to_numpy(),
    )


def block_slices(values: pa.Array) -> list[slice]:
    """Return slices of a few megabytes each over a string or binary array, to bound memory use."""
    starts = offsets(pc.binary_length(values).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // _BLOCK_BYTES).tolist())
    ]


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Arrow by repairing invalid UTF-8 and replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def apply_text_udf(
    docs_df: DataFrame, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``function`` as an Arrow UDF to blocks of the ``text`` column of ``docs_df``."""
    ship_library(docs_df.sparkSession)

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[block]) for block in block_slices(texts)]
        )

    return arrow_udf(apply_to_blocks, return_type)(sanitize_text("text"))


def count_by_language(
    docs_df: DataFrame,
    count_features: Callable[[TokenizedTexts], tuple[pa.Array, np.ndarray]],
) -> DataFrame:
    """Aggregate feature counts over all labelled texts, returning ``lang, feature, count``.

    Each block is pre-aggregated to one row per distinct feature, so frequent features do not
    cause skew.
    """
    ship_library(docs_df.sparkSession)

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for block in block_slices(texts):
                    features, counts = count_features(TokenizedTexts.of(texts[block]))
                    languages = pa.repeat(language, len(features))
                    yield pa.record_batch(
                        {"lang": languages, "feature": features, "count": counts}
                    )

    return (
        docs_df.where(isnotnull("lang"))
        .select("lang", sanitize_text("text").alias("text"))
        .mapInArrow(count_blocks, "lang string, feature string, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
