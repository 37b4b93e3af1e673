"""Quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of character classes and common words. Menus,
keyword lists, all-caps text and symbol spam do not. Both histograms of a document are compared with
the corpus-wide histograms of its language using Jensen-Shannon distance, which ranges from 0 to 1.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from weirlake.llm.arrays import run_indices
from weirlake.llm.cluster import checkpoint
from weirlake.llm.documents import with_struct_fields
from weirlake.llm.text_statistics import (
    CHARACTER_CLASSES,
    count_character_classes,
    count_duplicate_lines,
    count_repeated_words,
)
from weirlake.llm.words import (
    NOT_LETTERS,
    TokenizedTexts,
    count_by_language,
    apply_text_udf,
)
from weirlake.storage.scratch import discard

# References are broadcast. More distinct labels than this can't be real languages and are rejected.
MAX_LANGUAGES = 10_000

# Totals are aggregated alongside the terms, under sentinel keys that cannot collide with a term.
_TOTAL_KEYS = [f"<{name}>" for name in (*CHARACTER_CLASSES, "terms")]

_QUALITY_SCHEMA = """struct<
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean,
    reference string, character_distance double, word_distance double>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Texts under ``min_words`` words or with too many repeats always fail.

    The distance thresholds apply to long texts and are relaxed for shorter ones to allow for
    sampling noise. Below ``guard_characters`` or ``guard_terms``, the matching check is skipped.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_character_distance: float = 0.25
    max_word_distance: float = 0.17
    guard_characters: int = 60
    guard_terms: int = 25


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common word histograms. The last word bin is all others."""

    language: str
    class_counts: np.ndarray
    common_words: list[str]
    word_counts: np.ndarray


def build_language_references(
    docs: DataFrame,
    num_common_words: int = 30,
    min_terms: int = 1000,
    min_letter_share: float = 0.9,
) -> list[LanguageReference]:
    """Build reference histograms for each ``lang`` with at least ``min_terms`` terms of prose.

    A text is prose if at least ``min_letter_share`` of its word characters are letters. Including
    other texts would bias a reference towards the low-quality content it is meant to detect.
    """
    counts = checkpoint(
        count_by_language(docs, partial(_count_terms_and_totals, min_letter_share))
    )
    languages = counts.where(
        (col("feature") == "<terms>") & (col("count") >= min_terms)
    )
    if languages.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    is_total = col("feature").isin(_TOTAL_KEYS)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("count"), "feature")
    )
    top_words = (
        counts.where(~is_total)
        .withColumn("rank", rank)
        .where(col("rank") <= num_common_words)
    )
    features = top_words.drop("rank").union(counts.where(is_total))
    counts_by_lang = defaultdict(dict)
    for language, feature, count in features.join(
        languages.select("lang"), "lang"
    ).collect():
        counts_by_lang[language][feature] = count
    discard(counts)
    return [
        _build_reference(language, counts_by_lang[language])
        for language in sorted(counts_by_lang)
    ]


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add counts, distances and a ``kept`` flag computed from each row's ``text``.

    Each text is compared with the nearest ``reference`` (the first on ties), so a missing or
    incorrect ``lang`` has no effect. Without references, only the base rules apply. A null or empty
    text has no words and fails them. A distance is null if the text is below its length guard.
    Texts are never truncated and no shuffle is needed. Duplicate rows are preserved, ids are not
    used, and other columns pass through unless a new column overwrites them.
    """
    references_bc = docs.sparkSession.sparkContext.broadcast(references)
    metrics = apply_text_udf(
        docs,
        lambda texts: _evaluate_batch(texts, references_bc.value, rules),
        _QUALITY_SCHEMA,
    )
    return with_struct_fields(docs, metrics)


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of counts and the reference."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _count_terms_and_totals(
    min_letter_share: float, words: TokenizedTexts
) -> tuple[pa.Array, np.ndarray]:
    terms = words.terms(NOT_LETTERS)
    class_counts = count_character_classes(words)
    letter_counts = terms.total(pc.utf8_length(terms.vocabulary).to_numpy())
    is_prose = letter_counts >= min_letter_share * (
        class_counts.sum(axis=1) - words.sizes
    )
    codes = terms.codes[np.repeat(is_prose, terms.sizes)]
    counts = np.bincount(codes, minlength=len(terms.vocabulary))
    totals = [*class_counts[is_prose].sum(axis=0), len(codes)]
    return pa.concat_arrays([terms.vocabulary, pa.array(_TOTAL_KEYS)]), np.append(
        counts, totals
    )


def _build_reference(language: str, counts: dict[str, int]) -> LanguageReference:
    *class_counts, num_terms = [counts[name] for name in _TOTAL_KEYS]
    words = sorted(counts.keys() - _TOTAL_KEYS)
    common_counts = [counts[word] for word in words]
    word_counts = np.array([*common_counts, num_terms - sum(common_counts)])
    return LanguageReference(language, np.array(class_counts), words, word_counts)


def _evaluate_batch(
    texts: pa.Array, references: list[LanguageReference], rules: QualityRules
) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    terms = words.terms(NOT_LETTERS)
    class_counts = count_character_classes(words)
    repeat_counts = count_repeated_words(words, rules.repeat_window)
    too_repetitive = 100 * repeat_counts > rules.max_repeat_percent * words.sizes
    base_failed = (words.sizes < rules.min_words) | too_repetitive

    nearest, char_distance, word_distance = _nearest_reference(
        class_counts, terms, references
    )
    char_counts = class_counts.sum(axis=1)
    char_distance[char_counts < rules.guard_characters] = np.nan
    word_distance[terms.sizes < rules.guard_terms] = np.nan
    num_word_bins = max((len(ref.word_counts) for ref in references), default=1)
    char_threshold = _adjust_threshold(
        rules.max_character_distance, len(CHARACTER_CLASSES), char_counts
    )
    word_threshold = _adjust_threshold(
        rules.max_word_distance, num_word_bins, terms.sizes
    )
    metrics = {
        "n_words": words.sizes,
        "word_chars": char_counts - words.sizes,
        "n_symbols": class_counts[:, CHARACTER_CLASSES.index("markup")],
        "n_dup_lines": count_duplicate_lines(texts),
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~(
            base_failed
            | (char_distance > char_threshold)
            | (word_distance > word_threshold)
        ),
        "reference": pa.array(nearest, pa.string()),
        "character_distance": pa.array(char_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
    }
    return pa.record_batch(metrics).to_struct_array()


def _nearest_reference(
    class_counts: np.ndarray, terms: TokenizedTexts, references: list[LanguageReference]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's nearest language by summed distance, along with both distances."""
    nearest = np.full(len(class_counts), None)
    distances = np.full((2, len(class_counts)), np.nan)
    for reference in references:
        histograms = _word_histograms(terms, reference.common_words)
        char_distance = jensen_shannon_distance(class_counts, reference.class_counts)
        word_distance = jensen_shannon_distance(histograms, reference.word_counts)
        is_closer = np.isnan(distances[0]) | (
            char_distance + word_distance < distances.sum(axis=0)
        )
        nearest[is_closer] = reference.language
        distances[:, is_closer] = char_distance[is_closer], word_distance[is_closer]
    return nearest, *distances


def _word_histograms(terms: TokenizedTexts, common_words: list[str]) -> np.ndarray:
    num_bins = len(common_words) + 1
    bin_indices = pc.index_in(terms.vocabulary, pa.array(common_words, pa.string()))
    flat_indices = (
        run_indices(terms.sizes) * num_bins
        + bin_indices.fill_null(num_bins - 1).to_numpy()[terms.codes]
    )
    return np.bincount(flat_indices, minlength=len(terms.sizes) * num_bins).reshape(
        -1, num_bins
    )


def _adjust_threshold(
    threshold: float, num_bins: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Relax the threshold by twice the expected divergence of a sample drawn from the reference."""
    expected_divergence = (num_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    return np.sqrt(threshold**2 + 2 * expected_divergence)
