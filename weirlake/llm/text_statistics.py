"""Character and repetition statistics over a block of texts, used by the quality rules."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirlake.llm.arrays import mix, run_indices, run_sums, rolling_hashes
from weirlake.llm.words import WORD_PATTERN, TokenizedTexts, code_points

CHARACTER_CLASSES = (
    "gap",
    "lower",
    "upper",
    "letter",
    "digit",
    "punctuation",
    "markup",
    "other",
)

# Characters that are common in tables, markup and spam but rare in prose.
_MARKUP = "#*$%&|<>"


def count_character_classes(words: TokenizedTexts) -> np.ndarray:
    """Return one row of ``CHARACTER_CLASSES`` counts per text. Each word contributes one gap."""
    codepoints, lengths = code_points(words.vocabulary)
    class_lookup = np.bincount(codepoints)
    for codepoint in np.flatnonzero(class_lookup):
        class_lookup[codepoint] = CHARACTER_CLASSES.index(
            _classify_character(chr(codepoint))
        )
    shape = (len(CHARACTER_CLASSES), len(lengths))
    flat_indices = class_lookup[codepoints] * len(lengths) + run_indices(lengths)
    counts_per_word = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(
        shape
    )
    counts_per_word[CHARACTER_CLASSES.index("gap")] = 1
    return np.column_stack([words.total(counts) for counts in counts_per_word])


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(pc.match_substring_regex(lines.vocabulary, WORD_PATTERN))
    distinct_keys = np.unique(
        lines.codes.astype(np.int64) * len(texts) + run_indices(lines.sizes)
    )
    return lines.sizes - np.bincount(distinct_keys % len(texts), minlength=len(texts))


def count_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_indices, starts = words.windows(ngram_size)
    hashes = rolling_hashes(mix(words.codes), ngram_size)[starts] + text_indices
    is_candidate = _is_repeated(hashes)
    text_indices = text_indices[is_candidate]
    positions = starts[is_candidate, None] + np.arange(ngram_size)
    # Hashes are only a prefilter; compare the actual n-grams to rule out collisions.
    ngrams = np.ascontiguousarray(
        np.column_stack([text_indices, words.codes[positions]]), np.int32
    )
    is_covered = np.zeros(len(words.codes), dtype=bool)
    is_covered[
        positions[_is_repeated(ngrams.view(f"V{4 * (ngram_size + 1)}").ravel())]
    ] = True
    return run_sums(is_covered, words.bounds)


def _is_repeated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character in _MARKUP:
        return "markup"
    if category == "Lu":
        return "upper"
    if category[0] in "LM":
        return "lower" if character.isascii() else "letter"
    return {"N": "digit", "P": "punctuation"}.get(category[0], "other")
