"""Language-agnostic, document-level statistics that distinguish prose from low-quality text.

Counts are log-transformed and ratios are square-root-transformed to be roughly normal.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlake.llm.arrays import segmented_unique, segmented_sum
from postlake.llm.batches import text_bytes
from postlake.llm.characters import (
    N_CODE_POINTS,
    WHITE_SPACE_POINTS,
    character_bounds,
    code_points,
    all_characters,
)
from postlake.llm.words import shingle_sets, split_words

STATISTIC_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "words_starting_without_letter",
    "words_ending_in_symbol",
    "short_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)

_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = _KINDS = range(6)
# Punctuation that is common in prose. All other punctuation is classified as symbols.
_SENTENCE_PUNCTUATION = ".,'’、。，"
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3
# Smoothing terms for ratio denominators, so a few unusual characters do not dominate a short text.
_PLAIN_CHARACTERS = 60
_PLAIN_WORDS = 10
_PLAIN_LINES = 2


class TextStatistics:
    """Computes the statistics in ``STATISTIC_NAMES`` for batches of texts."""

    def __init__(self):
        characters = all_characters()
        self._kinds = np.full(N_CODE_POINTS, _SYMBOL, np.uint8)
        self._kinds[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
        self._kinds[np.asarray(pc.utf8_is_upper(characters))] = _CAPITAL
        self._kinds[np.asarray(pc.utf8_is_numeric(characters))] = _DIGIT
        self._kinds[list(map(ord, _SENTENCE_PUNCTUATION))] = _PUNCTUATION
        self._kinds[list(WHITE_SPACE_POINTS)] = _SPACE

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return one row of finite feature values per text. Null text is treated as empty."""
        data, text_bounds = text_bytes(texts)
        char_bounds = character_bounds(data)
        classes = self._kinds[code_points(data)]
        spans = pairwise(np.searchsorted(char_bounds, text_bounds).tolist())
        class_counts = np.array(
            [np.bincount(classes[a:b], minlength=len(_KINDS)) for a, b in spans]
        ).T
        byte_classes = np.repeat(classes, np.diff(char_bounds))

        words = split_words(texts)
        lines = split_words(texts, b"\r\n")
        hashes = words.hashes()
        lengths = words.ends - words.starts
        n_words = np.diff(words.bounds)
        n_lines = np.diff(lines.bounds)
        n_shingles = np.maximum(n_words - _PHRASE_WORDS + 1, n_words > 0)
        n_characters = class_counts.sum(axis=0)

        length_features = [
            n_words,
            (n_characters - class_counts[_SPACE]) / (n_words + 1),
            n_words / (n_lines + 1),
        ]
        char_counts = class_counts[[_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL]]
        word_counts = [
            segmented_sum(byte_classes[words.starts] > _CAPITAL, words.bounds),
            segmented_sum(byte_classes[words.ends - 1] == _SYMBOL, words.bounds),
            segmented_sum(lengths <= _SHORT_WORD_BYTES, words.bounds),
            n_words - np.diff(segmented_unique(hashes, words.bounds)[1]),
            n_shingles - np.diff(shingle_sets(hashes, words.bounds, _PHRASE_WORDS)[1]),
        ]
        n_duplicate_lines = n_lines - np.diff(
            segmented_unique(lines.hashes(), lines.bounds)[1]
        )
        ratios = [
            char_counts / (n_characters + _PLAIN_CHARACTERS),
            word_counts / (n_words + _PLAIN_WORDS),
            n_duplicate_lines / (n_lines + _PLAIN_LINES),
        ]
        return np.vstack([np.log1p(length_features), np.sqrt(np.vstack(ratios))]).T
