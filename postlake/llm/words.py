"""Vectorized word tokenization and shingling, using byte offsets and 64-bit hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from postlake.llm.arrays import (
    lengths_to_bounds,
    segmented_unique,
    splitmix64,
    places,
    concat_ranges,
    segmented_sum,
)
from postlake.llm.batches import text_bytes

# Bytes that separate words.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into an ASCII-lowercased buffer."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]``.
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash every word in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        heads = blocks[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(splitmix64(heads) + lengths.view(np.uint64))

        long_indexes = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_indexes] - 1) // 8
        offsets = 8 * (places(n_tail_blocks) + 1)
        remaining = np.repeat(lengths[long_indexes], n_tail_blocks) - offsets
        tails = blocks[np.repeat(self.starts[long_indexes], n_tail_blocks) + offsets]
        tails = splitmix64(
            (tails & _PREFIX_MASKS[np.minimum(remaining, 8)])
            ^ splitmix64(offsets.view(np.uint64))
        )
        hashes[long_indexes] = splitmix64(
            hashes[long_indexes]
            + segmented_sum(tails, lengths_to_bounds(n_tail_blocks))
        )
        return hashes


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into maximal runs of non-separator bytes. A null text has no words."""
    data, text_bounds = text_bytes(texts)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_continuation[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    lowercased = np.frombuffer(data.lower(), np.uint8)
    return Words(
        lowercased, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def shingle_sets(
    words: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of each text's ``size``-word shingles, and their bounds.

    A text shorter than ``size`` words produces a single shingle; one with no words produces none.
    """
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    shingle_starts = concat_ranges(bounds[:-1], n_shingles)
    text_ends = np.repeat(bounds[1:], n_shingles)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(size):
        indexes = shingle_starts + offset
        shingles = splitmix64(
            shingles + words.take(indexes, mode="clip") * (indexes < text_ends)
        )
    return segmented_unique(shingles, lengths_to_bounds(n_shingles))
