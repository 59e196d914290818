r"""Pre-tokenize text into pieces for byte-level BPE, without using a regular expression.

The pieces are equivalent to the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a character class that also encodes the pattern's lookahead. Each class defines
a transition function of a small finite-state machine. Function composition is associative, so a
prefix scan computes the state before every code point in a batch of texts in a few array operations.
"""

import numpy as np
import pyarrow.compute as pc

from postlake.llm.characters import (
    N_CODE_POINTS,
    WHITE_SPACE_POINTS,
    character_bounds,
    code_points,
    all_characters,
)

# Character classes. The last whitespace before non-whitespace is classified separately because it
# is split from its run: a space prefixes the next piece, and other whitespace forms its own piece.
# Apostrophes followed by a one- or two-letter contraction suffix also have their own classes.
_CLASSES = range(8)
_LETTER, _NUMBER, _SYMBOL, _BLANK, _LAST_SPACE, _LAST_BLANK, _QUOTE_1, _QUOTE_2 = (
    _CLASSES
)
# States. The first four represent a run of the character class with the same value.
_STATES = range(8)
_AFTER_SPACE, _BETWEEN_PIECES, _ONE_TO_GO, _TWO_TO_GO = _STATES[4:]

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character class, and whether the character starts a piece."""
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_ONE_TO_GO if state == _TWO_TO_GO else _BETWEEN_PIECES), False
    if char_class in (_QUOTE_1, _QUOTE_2):
        if state in (_SYMBOL, _AFTER_SPACE):
            return _SYMBOL, False
        return (_ONE_TO_GO if char_class == _QUOTE_1 else _TWO_TO_GO), True
    if char_class in (_LAST_SPACE, _LAST_BLANK):
        return (_AFTER_SPACE if char_class == _LAST_SPACE else _BETWEEN_PIECES), True
    return char_class, state not in (char_class, _AFTER_SPACE)


def _composition_closure(
    generators: list[tuple[int, ...]],
) -> dict[tuple[int, ...], int]:
    """Assign an id to every transition function that can be composed from ``generators``."""
    functions = list(dict.fromkeys(generators))
    for first in functions:
        for second in generators:
            if (composed := tuple(second[state] for state in first)) not in functions:
                functions.append(composed)
    return {func: func_id for func_id, func in enumerate(functions)}


class Pretokenizer:
    """Splits text into pieces using precomputed character class and state transition tables."""

    def __init__(self):
        characters = all_characters()
        self._classes = np.full(N_CODE_POINTS, _SYMBOL, np.uint8)
        self._classes[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
        self._classes[np.asarray(pc.utf8_is_numeric(characters))] = _NUMBER
        self._classes[list(WHITE_SPACE_POINTS)] = _BLANK

        transitions = [tuple(_transition(s, c)[0] for s in _STATES) for c in _CLASSES]
        # Reset the state at the start of each text so it does not carry over from the previous one.
        start_transitions = [
            (func[_BETWEEN_PIECES],) * len(_STATES) for func in transitions
        ]
        func_ids = _composition_closure(transitions + start_transitions)
        self._within = np.array([func_ids[func] for func in transitions], np.int32)
        self._opening = np.array(
            [func_ids[func] for func in start_transitions], np.int32
        )
        self._final_state = np.array(
            [func[_BETWEEN_PIECES] for func in func_ids], np.uint8
        )
        self._composed = np.array(
            [
                [func_ids[tuple(second[s] for s in first)] for second in func_ids]
                for first in func_ids
            ],
            np.int32,
        )
        self._starts_piece = np.array(
            [[_transition(s, c)[1] for c in _CLASSES] for s in _STATES]
        )

    def split(self, data: bytes, text_bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets of piece boundaries in concatenated, valid UTF-8 texts."""
        if not data:
            return np.zeros(1, np.int64)
        byte_bounds = character_bounds(data)
        is_boundary = np.zeros(len(byte_bounds), bool)
        is_boundary[np.searchsorted(byte_bounds, text_bounds)] = True
        classes = self._classify(code_points(data), is_boundary)

        transitions = self._within.take(classes)
        transitions[is_boundary[:-1]] = self._opening[classes[is_boundary[:-1]]]
        states = self._final_state.take(self._scan(transitions))
        is_boundary[1:-1] |= self._starts_piece.take(
            states[:-1] * len(_CLASSES) + classes[1:]
        )
        return byte_bounds[is_boundary]

    def _classify(
        self, codepoints: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._classes.take(codepoints)
        is_whitespace = classes == _BLANK
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        classes[run_ends] = np.where(
            codepoints[run_ends] == ord(" "), _LAST_SPACE, _LAST_BLANK
        )
        apostrophes = np.flatnonzero(codepoints == ord("'"))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_text_boundary[positions + offset]]
                positions = positions[codepoints[positions + offset] == ord(letter)]
            classes[positions] = _QUOTE_1 if len(suffix) == 1 else _QUOTE_2
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose the transitions with an in-place inclusive prefix scan, in linear work."""
        if len(transitions) > 1:
            even, odd = transitions[::2], transitions[1::2]
            odd[:] = self._scan(self._compose(even[: len(odd)], odd))
            even[1:] = self._compose(odd[: len(even) - 1], even[1:])
        return transitions

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)
