"""Helpers for decoding text to code points and building Unicode property lookup tables."""

import sys

import numpy as np
import pyarrow as pa

# The code points with the Unicode property White_Space.
WHITE_SPACE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
N_CODE_POINTS = sys.maxunicode + 1


def character_bounds(data: bytes | np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each UTF-8 character, followed by the end offset."""
    is_lead_byte = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    return np.flatnonzero(np.append(is_lead_byte, True))


def code_points(data: bytes) -> np.ndarray:
    """Decode valid UTF-8 to an array of code points."""
    return np.frombuffer(data.decode().encode("utf-32-le"), "<u4")


def all_characters() -> pa.Array:
    """Return one string per code point, for Arrow's Unicode predicates. Surrogates become NUL."""
    codepoints = np.arange(N_CODE_POINTS, dtype="<u4")
    codepoints[0xD800:0xE000] = 0
    data = codepoints.tobytes().decode("utf-32-le").encode()
    buffers = [None, pa.py_buffer(character_bounds(data)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), N_CODE_POINTS, buffers)
