"""Decode small PNG files on executors, producing the same pixels as Spark's image data source.

That source has milliseconds of per-file overhead, far more than it costs to decode a thumbnail.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType
from pyspark.sql.pandas.types import to_arrow_type

from postlake.schemas import BINARY, STRING, record

# Above roughly this decoded size, the JVM's faster decoding outweighs its per-file overhead.
SMALL_PNG_MAX_BYTES = 16 << 10

_INT = IntegerType()
IMAGE = record(
    origin=STRING, height=_INT, width=_INT, nChannels=_INT, mode=_INT, data=BINARY
)

_PNG_HEADER_PREFIX = b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR"
# Colour type -> (bytes per pixel, channel indices for grey/BGR/BGRA output, OpenCV mode).
_CHANNEL_LAYOUTS = {
    0: (1, [0], 0),
    2: (3, [2, 1, 0], 16),
    4: (2, [0], 0),
    6: (4, [2, 1, 0, 3], 24),
}
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4


def _concat_idat_chunks(body: bytes) -> bytes | None:
    """Concatenate the IDAT chunks. Return None on a CRC mismatch or a tRNS (transparency) chunk."""
    chunks, start = [], 8
    while True:
        size, chunk_type = struct.unpack_from(">I4s", body, start)
        end = start + 8 + size
        (checksum,) = struct.unpack_from(">I", body, end)
        if chunk_type == b"tRNS" or checksum != zlib.crc32(body[start + 4 : end]):
            return None
        if chunk_type == b"IEND":
            return b"".join(chunks)
        if chunk_type == b"IDAT":
            chunks.append(body[start + 8 : end])
        start = end + 4


def _unfilter_scanline(
    filter_type: int, row: list[int], prev_row: list[int], bpp: int
) -> list[int]:
    """Reverse the PNG filter on one scanline with ``bpp`` bytes per pixel."""
    decoded = [0] * bpp
    for value, left, up, up_left in zip(row, decoded, prev_row, decoded + prev_row):
        if filter_type == _SUB:
            value += left
        elif filter_type == _UP:
            value += up
        elif filter_type == _AVERAGE:
            value += (left + up) >> 1
        else:
            dist_left = abs(up - up_left)
            dist_up = abs(left - up_left)
            dist_up_left = abs(left + up - 2 * up_left)
            is_left_nearest = dist_left <= dist_up and dist_left <= dist_up_left
            value += (
                left if is_left_nearest else up if dist_up <= dist_up_left else up_left
            )
        decoded.append(value & 255)
    return decoded[bpp:]


def _decode(body: bytes) -> tuple | None:
    if not body.startswith(_PNG_HEADER_PREFIX):
        return None
    try:
        width, height, bit_depth, colour_type, *methods = struct.unpack_from(
            ">IIBBBBB", body, 16
        )
        if bit_depth != 8 or colour_type not in _CHANNEL_LAYOUTS or any(methods):
            return None
        bpp, channels, mode = _CHANNEL_LAYOUTS[colour_type]
        if not 0 < height * width * bpp <= SMALL_PNG_MAX_BYTES:
            return None
        n_bytes = height * (1 + width * bpp)
        decompressor = zlib.decompressobj()
        filtered = bytearray(
            decompressor.decompress(_concat_idat_chunks(body) or b"", n_bytes + 1)
        )
    except (struct.error, zlib.error):
        return None
    filter_types = filtered[:: 1 + width * bpp]
    if len(filtered) != n_bytes or not decompressor.eof or max(filter_types) > _PAETH:
        return None
    rows = np.frombuffer(filtered, np.uint8).reshape(height, -1)[:, 1:]
    for index, filter_type in enumerate(filter_types):
        if filter_type:
            prev_row = rows[index - 1].tolist() if index else [0] * (width * bpp)
            rows[index] = _unfilter_scanline(
                filter_type, rows[index].tolist(), prev_row, bpp
            )
    pixels = rows.reshape(height, width, bpp).take(channels, axis=2)
    return None, height, width, len(channels), mode, pixels.tobytes()


def decode_small_png(body: Column) -> Column:
    """Decode a small, valid, non-interlaced PNG with 8-bit channels into an ``IMAGE`` struct.

    Return null for any other input, which another decoder may still be able to read.
    """

    def decode(bodies: pa.Array) -> pa.Array:
        return pa.array(list(map(_decode, bodies.to_pylist())), to_arrow_type(IMAGE))

    return arrow_udf(decode, IMAGE)(body)
