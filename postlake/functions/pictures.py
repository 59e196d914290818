"""Validate binary PPM images in the JVM, without decoding them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    startswith,
    struct,
    substring_index,
    when,
)

# The three-line PPM header, which is followed by a line feed and three bytes per pixel.
HEADER_PATTERN = r"P6\n0*([0-9]{1,9}) 0*([0-9]{1,9})\n255"
MIN_SIDE = 2


def picture_size(body: Column) -> Column:
    """Return ``struct<width, height>`` for a complete, valid PPM image, otherwise null."""
    header = substring_index(body.cast("string"), "\n", 3)
    width, height = (
        regexp_extract(header, rf"\A{HEADER_PATTERN}\z", group).try_cast("int")
        for group in (1, 2)
    )
    pixel_bytes = 3 * width.cast("long") * height
    is_complete = length(body) - octet_length(header) - 1 == pixel_bytes
    return when(
        startswith(body, lit(b"P6\n"))
        & is_complete
        & (least(width, height) >= MIN_SIDE),
        struct(width.alias("width"), height.alias("height")),
    )


def is_readable(body: Column) -> Column:
    """Return whether the bytes are a complete, valid PPM image. Never returns null."""
    return picture_size(body).isNotNull()
