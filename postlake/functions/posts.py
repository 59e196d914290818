"""Column expressions that derive, serialise and format post fields."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    md5,
    regexp_replace,
    rint,
    struct,
    to_json,
    when,
)

from postlake.functions.calendar import utc_text
from postlake.schemas import POST_COLUMNS

# A URL containing any of these substrings (case-sensitive) is treated as an image URL.
IMAGE_URL_MARKERS = ("imgur", ".jpg", ".png")

# Significant digits of the creation time used to compute a post's id.
ID_TIME_DIGITS = 12

KEEP_NULL_FIELDS = {"ignoreNullFields": "false"}


def epoch_seconds(created: Column) -> Column:
    """Truncate a creation time to whole seconds."""
    return created.try_cast("long")


def created_text(created: Column) -> Column:
    """Format a creation time for the post id hash, e.g. ``1710000000.0`` or ``1710000000.76``.

    The fractional part is extracted before scaling. Both steps are exact for epoch times, so
    rounding ties are resolved on the double's exact value, unlike with a cast to decimal.
    """
    magnitude = F.abs(created)
    integer_part = magnitude.try_cast("long")
    n_decimals = ID_TIME_DIGITS - length(integer_part.cast("string"))
    scale = F.pow(lit(10.0), n_decimals)
    step = F.pow(lit(10.0), -n_decimals)
    fraction = (rint((magnitude - integer_part) * scale) / scale).cast("decimal(12,11)")
    rounded = rint(magnitude / step).cast("decimal(13,0)") * step.cast("decimal(8,0)")
    digits = (
        when(n_decimals > 0, integer_part + fraction).otherwise(rounded).cast("string")
    )
    sign = when(created < 0, "-").otherwise("")
    return concat(sign, regexp_replace(digits, r"(?<=\d)0+$", ""))


def post_id(title: Column, created: Column) -> Column:
    """Return the MD5 hex digest of the title concatenated with the creation time."""
    return md5(concat(title, created_text(created)))


def preview_source(preview: Column) -> Column:
    """Return the source struct of the first preview image, or null if there is none."""
    return get(preview["images"], 0)["source"]


def preview_url(preview: Column) -> Column:
    """Return the URL of the first preview image, or null if there is none."""
    return preview_source(preview)["url"]


def is_image_url(url: Column) -> Column:
    """Return whether a URL contains any of ``IMAGE_URL_MARKERS``."""
    return reduce(or_, (url.contains(marker) for marker in IMAGE_URL_MARKERS))


def post_json() -> Column:
    """Serialise the ten post columns of a row as one JSON object, including nulls."""
    return to_json(struct(*POST_COLUMNS), KEEP_NULL_FIELDS)


def digest() -> Column:
    """Format a post as a human-readable summary. Nulls are rendered as empty strings."""
    return concat_ws(
        "",
        "title",
        lit(", upvotes: "),
        col("upvotes").cast("string"),
        lit(", date: "),
        utc_text(col("date_iso")),
        lit(", link: "),
        "link",
        lit(", content: "),
        "content",
    )
