"""Column expressions for community names, URL hosts and storage paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split,
    substr,
    substring,
    transform,
    try_url_decode,
    when,
)

COMMUNITY_PREFIX = "r/"

# An archived image is stored as ``images/<id>.jpg``, regardless of its actual format.
ARCHIVE_FOLDER = "images/"
ARCHIVE_SUFFIX = ".jpg"

# Manifests reference a stored file by this scheme followed by its path in the image store.
STORE_SCHEME = "store://"
TRAINING_FOLDER = "training/"
TRAINING_URI_ROOT = STORE_SCHEME + TRAINING_FOLDER
TRAINING_NAME_LENGTH = 200

# Characters that are unsafe in a Spark path segment. ``%`` comes first to avoid double escaping.
_UNSAFE_SEGMENT_CHARS = "%/\\:\0\r\n"
# Characters that Spark percent-encodes (three bytes each) in partition directory names.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
# File systems allow 255 bytes per name; this leaves room for a suffix or for ``community=``.
_MAX_SEGMENT_BYTES = 245


def community_name(subreddit: Column) -> Column:
    """Strip the community prefix if present: ``r/pics`` becomes ``pics``."""
    unprefixed = substr(subreddit, lit(len(COMMUNITY_PREFIX) + 1))
    return when(subreddit.startswith(COMMUNITY_PREFIX), unprefixed).otherwise(subreddit)


def prefixed_name(community: Column) -> Column:
    """Add the community prefix: ``pics`` becomes ``r/pics``."""
    return concat(lit(COMMUNITY_PREFIX), community)


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, "://([^/?#:]*)", 1)), lit(""))


def safe_filename(title: Column) -> Column:
    """Replace everything except ASCII letters, digits, ``_``, ``-``, ``.`` and space with ``_``."""
    # Java's ``\w`` is ASCII-only and many times faster than the equivalent explicit ranges.
    return regexp_replace(title, r"[^\w. -]", "_")


def archive_key(post_id: Column) -> Column:
    """Return the path of a post's image in the image store."""
    return concat(lit(ARCHIVE_FOLDER), post_id, lit(ARCHIVE_SUFFIX))


def is_archive_key(file_path: Column) -> Column:
    """Return whether a path in the image store refers to an archived image."""
    return file_path.startswith(ARCHIVE_FOLDER) & file_path.endswith(ARCHIVE_SUFFIX)


def archived_id(file_path: Column) -> Column:
    """Extract the post id from an archive key."""
    id_length = length(file_path) - len(ARCHIVE_FOLDER) - len(ARCHIVE_SUFFIX)
    return substr(file_path, lit(len(ARCHIVE_FOLDER) + 1), id_length)


def title_key(subreddit: Column, title: Column) -> Column:
    """Return ``<community>/<safe title>``. Posts with similar titles can share a key."""
    return concat(community_name(subreddit), lit("/"), safe_filename(title))


def training_name(post_id: Column, title: Column) -> Column:
    """Build a training image's file name. The id prefix stops similar titles from colliding."""
    name = concat(post_id, lit("_"), safe_filename(title))
    return substring(name, 1, TRAINING_NAME_LENGTH)


def training_uri(key: Column, uri_root: str = TRAINING_URI_ROOT) -> Column:
    """Return the URI that identifies a training image in a manifest."""
    return concat(lit(uri_root.removesuffix("/") + "/"), key)


def parent_folder(file_path: Column) -> Column:
    """Return the path before the last ``/``, or an empty string if there is none."""
    return regexp_extract(file_path, "(?s)^(.*)/", 1)


def escape_segment(name: Column) -> Column:
    """Percent-encode a value for use as a file name, preventing path traversal.

    Values too long for a file name are replaced with their SHA-256 hash. Hashed ids can be
    recovered from the archive index.
    """
    escaped = name
    for character in _UNSAFE_SEGMENT_CHARS:
        escaped = replace(escaped, lit(character), lit(f"%{ord(character):02X}"))
    escaped = regexp_replace(escaped, r"\A\.(?=\.?\z)", "%2E")
    is_within_limit = octet_length(escaped) <= _MAX_SEGMENT_BYTES
    return when(is_within_limit, escaped).otherwise(sha2(name, 256))


def visible_segment(name: Column) -> Column:
    """Escape a segment, including a leading ``_`` or ``.``, so Spark does not skip it as hidden."""
    escaped = regexp_replace(escape_segment(name), r"\A_", "%5F")
    return regexp_replace(escaped, r"\A\.", "%2E")


def escape_path(path: Column) -> Column:
    """Escape each segment of a relative path, and any extension that makes Spark decompress it."""
    escaped = array_join(transform(split(path, "/"), visible_segment), "/")
    return regexp_replace(
        escaped, r"\.(?=(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z)", "%2E"
    )


def partition_value(name: Column) -> Column:
    """Hash a value with SHA-256 if Spark cannot escape it into a valid partition directory name."""
    n_bytes = octet_length(name) + 2 * regexp_count(
        name, lit(_PARTITION_ESCAPE_PATTERN)
    )
    needs_hashing = (n_bytes > _MAX_SEGMENT_BYTES) | name.contains("\0")
    return when(needs_hashing, sha2(name, 256)).otherwise(name)


def unescape(name: Column) -> Column:
    """Decode a percent-encoded string. Malformed input is returned unchanged."""
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
