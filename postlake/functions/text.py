"""Tokenization, feature hashing and bigrams for post titles and bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    greatest,
    lit,
    lower,
    pmod,
    regexp_replace,
    size,
    split,
    xxhash64,
    zip_with,
)

TERM_BUCKETS = 1 << 17


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces and tabs."""
    return btrim(text, lit(" \t")) == ""


def words(text: Column) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens.

    Other characters are removed first because some of them lowercase to ASCII letters.
    """
    ascii_only = lower(regexp_replace(text, r"\P{Alnum}+", " "))
    return array_remove(split(ascii_only, " "), "")


def tokenize_unicode(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters, marks and digits."""
    return array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def hashed_term(term: Column) -> Column:
    """Return a term's hash bucket. Feature hashing bounds the model size without dropping terms."""
    return pmod(xxhash64(term), lit(TERM_BUCKETS)).cast("string")


def word_bigrams(tokens: Column) -> Column:
    """Build bigrams by joining adjacent tokens with a space."""
    n_bigrams = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda first, second: concat(first, lit(" "), second),
    )
