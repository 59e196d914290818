"""Parse posts from lines, array files and messages. Invalid input is flagged and never raises."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from postlake.functions import post_json
from postlake.functions.text import is_blank
from postlake.operators.columns import with_column_once
from postlake.schemas import POST_NUMERIC_COLUMNS
from postlake.session import built_once

# Values of ``line_state``.
BLANK = "blank"
MALFORMED = "malformed"
WELL_FORMED = "well_formed"


@built_once
def _parse_line_column() -> Column:
    return post_json.parse_line(col("line_text"))


@built_once
def _parse_payload_column() -> Column:
    return post_json.parse_message(col("payload"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add ``line_state`` and the ten post columns.

    A well-formed line is a single JSON object whose post fields match the schema types. The post
    columns are null for all other lines.
    """
    text, post = col("line_text"), col("_post")
    state = (
        when(post.isNotNull(), WELL_FORMED)
        .when(is_blank(text), BLANK)
        .otherwise(MALFORMED)
    )
    parsed = with_column_once(lines, "_post", _parse_line_column())
    return parsed.select(*lines.columns, state.alias("line_state"), "_post.*")


def well_formed_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and keep the well-formed ones."""
    return (
        parse_lines(lines).filter(col("line_state") == WELL_FORMED).drop("line_state")
    )


def parse_array_files(files: DataFrame) -> DataFrame:
    """Parse ``file_text`` and add ``posts``, the elements of all its JSON arrays in order.

    ``posts`` is null unless the whole file consists of JSON arrays of posts that match the schema.
    """
    return with_column_once(
        files, "posts", post_json.parse_array_file(col("file_text"))
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` and add ``reason`` and the ten post columns.

    ``reason`` is the rejection reason; the post columns are valid only when it is null.
    Missing counts default to 0.
    """
    payload = col("payload")
    message = col("_message")
    parse_error = when(payload.isNull() | is_blank(payload), "empty").otherwise(
        "not_object"
    )
    reason = (
        when(message.isNull(), parse_error).otherwise(message["flaw"]).alias("reason")
    )
    parsed = with_column_once(messages, "_message", _parse_payload_column())
    flattened = parsed.select(*messages.columns, reason, "_message.*")
    return flattened.drop("flaw").fillna(0, POST_NUMERIC_COLUMNS)


def valid_messages(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the ten post columns and drop rejected messages."""
    return (
        parse_messages(messages)
        .filter(col("reason").isNull())
        .drop("reason", "payload")
    )
