r"""Formatting conversations for training, and reading them back, with built-in functions alone.

Each turn becomes ``<|im_start|>role\ncontent<|im_end|>\n``. Its content is its parts in order:
text with control strings escaped, and a placeholder such as ``<|image|>`` for each attachment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from postlake.functions.calendar import floor_div
from postlake.llm.chat_parts import (
    TEXT,
    PartFlattener,
    content_part,
    control_token,
    escape,
    unescape,
)
from postlake.operators.columns import with_column_once

# A row holds the turns whose numbers lie in one range of this length, so that no row and no task
# has to hold all of an endless conversation.
TURNS_PER_SEGMENT = 1024

_OPEN = control_token("im_start")
_CLOSE = control_token("im_end") + "\n"
_ROLE_NEWLINE_TOKEN = control_token("newline")
# The two marks, the role and the two line breaks.
_TOKENS_PER_TURN = 5


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Give turns that have only a ``text`` the column ``parts``, with that as the one part."""
    return turns.withColumn("parts", array(content_part(TEXT, text=col("text"))))


def _flatten_turns(
    turns: DataFrame, flattener: PartFlattener, turns_per_segment: int
) -> DataFrame:
    """Return each turn with its ``opening``, ``content``, ``attachments`` and ``n_tokens``."""
    role = coalesce("role", lit(""))
    safe_role = replace(escape(role), lit("\n"), lit(_ROLE_NEWLINE_TOKEN))
    flat = transform(coalesce("parts", array()), flattener.visit)
    attached = F.filter("flat", lambda part: part["kind"] != TEXT)
    base = lit(_TOKENS_PER_TURN).cast("long")
    return with_column_once(
        turns.select("conv_id", "turn", "role", "parts"), "flat", flat
    ).select(
        "conv_id",
        floor_div(col("turn").cast("long"), turns_per_segment).alias("segment"),
        "turn",
        role.alias("role"),
        concat(lit(_OPEN), safe_role, lit("\n")).alias("opening"),
        array_join("flat.rendered", "").alias("content"),
        transform(attached, lambda part: part.dropFields("rendered")).alias(
            "attachments"
        ),
        aggregate("flat.n_tokens", base, lambda total, n: total + n).alias("n_tokens"),
    )


def format_conversations(
    turns: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into text, with one shuffle.

    Returns a row per ``conv_id`` and ``segment``, which for most conversations is one row, with:

    - ``formatted``: the turns in order. A conversation is its segments one after another.
    - ``loss_spans``: ``start``, from 0, and ``length`` in code points of the content of each turn
      of the ``trained_roles``.
    - ``attachments``: ``kind``, ``uri`` and ``n_tokens`` in the order of their placeholders.
    - ``n_turns`` and ``n_tokens``, the length once all placeholders are expanded.

    Null roles, parts and texts are empty. Null turn numbers come first, in a segment of their own.
    Turns with equal numbers all stay, ordered by role and content, and so do repeated rows. Null
    ids form one conversation. Other columns are ignored, and an empty table gives no rows.
    """
    segment = ("conv_id", "segment")
    in_order = Window.partitionBy(*segment).orderBy(
        "turn", "role", "content", "attachments"
    )
    whole_turn = concat("opening", "content", lit(_CLOSE))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.length("content")
    span = struct(
        (col("end") - len(_CLOSE) - length).alias("start"), length.alias("length")
    )
    turn = struct(
        "end",
        whole_turn.alias("text"),
        when(col("role").isin(*trained_roles), span).alias("span"),
        "attachments",
    )
    return (
        _flatten_turns(turns, flattener, turns_per_segment)
        .withColumn("end", F.sum(F.length(whole_turn)).over(so_far))
        .groupBy(*segment)
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .select(
            *segment,
            array_join("turns.text", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
            flatten("turns.attachments").alias("attachments"),
            size("turns").alias("n_turns"),
            "n_tokens",
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Read formatted text back as an array of ``role`` and ``text``, with placeholders left in."""

    def parse(turn: Column) -> Column:
        halves = split(substr(turn, lit(len(_OPEN) + 1)), "\n", 2)
        role = replace(halves[0], lit(_ROLE_NEWLINE_TOKEN), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(halves[1]).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{_CLOSE}\E"), ""), parse)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return all text that the loss covers, unescaped and with nothing in between."""

    def covered(span: Column) -> Column:
        return unescape(
            substring(formatted, (span["start"] + 1).cast("int"), span["length"])
        )

    return array_join(transform(loss_spans, covered), "")


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back and fingerprint them, to compare with their source.

    ``turns_sha256`` covers each role and text with a line break after it, and ``loss_sha256`` the
    text under the loss. SHA-256 cannot be computed in parts, so unlike formatting this audit needs
    each conversation to fit in one row.
    """
    formatted = col("formatted")
    parsed = with_column_once(segments, "turns", parse_turns(formatted))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    read_back = struct(
        "segment",
        array_join(lines, "").alias("lines"),
        extract_loss_text(formatted, col("loss_spans")).alias("trained"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(read_back)).alias("segments"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    trained = array_join("segments.trained", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("segments.lines", ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
