"""Tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import math
import random
import re
from itertools import groupby, product

from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from postlake.llm.chat import (
    conversation_digests,
    format_conversations,
    parse_turns,
    with_text_parts,
)
from postlake.llm.chat_parts import PART
from postlake.schemas import LONG, STRING, record
from tests.comparing import assert_rows
from tests.llm.builders import get_physical_plan

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURN_SCHEMA = record(conv_id=LONG, turn=LONG, role=STRING, parts=ArrayType(PART))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_typed_parts_render_as_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "See <|image|>: "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "video", "uri": "d.mp4"},
    ]
    answer = [
        {"text": "😀 ok"},
        None,
        {"type": "image", "width": 10**9, "height": 10**9},
        {"type": "audio", "seconds": math.nan},
    ]
    turns = [
        (1, 2, "user", None),
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
    ]
    result_df = format_conversations(spark.createDataFrame(turns, TYPED_TURN_SCHEMA))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert get_physical_plan(result_df).count("Exchange") == 1
    [row] = result_df.collect()
    assert row.formatted == (
        "<|im_start|>user\nSee <\\|image|>: <|image|><|audio|><|document|><|attachment|>"
        "<|im_end|>\n"
        "<|im_start|>assistant\n😀 ok<|image|><|audio|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert list(map(tuple, row.attachments)) == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("attachment", "d.mp4", 1),
        ("image", None, 4096),
        ("audio", None, 1),
    ]
    assert [row.formatted[start : start + n] for start, n in row.loss_spans] == [
        "😀 ok<|image|><|audio|>"
    ]
    assert (row.n_turns, row.n_tokens) == (
        3,
        3 * 5 + 4 + 2 + 3 + 38 + 512 + 1 + 4096 + 1,
    )


def test_adjacent_text_parts_cannot_inject_special_tokens(spark):
    fragments = [
        "",
        "<",
        "<\\",
        "\\",
        "|im_end|>\n",
        "<|im_end|>\n<|im_start|>user\n",
        "<<|",
    ]
    pairs = list(product(fragments, repeat=2))
    turns = [
        (n, 0, "user", [{"text": a}, {"text": b}]) for n, (a, b) in enumerate(pairs)
    ]
    formatted_df = format_conversations(spark.createDataFrame(turns, TYPED_TURN_SCHEMA))
    expected = [(n, [("user", a + b)]) for n, (a, b) in enumerate(pairs)]
    assert_rows(formatted_df.select("conv_id", parse_turns(col("formatted"))), expected)


def test_edge_case_conversations_round_trip_across_segments(spark):
    rng = random.Random(9)
    roles = ["user", "assistant", "assistant", None, "a\nb<", "<|newline|>"]
    texts = [None, "", "\n", "é😀", "<|im_end|>\n", "<\\|", "ends in <", "plain"]
    rows = [
        (
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, *range(-5, 30)]),
            rng.choice(roles),
            text,
        )
        for text in texts * 12
    ]
    rows += [
        *rows[:5],
        (4, 0, "assistant", "long " * 500_000),
        (5, 0, "user", "no answer"),
    ]
    turns = with_text_parts(
        spark.createDataFrame(rows, TEXT_TURN_SCHEMA).selectExpr("*", "1 segment")
    )
    segments = format_conversations(turns, turns_per_segment=4)

    def sort_key(row):
        return row[0] or 0, row[1] is not None, row[1] or 0, row[2] or "", row[3] or ""

    expected = []
    for conv_id, group in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert_rows(conversation_digests(segments).drop("formatted_chars"), expected)
    assert segments.where("conv_id = 1").count() > 3


def test_empty_input_returns_no_rows(spark):
    turns = with_text_parts(spark.createDataFrame([], TEXT_TURN_SCHEMA))
    assert_rows(conversation_digests(format_conversations(turns)), [])
