"""Tests for JSON parsing against fixed cases and Python's parser. Malformed input is synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postlake.functions.posts import post_json
from postlake.operators.parsing import parse_array_files, parse_lines, parse_messages
from postlake.schemas import POST_COLUMNS, POST_NUMERIC_COLUMNS
from tests.builders import make_dataframe
from tests.comparing import assert_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

ACCEPTED_MESSAGES = {
    '{"id":"a","upvotes":5}': ("a", 5),
    " {} ": (None, 0),
    '{"id":"a","upvotes":null}': ("a", 0),
    '{"id":"a","x":{"id":1,"id":[2]}}': ("a", 0),
    '{"id":"a","id":"b"}': ("b", 0),
    '{"\\u0069d":"\\ud83d\\ude00"}': ("😀", 0),
    '{"id":"{\\"a\\":1}"}': ('{"a":1}', 0),
    '{"id":"::","end":true}': ("::", 0),
    '{"upvotes":"12"}': (None, 12),
    '{"upvotes":12.0}': (None, 12),
    '{"upvotes":1200e-2}': (None, 12),
    '{"upvotes":0.05E+2}': (None, 5),
    '{"upvotes":0.0e-400}': (None, 0),
    '{"upvotes":"-1.2e1"}': (None, -12),
    '{"upvotes":-2147483648}': (None, -(2**31)),
    '{"id":7}': ("7", 0),
    '{"id":1.50}': ("1.50", 0),
    '{"id":false}': ("false", 0),
    '{"ID":"a"}': (None, 0),
}
REJECTED_MESSAGES = {
    "empty": ["", " \t", None],
    "not_object": [
        "null",
        "5",
        "]",
        '"text"',
        '[{"id":"a"}]',
        '{"id":"a"',
        '{"id":"a"} x',
        '{"id":"a",}',
        '{},{"end":true}',
        '{},{"end":true}]',
        "{id:'a'}",
        "{1:2}",
        '{"x":NaN}',
        '{"x":01}',
        '{"x":"\t"}',
        '{"x":"\\q"}',
        '{"id":"\\q"}',
        '{"id":"\t"}',
        '{"id":"\\q},{"end"true}]}',
        '{"id":"a" "title":"b"}',
        '{"upvotes":01}',
    ],
    "bad_number": [
        '{"upvotes":1.5}',
        '{"upvotes":"many"}',
        '{"upvotes":""}',
        '{"upvotes":"12f"}',
        '{"upvotes":true}',
        '{"upvotes":[1]}',
        '{"upvotes":1e400}',
        '{"upvotes":1e-400}',
        '{"upvotes":12.0000000000000001}',
        '{"upvotes":2147483647.0000001}',
        '{"date_iso":2147483648}',
        '{"upvotes":1.5,"id":[]}',
    ],
    "bad_text": ['{"id":{"a":1}}', '{"title":[]}'],
}


def _make_text_df(spark, column_name, texts):
    return spark.createDataFrame([(text,) for text in texts], f"{column_name} string")


def test_message_fields_are_coerced_when_lossless(spark):
    parsed_df = parse_messages(_make_text_df(spark, "payload", ACCEPTED_MESSAGES))
    expected = [(text, None, *values) for text, values in ACCEPTED_MESSAGES.items()]
    assert_rows(parsed_df.select("payload", "reason", "id", "upvotes"), expected)


@pytest.mark.parametrize(("reason", "texts"), REJECTED_MESSAGES.items())
def test_rejected_messages_report_first_failure_reason(spark, reason, texts):
    parsed_df = parse_messages(_make_text_df(spark, "payload", texts))
    assert_rows(
        parsed_df.select("payload", "reason"), [(text, reason) for text in texts]
    )


def test_long_escaped_string_is_parsed_without_truncation(spark):
    title = '\\"][' * 100_000
    line = json.dumps({"title": title})
    lines_df = parse_lines(_make_text_df(spark, "line_text", [line, line[:-2]]))
    assert_rows(
        lines_df.select("line_state", "title"),
        [("well_formed", title), ("malformed", None)],
    )
    files_df = parse_array_files(_make_text_df(spark, "file_text", [f"[{line}]" * 2]))
    assert_rows(files_df.select("posts.title"), [([title, title],)])


def test_concatenated_arrays_are_accepted_only_at_top_level(spark):
    cases = {
        '[{"id":"]["}] [][{"id":"b","x":[[1],[2]]}]': ["][", "b"],
        "[][]": [],
        '[{"x":[[1][2]]}]': None,
        '[{"x":[1][2]}]': None,
        "[],[]": None,
        "[] x": None,
        "][": None,
        "null": None,
    }
    parsed_df = parse_array_files(_make_text_df(spark, "file_text", cases))
    assert_rows(parsed_df.select("file_text", "posts.id"), cases.items())


POSTS = st.fixed_dictionaries(
    {
        name: st.none()
        | (
            st.integers(-(2**63), 2**63 - 1)
            if name in POST_NUMERIC_COLUMNS
            else st.text()
        )
        for name in POST_COLUMNS
    }
)


@HYPOTHESIS_SETTINGS
@given(posts=st.lists(POSTS, min_size=20))
def test_posts_round_trip_through_json(spark, posts):
    lines_df = make_dataframe(spark, "posts", posts).select(
        post_json().alias("line_text")
    )
    expected = [[post[name] for name in POST_COLUMNS] for post in posts]
    assert_rows(parse_lines(lines_df).select(*POST_COLUMNS), expected)


def _reject_json_constant(constant):
    raise ValueError(constant)


def _is_well_formed(text: str) -> bool:
    try:
        value = json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return False
    return isinstance(value, dict) and all(
        value.get(name) is None
        or type(value[name]) is (int if name in POST_NUMERIC_COLUMNS else str)
        for name in POST_COLUMNS
    )


@pytest.mark.parametrize(
    "intact",
    [
        '{"id": "a\\"1", "upvotes": -10, "date_iso": 1710000000, "link": null, "title": ""}',
        '{"id": "a\\"1", "upvotes": -10, "x": [1.5e3, {"y": null}, true], "title": ""}',
    ],
)
@HYPOTHESIS_SETTINGS
@given(generator=st.randoms(use_true_random=True))
def test_validation_of_fuzzed_lines_matches_python_parser(spark, intact, generator):
    fuzzed_lines = set()
    for _ in range(1500):
        characters = list(intact)
        for _ in range(generator.randint(1, 3)):
            offset = generator.randrange(len(characters) + 1)
            replacement = generator.choices('{}[]",:\\ 0-.e', k=generator.randint(0, 1))
            characters[offset : offset + generator.randint(0, 2)] = replacement
        fuzzed_lines.add("".join(characters))
    parsed_df = parse_lines(_make_text_df(spark, "line_text", fuzzed_lines))
    validity_df = parsed_df.selectExpr("line_text", "line_state = 'well_formed' AS ok")
    assert_rows(validity_df, [(text, _is_well_formed(text)) for text in fuzzed_lines])
