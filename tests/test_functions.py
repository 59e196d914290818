"""Tests for column expressions against known values or plain Python equivalents."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, length

from postlake.functions import calendar, names, posts, text
from postlake.functions.pictures import picture_size
from tests.builders import UNREADABLE_BODIES, picture
from tests.comparing import assert_rows


def _assert_function_results(spark, function, cases: dict, data_type: str = "string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    assert_rows(input_df.withColumn("result", function(col("value"))), cases.items())


def test_post_id_hashes_title_and_unrounded_seconds(spark):
    cases = [
        ("Hello", 1535000000.0, "0f38615dde7c8beedddaa473a1f9648c"),
        ("Café über", 1535000000.0, "92933738ce14297b838a5123d90a59d3"),
        ("Hello", 1535000000.5, "232b4032206d9b545be2ca908faf0a45"),
        ("Hello", 1535000000.756, "3d6c7785c2cb8c554b4761cff6986571"),
        ("Hello", float("inf"), None),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], "title string, created double"
    )
    assert_rows(df.withColumn("id", posts.post_id(df.title, df.created)), cases)


def test_created_text_has_twelve_significant_digits(spark):
    rng = random.Random(0)
    timestamps = [rng.randrange(10**9, 10**10) + n / 1000 for n in range(1000)]
    timestamps += [
        0.0,
        1.5,
        -12.25,
        999_999_999.9996,
        9_999_999_999.999,
        123_456_789_012.5,
    ]
    formatted = {ts: f"{ts:.12g}" for ts in timestamps}
    expected = {
        ts: digits + ("" if "." in digits else ".0") for ts, digits in formatted.items()
    }
    expected |= {
        123_456_789_013.5: "123456789014.0",
        1_710_000_000_125.0: "1710000000120.0",
    }
    _assert_function_results(
        spark, posts.created_text, expected | {1e300: None}, "double"
    )


def test_utc_text_ignores_session_time_zone_and_dst(spark):
    seconds = [0, -1, 1709251199, *range(1710028800, 1710057600, 1799)]
    expected = {
        n: f"{datetime.fromtimestamp(n, UTC):%Y-%m-%d %H:%M:%S}" for n in seconds
    }
    _assert_function_results(
        spark,
        calendar.utc_text,
        expected | dict.fromkeys([None, 2**62, -(2**63)]),
        "long",
    )


@pytest.mark.parametrize("times", [1, 2])
def test_safe_filename_replaces_each_code_point_and_is_idempotent(spark, times):
    def sanitize(title):
        return names.safe_filename(title if times == 1 else names.safe_filename(title))

    cases = {
        "My cat: day 1/2?": "My cat_ day 1_2_",
        "Café über": "Caf_ _ber",
        "[OC] x-y.z": "_OC_ x-y.z",
        "😀e\u0301\n٣": "_e___",
        "": "",
    }
    _assert_function_results(spark, sanitize, cases)


def test_community_name_strips_one_prefix(spark):
    _assert_function_results(
        spark,
        names.community_name,
        {"r/pics": "pics", "r/r/x": "r/x", "R/x": "R/x", "r/": ""},
    )


def test_url_host(spark):
    cases = {
        "https://Img.Example:80/a": "img.example",
        "x://a?b=http://c": "a",
        "https://a#b": "a",
        "file:///a": None,
        "plain": None,
    }
    _assert_function_results(spark, names.url_host, cases)


def test_escaping_prevents_path_traversal_and_is_reversible(spark):
    cases = {
        "..": "%2E.",
        "../x": "%2E.%2Fx",
        "_a": "%5Fa",
        "a%41+é": "a%2541+é",
        "a.b_": "a.b_",
    }
    _assert_function_results(spark, names.visible_segment, cases)
    _assert_function_results(
        spark, names.unescape, {escaped: name for name, escaped in cases.items()}
    )
    _assert_function_results(
        spark, lambda name: length(names.escape_segment(name)), {"é" * 200: 64}
    )


def test_picture_size_is_null_for_unreadable_images(spark):
    cases = dict.fromkeys([*UNREADABLE_BODIES, None]) | {picture(1, 5, 2): (5, 2)}
    _assert_function_results(spark, picture_size, cases, "binary")


def test_word_bigrams_use_ascii_words_only(spark):
    cases = {
        "A b-C": ["a b", "b c"],
        "x\u212ay_z": ["x y", "y z"],
        "one": [],
        "": [],
        None: None,
    }
    _assert_function_results(
        spark, lambda title: text.word_bigrams(text.words(title)), cases
    )
