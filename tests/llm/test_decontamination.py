"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

import random

import pytest

from postlake.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    get_physical_plan,
    random_words,
    words_of,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def expected_overlap(text, items):
    words = words_of(text, WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        n = min(len(item_words), 10)
        ngrams = (
            [item_words[i : i + n] for i in range(len(item_words) - n + 1)]
            if item_words
            else []
        )
        for i in range(len(words)):
            if words[i : i + n] in ngrams:
                matched_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(item_ids - {None})


def test_find_contamination_matches_brute_force_search(spark):
    rng = random.Random(4)
    sources = [random_words(rng, n) for n in (1, 3, 9, 10, 11, 30, 30, 30)]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(sources)]
    items += [(20, None), (21, " ?! "), (None, "no id"), (22, items[5][1]), items[6]]
    texts = [None, "", "No, id!", "piano idea"]
    for _ in range(150):
        excerpts = [
            rng.choice(sources)[rng.randint(0, 3) : rng.randint(8, 30)]
            for _ in range(2)
        ]
        words = excerpts[0] + random_words(rng, rng.randint(0, 5)) + excerpts[1]
        texts.append(
            "".join(word.title() + rng.choice([" ", ", ", "_", "\n"]) for word in words)
        )
    rows = [*enumerate(texts), (None, texts[-1]), (2, texts[2])]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    result_df = find_contamination(docs.selectExpr("*", "'clash' n_hit"), benchmark)
    expected = [(doc_id, *expected_overlap(text, items)) for doc_id, text in rows]
    assert_rows(result_df.drop("text", "hit_spans"), expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_hit_spans_index_into_original_text(spark):
    items = [("q1", "Où est la gare?", "Tout droit")]
    benchmark = spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )
    text = "😀 é " * 700_000 + "Où  EST (la) gare - ici; tout\ndroit."
    docs = spark.createDataFrame([(1, text)], DOCUMENT_SCHEMA)
    row = (
        find_contamination(docs, benchmark, ["question", "answer"]).drop("text").first()
    )
    assert [text[a:b] for a, b in row.hit_spans] == ["Où  EST (la) gare", "tout\ndroit"]
    assert (row.n_hit, row.item_ids) == (6, ["q1"])


def test_drop_contaminated_preserves_clean_documents(spark):
    rows = [(1, "a leak here", "x"), (2, "a", "y"), (3, "leak", "z"), (4, None, None)]
    docs = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, n_hit string").coalesce(1)
    benchmark = spark.createDataFrame([(1, "A leak")], ITEM_SCHEMA)
    assert_rows(drop_contaminated(docs, benchmark), rows[1:])
    assert_rows(drop_contaminated(docs, benchmark.filter("item_id < 0")), rows)
    assert_rows(drop_contaminated(docs.filter("doc_id < 0"), benchmark), [])
    with pytest.raises(ValueError):
        drop_contaminated(docs, benchmark, max_benchmark_bytes=3)


@pytest.mark.usefixtures("like_a_cluster")
def test_multi_pass_search_matches_single_pass(spark):
    rng = random.Random(7)
    words = [f"wé{index}" for index in range(60)]
    # Overlapping, adjacent, nested and disjoint items exercise span merging across passes.
    spans = [(0, 12), (8, 20), (20, 31), (3, 5), (32, 44), (45, 57), (50, 60)]
    items = [(item_id, " ".join(words[a:b])) for item_id, (a, b) in enumerate(spans)]
    items += [(None, "no id"), (0, "same id"), (9, items[0][1]), (10, None), items[2]]
    texts = [None, "", "clean", "No id, same id", ", ".join(words * 2)]
    texts += [
        " - ".join(words[rng.randint(0, 25) : rng.randint(25, 60)]) for _ in range(40)
    ]
    rows = [*enumerate(texts), (None, texts[4]), (4, texts[4])]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    docs = docs.selectExpr(
        "*", "1 n_hit", "2 digest", "3 found", "4 hit_words", "5 `a.b`"
    )
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA).coalesce(2)
    single_pass_df = find_contamination(docs, benchmark)
    multi_pass_df = find_contamination(docs, benchmark, max_benchmark_bytes=150)
    assert multi_pass_df.dtypes == single_pass_df.dtypes
    assert sorted(map(repr, multi_pass_df.collect())) == sorted(
        map(repr, single_pass_df.collect())
    )
    expected = [(doc_id, 4, *expected_overlap(text, items)) for doc_id, text in rows]
    assert_rows(
        multi_pass_df.select("doc_id", "hit_words", "n_words", "n_hit", "item_ids"),
        expected,
    )
    assert_rows(
        drop_contaminated(
            docs.filter("doc_id < 0"), benchmark, max_benchmark_bytes=400
        ),
        [],
    )
