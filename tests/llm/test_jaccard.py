"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postlake.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from postlake.llm.jaccard_sets import JoinSettings
from postlake.llm.jaccard_tiles import Tile
from tests.comparing import assert_rows
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    random_words,
    words_of,
)

# Split even a small corpus into many buckets and blocks, and treat common shingles as hot keys.
SMALL_LIMITS = {"bucket_shingles": 5_000, "block_shingles": 4_000, "hot_holders": 10}


def shingles(text):
    words = words_of(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, percent):
    return [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 100 * len(x & y) >= percent * len(x | y)
    ]


def expected_components(rows, percent=80):
    shingle_sets = [(i, shingles(text)) for i, (_, text) in enumerate(rows)]
    components = [{i} for i in range(len(rows))]
    for a, b, _, _ in brute_force_similar_pairs(shingle_sets, percent):
        for i in (merged := components[a] | components[b]):
            components[i] = merged
    return [
        (
            rows[i][0],
            len(shingle_set),
            min({rows[j][0] for j in components[i]} - {None}, default=None),
        )
        for i, shingle_set in shingle_sets
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build near duplicates above and below the threshold, an edit chain, and a shared passage."""
    rng = random.Random(1)
    passage = random_words(rng, 60)
    edit_chain = [random_words(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = edit_chain + [
        passage + random_words(rng, rng.randint(0, 25)) for _ in range(40)
    ]
    for n_words, n_copies, max_edits in [
        (100, 90, 4),
        (40, 30, 2),
        (12, 10, 1),
        (3000, 3, 70),
    ]:
        base = random_words(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(1, max_edits))
            for _ in range(n_copies)
        ]
    texts += [random_words(rng, rng.randint(1, 9), n_distinct=3) for _ in range(40)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    "options", [{}, SMALL_LIMITS, {"percent": 55, "n_orders": 2, **SMALL_LIMITS}]
)
def test_components_match_brute_force(spark, corpus, options):
    settings = JoinSettings(**options)
    actual = jaccard_components(
        spark.createDataFrame(corpus, DOCUMENT_SCHEMA), settings
    )
    assert_rows(actual, expected_components(corpus, settings.percent))


def test_links_between_distinct_texts_match_brute_force(spark, corpus):
    set_ids = {}
    members = [
        (doc_id, set_ids.setdefault(shingles(text), doc_id)) for doc_id, text in corpus
    ]
    actual = jaccard_links(
        spark.createDataFrame(corpus, DOCUMENT_SCHEMA), JoinSettings(**SMALL_LIMITS)
    )
    assert_rows(actual[0], members)
    assert_rows(
        actual[1],
        brute_force_similar_pairs([(set_id, s) for s, set_id in set_ids.items()], 80),
    )


def test_components_handle_edge_cases_and_exact_threshold(spark):
    long_text = " ".join(map(str, range(400_000)))
    rows = [
        *enumerate([None, "", " \t\n", "", "Two WORDS", "two\nwords", "É", "é"]),
        (10, "a b c d e f g h"),
        (11, "a b c d e f g h i"),
        (12, "a b c d e f g"),
        *[(20, "repeated row")] * 2,
        (20, "same id, other text"),
        (None, "repeated row"),
        (None, "no id"),
        (30, long_text),
        (31, long_text + " more"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 set_id", "2 component_id"
    )
    expected = expected_components(rows)
    assert {(11, 5, 10), (12, 3, 12), (None, 1, 20), (3, 0, 3)} <= set(expected)
    assert_rows(jaccard_components(docs), expected)


def test_empty_table(spark):
    assert_rows(jaccard_components(spark.createDataFrame([], DOCUMENT_SCHEMA)), [])


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(
    spark, like_a_cluster
):
    text = " ".join(map(str, range(50)))
    expected = [
        (1, text, "a"),
        (4, None, "b"),
        (5, "", "c"),
        (6, "alone", "d"),
        (None, "no id", "e"),
    ]
    duplicates = [
        (1, text, "a"),
        (2, text, "x"),
        (3, text + " 50", "y"),
        (None, "alone", "z"),
    ]
    docs = spark.createDataFrame(
        duplicates + expected, f"{DOCUMENT_SCHEMA}, document string"
    )
    assert_rows(drop_near_duplicates(docs), expected)


def test_additional_orderings_prune_candidate_pairs():
    rng = np.random.default_rng(0)
    shared = [[0, *rng.integers(1, 1 << 60, 49).tolist()] for _ in range(60)]
    rows = pa.table({"n_shingles": [50] * 60, "shared": shared})

    def count_candidates(n_orders):
        return sum(
            map(int.bit_count, Tile(rows, JoinSettings(n_orders=n_orders)).candidates())
        )

    assert count_candidates(1) == 60 * 59 // 2
    assert count_candidates(3) < count_candidates(1) / 20
