"""Test license scanning against brute-force containment over all template-document pairs."""

import random
import re

import pytest

from postlake.llm.license_texts import COMMON_TEMPLATES, LicenseTemplate
from postlake.llm.licenses import (
    MISS_PROBABILITY,
    NOTICES,
    PASSAGE_PERCENT,
    PASSAGE_SHINGLES,
    PASSAGES,
    scan_licenses,
)
from tests.comparing import assert_rows
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    get_physical_plan,
    random_words,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def expected_matches(rows):
    best_matches = {}
    for doc_id, text in rows:
        doc_shingles = set(shingles(text))
        for name, template in COMMON_TEMPLATES:
            template_set = set(template_shingles := shingles(template))
            percent = (
                PASSAGE_PERCENT if len(template_shingles) >= PASSAGE_SHINGLES else 100
            )
            if 100 * (n_matched := len(doc_shingles & template_set)) >= percent * len(
                template_set
            ):
                match = (n_matched / len(template_set), n_matched, len(template_set))
                best_matches[doc_id, name] = max(
                    match, best_matches.get((doc_id, name), match)
                )
    return [(*key, *match) for key, match in best_matches.items()]


def test_detects_exact_and_edited_templates_at_any_offset(spark):
    rng = random.Random(2)
    passages = [
        t for t in COMMON_TEMPLATES if len(shingles(t.text)) >= PASSAGE_SHINGLES
    ]
    cases = [(t, n_edits) for t in COMMON_TEMPLATES for n_edits in (0, 0, 0, 0, 1)]
    cases += [(t, rng.randint(2, 8)) for t in passages * 30]
    rows = []
    for template, n_edits in cases:
        prefix, suffix = (
            random_words(rng, rng.choice([0, rng.randint(1, 40)])) for _ in range(2)
        )
        license_words = apply_random_edits(rng, template.text.split(), n_edits)
        rows.append((len(rows), " ".join(prefix + license_words + suffix)))
    expected = expected_matches(rows)
    assert sum(containment < 0.85 for _, _, containment, _, _ in expected) > 5
    assert_rows(scan_licenses(spark.createDataFrame(rows, DOCUMENT_SCHEMA)), expected)


def test_handles_edge_cases_without_python_udfs_or_cross_joins(spark, like_a_cluster):
    rows = [
        *enumerate([None, "", "rights reserved", "all my rights are reserved"]),
        *[(4, "ALL  Rights\nreserved!")] * 2,
        (None, "All rights reserved."),
        (5, "filler " * 100_000 + "Licensed under CC BY-NC 4.0."),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 license", "2 words", "3 key"
    )
    result = scan_licenses(docs)
    reserved = ("LicenseRef-All-Rights-Reserved", 1.0, 1, 1)
    assert_rows(
        result, [(4, *reserved), (None, *reserved), (5, "CC-BY-NC-4.0", 1.0, 3, 3)]
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_empty_table_and_invalid_templates(spark):
    docs = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert_rows(scan_licenses(docs), [])
    for templates in ([], [LicenseTemplate("short", "two words")]):
        with pytest.raises(ValueError):
            scan_licenses(docs, templates)


@pytest.mark.parametrize("banding", [NOTICES, PASSAGES])
def test_lsh_banding_meets_miss_probability_bound(banding):
    assert (1 - banding.least_similarity**2) ** banding.n_bands <= MISS_PROBABILITY


def test_edited_passage_has_a_window_meeting_similarity_threshold():
    for length in range(PASSAGE_SHINGLES, 2000):
        n_windows = -(-(length + PASSAGES.window - 1) // PASSAGES.stride)
        n_unchanged = -(-length * PASSAGE_PERCENT // 100)
        n_shared = -(-2 * n_unchanged // n_windows)
        assert n_shared / (2 * PASSAGES.window - n_shared) >= PASSAGES.least_similarity
