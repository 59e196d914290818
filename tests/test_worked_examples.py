"""Test the boundary conditions of each rule against hand-calculated results."""

import pytest

from postlake.plans import crawl
from postlake.reports import communities, labels
from postlake.streaming import monitoring
from tests.builders import (
    timestamp_at,
    make_delivery,
    post,
    make_submission,
    write_dataset,
)
from tests.comparing import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_dataset(tmp_path, tables))


def test_gap_of_exactly_ten_minutes_extends_burst(run):
    messages = [
        make_delivery(1, 0),
        make_delivery(2, 600, type="extMedia"),
        make_delivery(3, 1200.000001),
    ]
    bursts_df = run(
        monitoring.stream_harvest_bursts, topic_messages=messages + messages[:1]
    )
    last_ts = timestamp_at(1200.000001)
    assert_rows(
        bursts_df,
        [
            ("r/pics", timestamp_at(0), timestamp_at(600), 2, 1),
            ("r/pics", last_ts, last_ts, 1, 0),
        ],
    )


def test_hourly_window_is_end_exclusive_and_deduplicates_messages(run):
    # The last payload is intentionally malformed.
    messages = [
        make_delivery(1, 0),
        make_delivery(1, 0),
        make_delivery(2, 3599, type="extMedia", upvotes=-3),
    ]
    messages += [make_delivery(3, 3600), make_delivery(4, 5) | {"payload": "{"}]
    expected = [
        (timestamp_at(0), "r/pics", 3, 2, 0, 1, 7),
        (timestamp_at(3600), "r/pics", 1, 1, 0, 0, 10),
        (timestamp_at(0), None, 1, 0, 1, 0, 0),
    ]
    assert_rows(
        run(monitoring.stream_hourly_activity, topic_messages=messages), expected
    )


def test_labels_with_exactly_ten_percent_overlap_are_grouped(run):
    image_ids_by_label = {
        "a": range(20),
        "B": range(2),
        "c": range(100, 121),
        "d": range(100, 102),
    }
    rows = [
        {"id": str(image_id), "subreddit": "r/pics", "description": label}
        for label, image_ids in image_ids_by_label.items()
        for image_id in image_ids
    ]
    expected = [
        ("a", 20, "a", 2, 20),
        ("b", 2, "a", 2, 20),
        ("c", 21, "c", 1, 21),
        ("d", 2, "d", 1, 2),
    ]
    assert_rows(run(labels.label_groups, image_labels=rows), expected)


def test_reverting_to_earlier_value_starts_new_version(run):
    votes_by_offset = {0: 5, 10: 5, 3600: 7, 3610: 5, 9000: None, 9001: None}
    rows = [
        make_submission(fetched_at=timestamp_at(offset), ups=ups)
        for offset, ups in votes_by_offset.items()
    ]
    history_df = run(crawl.submission_history, submissions=rows + rows[:1])
    expected = [
        (timestamp_at(0), timestamp_at(3600), 5, 2, None),
        (timestamp_at(3600), timestamp_at(3610), 7, 1, 2),
        (timestamp_at(3610), timestamp_at(9000), 5, 1, -2),
        (timestamp_at(9000), None, None, 2, None),
    ]
    assert_rows(history_df.drop("permalink", "num_comments"), expected)


def test_median_averages_middle_values_for_even_count(run):
    rows = [
        post(id=str(n), upvotes=votes) for n, votes in enumerate([1, 2, 7, 100, None])
    ]
    summary_df = run(communities.community_summary, posts=rows + rows[:1])
    expected_metrics = (5, 1, 110, 10, 4.5)
    group_keys = [("r/pics", "link"), ("r/pics", None), (None, "link"), (None, None)]
    assert_rows(summary_df, [(*key, *expected_metrics) for key in group_keys])


def test_author_and_post_ties_are_broken_by_code_point(run):
    posts = [
        ("a", "2", 5),
        ("a", "1", 5),
        ("B", "3", 10),
        ("c", "4", None),
        (None, "5", 99),
    ]
    rows = [
        post(author=author, id=post_id, upvotes=votes)
        for author, post_id, votes in posts
    ]
    ranked_df = run(communities.top_authors_per_community, posts=rows).drop("subreddit")
    expected = [
        (1, "B", 1, 10, 0.25, "3"),
        (2, "a", 2, 10, 0.5, "1"),
        (3, "c", 1, 0, 0.25, "4"),
    ]
    assert_rows(ranked_df, expected)


def test_funnel_accounts_for_every_submission(run):
    edge_cases = [
        {"pinned": True},
        {"author": None},
        {"is_self": True, "selftext": None},
    ]
    overrides = [
        *edge_cases,
        {"url": "a.jpg"},
        *[{}] * 196,
        {"ups": None, "pinned": True},
    ]
    rows = [
        make_submission(permalink=f"/p/{n}", **fields)
        for n, fields in enumerate(overrides)
    ]
    community_rows = [{"community": "mute", "crawl_images": False}]
    funnel_df = run(
        crawl.harvest_funnel, submissions=rows + rows[:2], communities=community_rows
    )
    assert_rows(
        funnel_df,
        [("pics", False, 203, 201, 1, 1, 1, 1, 197, 1), ("mute", True, *[0] * 8)],
    )
