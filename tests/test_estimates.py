"""Test that approximate aggregates stay within their error bounds of the exact values."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from postlake.reports import estimates
from postlake.reports.sql import EXACT_AUTHORS, LATEST_VOTES
from tests.comparing import open_dataset

on_every_dataset = pytest.mark.parametrize(
    "dataset", ["sample_dir", "awkward_dir", "empty_dir"]
)


@on_every_dataset
def test_distinct_authors(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact = {
        row[:2]: row[2:]
        for row in open_dataset(data_dir).execute(EXACT_AUTHORS).fetchall()
    }
    rows = estimates.approx_distinct_authors(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        n_rows, n_authors = exact.pop(row[:2])
        assert row.n_rows == n_rows
        assert row.approx_authors == pytest.approx(n_authors, rel=0.05)


def test_incremental_sketch_updates_are_idempotent(spark, tmp_path):
    def make_posts(start_id, end_id):
        author = col("id").cast("string").alias("author")
        authors = spark.range(start_id, end_id).select(author)
        return authors.selectExpr("*", "'r/a' AS subreddit", "1L AS date_iso")

    sketches = estimates.author_sketches(spark, str(tmp_path))
    estimates.add_to_author_sketches(make_posts(0, 200_000), sketches, "monday")
    for _ in range(2):
        estimates.add_to_author_sketches(
            make_posts(100_000, 300_000), sketches, "tuesday"
        )
    for row in estimates.distinct_authors(sketches.read()).collect():
        assert row[2:] == (400_000, pytest.approx(300_000, rel=0.03))
    assert len(sketches.read().first().authors) < 17_000


@on_every_dataset
def test_vote_quantiles(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    votes = defaultdict(list, {None: []})
    for community, upvotes in open_dataset(data_dir).execute(LATEST_VOTES).fetchall():
        votes[community].append(upvotes)
        votes[None].append(upvotes)
    rows = estimates.approx_upvote_quantiles(spark, data_dir).collect()
    assert len(rows) == len(votes)
    for row in rows:
        group = votes.pop(row.community)
        assert row.n_submissions == len(group)
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in (group or [None])
            assert sum(value < row[name] for value in group) <= (quantile + 0.01) * len(
                group
            )
            assert sum(value <= row[name] for value in group) >= (
                quantile - 0.01
            ) * len(group)
