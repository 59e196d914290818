"""Tests for vote history: shuffle count, duplicates, nulls and skewed permalinks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from postlake.operators.joins import ROWS_PER_SALT_BUCKET
from postlake.plans.crawl import vote_history
from postlake.plans.sql import SUBMISSION_HISTORY
from postlake.workspace import materialize
from tests.builders import timestamp_at, make_dataframe, make_submission
from tests.comparing import assert_matches_sql, assert_rows


def test_snapshots_are_shuffled_and_sorted_once(spark, capsys):
    rows = [
        make_submission(permalink=f"/p/{n % 7}", fetched_at=timestamp_at(n * 1000))
        for n in range(50)
    ]
    vote_history(make_dataframe(spark, "submissions", rows)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


def test_handles_duplicates_nulls_and_overflow(spark):
    max_long = 2**63 - 1
    snapshots_by_link = {
        None: [(0, 1), (0, 1), (5, 1), (7200, 2)],
        "/null-votes": [(0, None), (0, None), (9000, None), (9001, 3)],
        "/overflow": [(0, -max_long), (1, max_long)],
        "/no-time": [(None, 4), (None, 4), (10, 4), (20, 6)],
    }
    rows = [
        make_submission(
            permalink=link,
            fetched_at=None if offset is None else timestamp_at(offset),
            ups=ups,
        )
        for link, snapshots in snapshots_by_link.items()
        for offset, ups in snapshots
    ]
    expected = [
        (None, timestamp_at(0), timestamp_at(7200), 1, 2, None),
        (None, timestamp_at(7200), None, 2, 1, 1),
        ("/null-votes", timestamp_at(0), timestamp_at(9001), None, 2, None),
        ("/null-votes", timestamp_at(9001), None, 3, 1, None),
        ("/overflow", timestamp_at(0), timestamp_at(1), -max_long, 1, None),
        ("/overflow", timestamp_at(1), None, max_long, 1, None),
        ("/no-time", timestamp_at(10), timestamp_at(20), 4, 2, 0),
        ("/no-time", timestamp_at(20), None, 6, 1, 2),
    ]
    assert_rows(
        vote_history(make_dataframe(spark, "submissions", rows)).drop("num_comments"),
        expected,
    )
    assert_rows(vote_history(make_dataframe(spark, "submissions", [])), [])


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_permalink_is_distributed_across_partitions(spark, tmp_path):
    submissions_df = spark.range(4 * ROWS_PER_SALT_BUCKET).selectExpr(
        "if(id % 2 = 0, '/frequent', concat('/p/', id % 1000)) AS permalink",
        "timestamp_seconds(id * 10) AS fetched_at",
        "id div 7 % 3 AS ups",
        "nullif(id div 5000, 2) AS num_comments",
    )
    history_df = vote_history(
        materialize(submissions_df, f"{tmp_path}/submissions.parquet")
    )
    tasks_pdf = history_df.select(
        "permalink", spark_partition_id().alias("task")
    ).toPandas()
    assert (
        tasks_pdf[tasks_pdf.permalink == "/frequent"]
        .task.value_counts(normalize=True)
        .max()
        < 0.5
    )
    assert_matches_sql(history_df, SUBMISSION_HISTORY, str(tmp_path))
