"""Tests for the physical plan properties that keep jobs efficient at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit

from postlake.operators.joins import ROWS_PER_SALT_BUCKET, lookup_join
from postlake.operators.parsing import valid_messages, well_formed_lines
from postlake.operators.posts import has_image
from postlake.operators.submissions import top_posts
from postlake.plans import crawl, labelling, post_files, post_table
from postlake.plans.harvest import run_harvest
from postlake.plans.trainset import run_trainset
from postlake.reports import communities, estimates, quality
from postlake.sources.datasets import load, load_fetcher
from postlake.sources.fetchers import make_recorded_fetcher
from postlake.streaming.maintenance import maintain_posts_table
from postlake.streaming.sql import MAINTAIN_POSTS_TABLE
from postlake.workspace import materialize
from tests.builders import timestamp_at, make_dataframe, make_submission
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def _get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (crawl.classify_submissions, 0),
        (post_table.post_digest, 0),
        (quality.scan_image_files, 0),
        (quality.media_host_health, 1),
        (quality.audit_image_archive, 1),
        (post_files.validate_post_files, 1),
    ],
)
def test_query_has_no_python_udfs_or_extra_shuffles(
    spark, sample_dir, plan_of, query, n_shuffles
):
    plan = plan_of(query(spark, sample_dir))
    assert "Python" not in plan
    assert _count_operators(plan, "Exchange") == n_shuffles


@pytest.fixture
def plans_on_submissions(spark, monkeypatch, plan_of):
    """Capture the physical plan of every write that scans the submissions table."""
    plans, dataframe_cls = [], type(spark.range(0))
    get_writer = dataframe_cls.write.fget

    def capture_plan(df):
        if "submissions.parquet" in (plan := plan_of(df)):
            plans.append(plan)
        return get_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan))
    return plans


def test_harvest_prunes_text_columns_when_ranking(
    spark, sample_dir, tmp_path, plans_on_submissions
):
    run_harvest(spark, f"{sample_dir}/submissions.parquet", str(tmp_path))
    ranking_plan, write_plan = plans_on_submissions
    assert _get_scanned_columns(ranking_plan) == {
        "permalink",
        "fetched_at",
        "subreddit_name_prefixed",
        "ups",
    }
    assert "partial_max(" in ranking_plan
    assert ranking_plan.count("200, Partial") == 2
    assert write_plan.index(") BroadcastHashJoin") < write_plan.index(") Exchange")


@pytest.mark.parametrize(
    "query", [crawl.harvest_funnel, estimates.approx_upvote_quantiles]
)
def test_submissions_are_scanned_once(spark, sample_dir, plans_on_submissions, query):
    materialize(query(spark, sample_dir))
    assert [plan.count("submissions.parquet") for plan in plans_on_submissions] == [1]


@pytest.mark.usefixtures("like_a_cluster")
def test_maintenance_scans_submissions_only_for_ranking_and_lookup(
    spark, awkward_dir, plans_on_submissions
):
    result_df = maintain_posts_table(spark, awkward_dir)
    assert [plan.count("submissions.parquet") for plan in plans_on_submissions] == [
        1,
        1,
    ]
    assert_matches_sql(result_df, MAINTAIN_POSTS_TABLE, awkward_dir)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("chosen", [None, ["pics"]])
@pytest.mark.parametrize("n_copies", [2, ROWS_PER_SALT_BUCKET + 1])
def test_skewed_key_is_salted_even_outside_top_n(spark, plan_of, chosen, n_copies):
    rows = [
        make_submission(permalink="/p/1", ups=None, fetched_at=timestamp_at(9)),
        make_submission(permalink="/p/1", ups=99),
        make_submission(permalink="/p/2", fetched_at=None, title="A"),
        make_submission(permalink="/p/2", fetched_at=None, title="B"),
        make_submission(permalink=None, subreddit_name_prefixed="r/aww"),
    ]
    low_ranked_df = make_dataframe(
        spark, "submissions", [make_submission(permalink="/p/3", ups=None)]
    )
    duplicates_df = low_ranked_df.crossJoin(spark.range(n_copies)).drop("id")
    posts_df = top_posts(
        materialize(make_dataframe(spark, "submissions", rows).union(duplicates_df)),
        2,
        chosen,
    )
    assert ("_n_lanes" in plan_of(posts_df)) == (n_copies > ROWS_PER_SALT_BUCKET)
    expected = [("/p/1", "Hello", None), ("/p/2", "B", 10)]
    assert_rows(posts_df.select("link", "title", "upvotes"), expected)


def test_materialize_split_by_enables_partition_pruning(spark, plan_of):
    df = spark.range(4).withColumn("small", col("id") < 1)
    large_df = materialize(df, split_by="small").filter("NOT small")
    assert re.search(r"PartitionFilters: \[.*NOT small", plan_of(large_df))
    assert_rows(large_df, [(1, False), (2, False), (3, False)])
    assert_rows(materialize(df.limit(0), split_by="small").filter("small"), [])


def test_filters_do_not_repeat_parsing_or_inference(spark, sample_dir, plan_of):
    messages_df = valid_messages(load(spark, sample_dir, "topic_messages"))
    lines_df = well_formed_lines(load(spark, sample_dir, "post_lines"))
    for posts_df in (messages_df, lines_df):
        nodes = plan_of(posts_df.filter(has_image())).split("\n\n")
        # One plan node holds both from_json calls: one for simple posts, one for all other input.
        assert [node.count("from_json") for node in nodes if "from_json" in node] == [2]
    plan = plan_of(labelling.predict(spark, sample_dir).filter("score > 0.5"))
    assert (
        _count_operators(plan, "ArrowEvalPython"),
        _count_operators(plan, "Exchange"),
    ) == (1, 0)


def test_reports_prune_unused_columns(spark, sample_dir, plan_of):
    hours_plan = plan_of(communities.posting_hours(spark, sample_dir))
    assert _get_scanned_columns(hours_plan) == {
        "subreddit",
        "id",
        "date_iso",
        "upvotes",
    }
    assert "PushedFilters: [IsNotNull(subreddit), IsNotNull(id)]" in hours_plan
    quantiles_plan = plan_of(estimates.approx_upvote_quantiles(spark, sample_dir))
    assert _get_scanned_columns(quantiles_plan) == {
        "permalink",
        "fetched_at",
        "subreddit_name_prefixed",
        "ups",
    }


def test_subreddit_filter_is_pushed_down_to_scans(
    spark, sample_dir, tmp_path, plans_on_submissions
):
    submissions_path = f"{sample_dir}/submissions.parquet"
    subreddits = ["a", "b"]
    harvest_dir, *trainset_dirs = (f"{tmp_path}/{i}" for i in range(4))
    run_harvest(spark, submissions_path, harvest_dir, communities=subreddits)
    run_trainset(
        spark,
        submissions_path,
        subreddits,
        *trainset_dirs,
        fetcher=load_fetcher(spark, sample_dir),
    )
    pushed_filter = "In(subreddit_name_prefixed, [a,b,r/a,r/b])"
    unfiltered_plans = [
        plan for plan in plans_on_submissions if pushed_filter not in plan
    ]
    assert len(plans_on_submissions) == 6
    assert len(unfiltered_plans) == 2
    for plan in unfiltered_plans:
        [scan] = [node for node in plan.split("\n\n") if "submissions.parquet" in node]
        assert _get_scanned_columns(scan) == {
            "permalink",
            "fetched_at",
            "subreddit_name_prefixed",
        }


def test_large_rows_in_small_files_are_not_broadcast(spark, plan_of):
    statuses_df = spark.range(200).selectExpr("string(id) AS url", "200 AS http_status")
    responses_df = materialize(statuses_df.withColumn("body", lit(bytes(100_000))))
    urls_df = spark.range(100).selectExpr("string(id) AS url")
    for joined_df in (
        make_recorded_fetcher(responses_df)(urls_df),
        lookup_join(urls_df, responses_df, ["url"]),
    ):
        assert "Broadcast" not in plan_of(joined_df)
