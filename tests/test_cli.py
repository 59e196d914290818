"""Test the CLI end to end, feeding each command's output into the next."""

import pytest

from postlake.cli import main
from postlake.plans import sql
from postlake.reports.sql import POSTING_HOURS
from postlake.streaming.sql import HARVEST_THEN_INGEST
from tests.comparing import assert_matches_sql, open_dataset


def test_end_to_end_from_crawl_dumps_to_predictions(spark, sample_dir, tmp_path):
    files, topic, archive = (
        f"{tmp_path}/{name}" for name in ("files", "topic", "archive")
    )
    model_args = ["--models", f"{sample_dir}/image_models.parquet", "--model"]
    response_args = ["--responses", f"{sample_dir}/url_responses.parquet"]

    main(
        [
            "harvest",
            f"{sample_dir}/submissions.parquet",
            files,
            "--publish",
            "--topic",
            topic,
        ]
    )
    main(["ingest", topic, "forum", "streamed", "--drain"])
    assert_matches_sql(spark.table("forum.streamed"), HARVEST_THEN_INGEST, sample_dir)

    output_args = ["forum.posts", "forum.labels", archive, "--tables"]
    main(["enrich", files, *output_args, *response_args, *model_args, "general"])
    totals_sql = f"SELECT count(*), sum(n_labels) FROM ({sql.HARVEST_THEN_ENRICH})"
    counts = (spark.table("forum.posts").count(), spark.table("forum.labels").count())
    assert [counts] == open_dataset(sample_dir).execute(totals_sql).fetchall()

    main(
        ["predict", archive, "--output", "forum.predictions", *model_args, "custom_v2"]
    )
    assert spark.table("forum.predictions").count() == len(
        list(tmp_path.glob("archive/images/*"))
    )


def test_manifests_reference_image_directory_by_default(spark, awkward_dir, tmp_path):
    output_dirs = [f"{tmp_path}/{name}" for name in ("images", "manifests", "failures")]
    options = [
        "--responses",
        f"{awkward_dir}/url_responses.parquet",
        "--communities",
        "pics",
    ]
    main(["trainset", f"{awkward_dir}/submissions.parquet", *output_dirs, *options])
    manifest_lines = set((tmp_path / "manifests/pics.csv").read_text().splitlines())
    assert manifest_lines == {f"{path}|" for path in tmp_path.glob("images/pics/*")}


def test_query_command_writes_result_as_parquet(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "reports.communities.posting_hours",
            sample_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path)), POSTING_HOURS, sample_dir)


def test_missing_arguments_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "/topic"])
    assert "database, table" in capsys.readouterr().err
