"""Run the main jobs, or any query on a dataset folder, from the command line."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postlake.models.linear import LinearModel
from postlake.operators.submissions import DEFAULT_LIMIT
from postlake.plans.enrich import run_enrich
from postlake.plans.harvest import run_harvest
from postlake.plans.labelling import run_predict
from postlake.plans.trainset import run_trainset
from postlake.schemas import MODEL_ROW, URL_RESPONSE
from postlake.session import build_session
from postlake.sinks.tables import append_table, read_table
from postlake.sources.fetchers import Fetcher, make_recorded_fetcher
from postlake.sources.http import HttpFetcher
from postlake.sources.submissions import DUMP_FORMATS, read_submissions
from postlake.streaming.ingest import start_ingest


def _fetcher(spark: SparkSession, args: argparse.Namespace) -> Fetcher:
    if args.responses:
        return make_recorded_fetcher(read_table(spark, args.responses, URL_RESPONSE))
    return HttpFetcher(
        requests_per_second=args.requests_per_second, max_bytes=args.max_bytes
    )


def _load_model(spark: SparkSession, args: argparse.Namespace, method: str):
    if not args.models:
        return pkgutil.resolve_name(args.model)
    model = LinearModel.from_table(
        read_table(spark, args.models, MODEL_ROW), args.model
    )
    return getattr(model, method)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        append_table(result, output)
    else:
        result.show(truncate=60)


def harvest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the top submissions of each community into post files and, optionally, messages."""
    run_harvest(
        spark,
        args.input,
        args.output,
        limit=args.limit,
        communities=args.communities,
        dump_format=args.format,
        json_array=args.json_array,
        publish=args.publish,
        topic=args.topic,
        delimited_output=args.delimited_output,
    )


def enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load post files, and fetch, archive and label their images."""
    run_enrich(
        spark,
        args.input,
        args.posts_output,
        args.labels_output,
        args.archive,
        fetcher=_fetcher(spark, args),
        labeller=_load_model(spark, args, "detect"),
        to_tables=args.tables,
        downloads_table=args.downloads,
        reports=args.reports,
        token=args.token,
        strict=args.strict,
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the messages of a topic into a posts table."""
    query = start_ingest(
        spark,
        args.topic,
        args.database,
        args.table,
        args.checkpoint,
        until_drained=args.drain,
    )
    query.awaitTermination()


def trainset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the images of some communities' top posts, with manifests for people to label."""
    run_trainset(
        spark,
        read_submissions(spark, args.input, args.format),
        args.communities,
        args.image_folder,
        args.manifest_folder,
        args.failures,
        fetcher=_fetcher(spark, args),
        limit=args.limit,
        uri_root=args.uri_root or args.image_folder,
    )


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify one image file, or every file in a folder tree."""
    _write_or_show(
        run_predict(spark, args.images, _load_model(spark, args, "classify")),
        args.output,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any query of the library on a dataset folder."""
    _write_or_show(
        pkgutil.resolve_name(f"postlake.{args.name}")(spark, args.data_dir), args.output
    )


def _add_dump_options(
    command: argparse.ArgumentParser, communities_required: bool
) -> None:
    command.add_argument("input", help="crawl dumps")
    command.add_argument(
        "--format", choices=DUMP_FORMATS, default="parquet", help="of the dumps"
    )
    command.add_argument(
        "--limit", type=int, default=DEFAULT_LIMIT, help="places per top list"
    )
    command.add_argument(
        "--communities",
        nargs="+",
        required=communities_required,
        help="names without r/",
    )


def _add_fetch_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--responses", help="table of recorded responses to use, not the web"
    )
    command.add_argument(
        "--requests-per-second",
        type=float,
        default=HttpFetcher.requests_per_second,
        help="limit for each host",
    )
    command.add_argument(
        "--max-bytes", type=int, help="record larger bodies as too_large"
    )


def _add_model_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--model", required=True, help="a name in --models, or module:attribute"
    )
    command.add_argument("--models", help="table of linear image models")


def build_parser() -> argparse.ArgumentParser:
    """Describe all commands."""
    parser = argparse.ArgumentParser(prog="postlake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(run) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    command = add(harvest)
    _add_dump_options(command, communities_required=False)
    command.add_argument("output", help="folder for the post files")
    command.add_argument(
        "--json-array", action="store_true", help="one array per community"
    )
    command.add_argument(
        "--publish", action="store_true", help="also send each post to --topic"
    )
    command.add_argument("--topic", help="folder or kafka://servers/topic")
    command.add_argument("--delimited-output", help="folder for a pipe-delimited copy")

    command = add(enrich)
    command.add_argument("input", help="file, folder or pattern of JSON-lines files")
    command.add_argument("posts_output", help="folder, or table with --tables")
    command.add_argument("labels_output", help="folder, or table with --tables")
    command.add_argument("archive", help="folder that gets images/<id>.jpg")
    command.add_argument(
        "--tables", action="store_true", help="append to tables, not JSON lines"
    )
    command.add_argument("--downloads", help="table that keeps answers for later runs")
    command.add_argument(
        "--reports", help="folder for refused files and download outcomes"
    )
    command.add_argument("--token", help="runs with the same token append only once")
    command.add_argument(
        "--strict", action="store_true", help="fail on a bad file or download"
    )
    _add_fetch_options(command)
    _add_model_options(command)

    command = add(ingest)
    command.add_argument("topic", help="folder or kafka://servers/topic")
    command.add_argument("database")
    command.add_argument("table")
    command.add_argument("--checkpoint", help="folder from which the stream resumes")
    command.add_argument(
        "--drain", action="store_true", help="stop when no message is left"
    )

    command = add(trainset)
    _add_dump_options(command, communities_required=True)
    command.add_argument("image_folder")
    command.add_argument("manifest_folder")
    command.add_argument("failures", help="table for failed downloads")
    command.add_argument("--uri-root", help="how manifests address the image folder")
    _add_fetch_options(command)

    command = add(predict)
    command.add_argument("images", help="file or folder")
    command.add_argument(
        "--output", help="table to append to, instead of showing the first rows"
    )
    _add_model_options(command)

    command = add(query)
    command.add_argument(
        "name", help="module and function, like reports.labels.label_groups"
    )
    command.add_argument("data_dir", help="dataset folder")
    command.add_argument(
        "--output", help="table to append to, instead of showing the first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run their command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.run(SparkSession.getActiveSession() or build_session(), args)
