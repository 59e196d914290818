"""Downloading, describing, labelling and classifying images."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    lit,
    md5,
    posexplode,
    when,
)

from postlake.functions.names import (
    archive_key,
    archived_id,
    escape_segment,
    is_archive_key,
)
from postlake.models.interface import Classifier, Labeller
from postlake.models.pixels import colour_features
from postlake.operators.columns import with_column_once
from postlake.operators.joins import Lookup, disable_broadcast
from postlake.sources.fetchers import TOO_LARGE, Fetcher

OK = "ok"


def is_fetched() -> Column:
    """Return whether the download succeeded."""
    return col("outcome") == OK


def is_transient_failure() -> Column:
    """Return whether the download got no response or a retryable HTTP status."""
    status = col("http_status")
    return status.isNull() | status.isin(408, 425, 429) | (status >= 500)


def fetch(requests: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Download each row's ``url``, which must be unique. Add ``outcome``, ``http_status``,
    ``error`` and ``body``, which is null unless the outcome is ``ok``.

    Every action on the result repeats the downloads, so materialize it before reuse.
    """
    status = col("http_status")
    outcome = (
        when(status.isNull(), "unreachable")
        .when(status != 200, "http_error")
        .when(col("error") == TOO_LARGE, TOO_LARGE)
        .when(col("body").isNull(), "no_body")
        .otherwise(OK)
    )
    default_error = when(status != 200, format_string("HTTP %d", status)).otherwise(
        outcome
    )
    return fetcher(requests).select(
        *requests.columns,
        outcome.alias("outcome"),
        status,
        when(outcome != OK, coalesce("error", default_error)).alias("error"),
        when(outcome == OK, col("body")).alias("body"),
    )


def body_summary() -> list[Column]:
    """Return the size (``n_bytes``) and checksum (``body_md5``) columns for ``body``."""
    return [length("body").cast("long").alias("n_bytes"), md5("body").alias("body_md5")]


def archive_path(post_id: Column) -> Column:
    """Return the archive path of a post's image. The id is escaped to prevent path traversal."""
    return archive_key(escape_segment(post_id))


def archived_images(files: DataFrame) -> DataFrame:
    """Filter stored files to archived post images and return their ``id`` and ``body``."""
    path = col("file_path")
    return files.filter(is_archive_key(path)).select(
        archived_id(path).alias("id"), "body"
    )


def join_and_describe_files(
    files: DataFrame,
    requests: DataFrame,
    join_key: str,
    describe: Callable[[DataFrame], DataFrame],
    cheap: bool,
) -> DataFrame:
    """Join ``files`` to ``requests`` on a unique key and summarise ``body`` with ``describe``.

    ``requests`` is broadcast if it is small enough. Otherwise the join needs a shuffle: a ``cheap``
    ``describe`` runs on all files before the join to avoid shuffling their contents, while an
    expensive one runs after it, on the matched files only.
    """
    lookup = Lookup(requests, [join_key])
    if lookup.fits_broadcast:
        return describe(lookup.join(files))
    df = disable_broadcast(lookup.rows)
    return (
        describe(files).join(df, join_key)
        if cheap
        else describe(files.join(df, join_key))
    )


def summarise_bodies(files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``n_bytes`` and ``body_md5``."""
    return files.select("*", *body_summary()).drop("body")


def detect_labels(images: DataFrame, labeller: Labeller) -> DataFrame:
    """Replace ``body`` with the predicted ``labels``, which is null for unreadable images."""
    return with_column_once(images, "labels", labeller(col("body"))).drop("body")


def explode_labels(labelled: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per label: ``keep_cols``, a 1-based ``position`` and the label's fields."""
    return labelled.select(
        *keep_cols, posexplode("labels").alias("_index", "_label")
    ).select(
        *keep_cols,
        (col("_index") + 1).alias("position"),
        coalesce("_label.description", lit("")).alias("description"),
        "_label.score",
        "_label.topicality",
    )


def classify_images(images: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace ``body`` with ``label`` and ``score``, which are null for unreadable images."""
    prediction = col("_answer")
    label = when(prediction.isNotNull(), coalesce(prediction["label"], lit("")))
    df = with_column_once(images, "_answer", classifier(col("body")))
    return df.withColumns({"label": label, "score": prediction["score"]}).drop(
        "body", "_answer"
    )


def readable_features(images: DataFrame) -> DataFrame:
    """Replace ``body`` with its colour ``features`` and drop unreadable images."""
    with_features = with_column_once(images, "features", colour_features(col("body")))
    return with_features.filter(col("features").isNotNull()).drop("body")
