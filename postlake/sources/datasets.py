"""Loaders for a dataset folder, which has one ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from postlake import schemas
from postlake.models.linear import LinearModel
from postlake.sources.fetchers import Fetcher, make_recorded_fetcher
from postlake.sources.file_streams import create_file_stream_reader

# Model names in ``image_models``: the image labeling model and the custom classifier versions.
LABEL_MODEL = "general"
CUSTOM_MODELS = ("custom_v1", "custom_v2")
CURRENT_CUSTOM_MODEL = CUSTOM_MODELS[-1]

TABLES = {
    "submissions": schemas.SUBMISSION,
    "communities": schemas.COMMUNITY,
    "posts": schemas.POST,
    "post_lines": schemas.FILE_LINE,
    "array_files": schemas.WHOLE_FILE,
    "topic_messages": schemas.DELIVERY,
    "image_labels": schemas.LABEL,
    "url_responses": schemas.URL_RESPONSE,
    "image_files": schemas.STORED_OBJECT,
    "manifest_lines": schemas.FILE_LINE,
    "image_models": schemas.MODEL_ROW,
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table as a streaming DataFrame."""
    # The file stream source rejects a single file path, but accepts a glob matching only that file.
    return (
        create_file_stream_reader(spark)
        .schema(TABLES[table])
        .parquet(f"{data_dir}/{table}[.]parquet")
    )


def load_fetcher(spark: SparkSession, data_dir: str) -> Fetcher:
    """Return a fetcher that replays the dataset's recorded responses."""
    return make_recorded_fetcher(load(spark, data_dir, "url_responses"))


def load_model(spark: SparkSession, data_dir: str, name: str) -> LinearModel:
    """Load one of the dataset's image models."""
    return LinearModel.from_table(load(spark, data_dir, "image_models"), name)
