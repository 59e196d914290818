"""Training corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
