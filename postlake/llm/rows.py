"""Helpers for passing input columns through an operator, regardless of their names or size."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from postlake.operators.columns import quoted_column
from postlake.operators.joins import Lookup, broadcast_limit

# Broadcast annotation tables up to this measured size to avoid shuffling the corpus text.
ANNOTATION_BROADCAST_BYTES = 32 << 20


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except those in ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [quoted_column(name) for name in df.columns if name.lower() not in excluded]


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and a ``text`` hash, to handle duplicate or null ids."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def join_annotations(
    df: DataFrame, annotations: Lookup, how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame to narrow annotations, broadcast if possible to avoid a shuffle.

    Annotations that are too large to broadcast use a shuffle join that salts skewed keys.
    """
    broadcast_threshold = broadcast_limit(df.sparkSession)
    if (
        broadcast_threshold >= 0
        and annotations.totals["n_bytes"] <= ANNOTATION_BROADCAST_BYTES
    ):
        return df.join(broadcast(annotations.rows), annotations.keys, how)
    return annotations.join(df, how)
