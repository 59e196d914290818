"""Skew-resistant ranking within groups, without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from postlake.functions.calendar import floor_div
from postlake.operators.joins import lookup_join
from postlake.workspace import materialize

# Number of salt buckets per group in the first stage of a top-N ranking.
RANKING_SALT_BUCKETS = 64


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func,
    **aggs: Column,
) -> DataFrame:
    """Deduplicate with an aggregate, so only one row per key and input partition is shuffled.

    The remaining columns break ties, which keeps task retries deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_row = agg_func(struct(*order_by, *other_cols)).alias("_picked")
    deduplicated = df.groupBy(*keys).agg(
        selected_row, *(aggs[name].alias(name) for name in aggs)
    )
    return deduplicated.select(*keys, "_picked.*", *aggs).select(*df.columns, *aggs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    ``aggs`` are aggregates over all rows of a key, added as extra columns.
    """
    return _deduplicate_by_key(df, keys, order_by, F.max, **aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Each salt bucket is reduced to its own top rows first, so the final ranking sees at most
    ``RANKING_SALT_BUCKETS * limit`` rows per group, regardless of group size.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    salted = df.withColumn("_lane", spark_partition_id() % RANKING_SALT_BUCKETS)
    return take_top_n(take_top_n(salted, *keys, "_lane").drop("_lane"), *keys)


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Repartition into ascending ranges of similar size and add the partition id as ``_range``."""
    # The input partition id breaks ties, so long runs of equal rows can be split too.
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .withColumn("_range", spark_partition_id())
        .drop("_origin")
    )


def with_presorted_row_number(
    df: DataFrame, keys: Sequence[str], segment_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group of an already sorted DataFrame.

    A group consists of segments ordered by ``segment_cols``, each a contiguous run of rows in one
    partition. Rows are numbered per segment and offset by the row count of the preceding segments.
    """
    with_ids = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    running_window = Window.partitionBy(*keys).orderBy(*segment_cols)
    offset = F.sum("_length").over(running_window) - col("_length") - col("_first") + 1
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*keys, *segment_cols).alias("_part")
    offsets = (
        with_ids.groupBy(*keys, *segment_cols)
        .agg(count("*").alias("_length"), F.min("_serial").alias("_first"))
        .select(join_key, offset.alias("_shift"))
    )
    joined = lookup_join(with_ids.select("*", join_key), offsets, ["_part"])
    return joined.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group in ascending order, using one range shuffle."""
    sorted_df = _range_partition(df, [*keys, *order_by]).sortWithinPartitions(
        *keys, *order_by
    )
    return with_presorted_row_number(sorted_df, keys, ["_range"], output_col).drop(
        "_range"
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``weight``, per group in ascending order.

    Rows are range-partitioned and each partition is summed independently. Only the first and last
    group of a partition can span other partitions, so each partition needs at most two offsets.
    """
    partitioned = materialize(_range_partition(df, [*keys, *order_by]))
    segment_keys = [*keys, "_range"]
    join_key = struct(*segment_keys).alias("_part")
    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    group_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*segment_keys)
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_before", F.sum("_weight").over(preceding_frame))
        .withColumn("_total", F.sum("_weight").over(group_frame))
        .withColumn("_n_ranges", count("*").over(group_frame))
        .filter(col("_n_ranges") > 1)
        .select(join_key, "_before", "_total")
    )
    segment_window = Window.partitionBy(*segment_keys).orderBy(*order_by)
    running_frame = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segment_frame = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lookup_join(
        partitioned.select("*", join_key), offsets, ["_part"], "left"
    ).select(
        *df.columns,
        (coalesce("_before", lit(0)) + F.sum(weight).over(running_frame)).alias(
            "running_total"
        ),
        coalesce("_total", F.sum(weight).over(segment_frame)).alias("group_total"),
    )


def with_median_value(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``middle_value`` to a histogram of values per group; its mean is the exact median.

    The column holds the value in the one or two rows at the group's midpoint and is null elsewhere.
    Rows with a null value are kept but do not contribute to the median.
    """
    weight = when(col(value_col).isNotNull(), col(count_col)).otherwise(0)
    running_total = col("running_total")
    group_total = col("group_total")
    reaches_midpoint = running_total >= floor_div(group_total + 1, 2)
    starts_by_midpoint = running_total - weight <= floor_div(group_total, 2)
    return with_running_total(histogram, keys, [value_col], weight).select(
        *histogram.columns,
        when(reaches_midpoint & starts_by_midpoint, col(value_col)).alias(
            "middle_value"
        ),
    )
