"""Broadcast and salted joins for data with skewed join keys."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from postlake.operators.columns import quoted_column, unused_name
from postlake.session import get_shuffle_partitions
from postlake.workspace import materialize, materialize_with_metrics

# Target number of rows in each salt bucket of a hot key.
ROWS_PER_SALT_BUCKET = 10_000
# Only the most frequent keys are salted. Each remaining key holds under 0.01% of the rows and is
# joined without salting.
MAX_HOT_KEYS = 10_000

_FIELD_OVERHEAD = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _total_bytes(fields: Sequence[StructField]) -> Column:
    """Return an aggregate that estimates the total uncompressed size of ``fields`` in bytes."""
    terms = [f"{_FIELD_OVERHEAD * (len(fields) + 1)}L"]
    for field in fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return expr(f"coalesce(sum({' + '.join(terms)}), 0)")


def broadcast_left_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe broadcast left join. The caller must bound the size of ``small_df``."""
    aliases = {key: f"_bounded_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = df.join(
        broadcast(small_df.withColumnsRenamed(aliases)), join_condition, "left"
    )
    return joined.drop(*aliases.values())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast data that is only small compressed."""
    return df.hint("merge")


def _key_hash(df: DataFrame, key_fields: Sequence[StructField]) -> Column:
    """Hash the join keys cast to the given types, so equal keys hash the same across tables."""

    def cast_key(key: StructField) -> Column:
        types_match = (
            df.schema[key.name].dataType.simpleString() == key.dataType.simpleString()
        )
        return col(key.name) if types_match else col(key.name).try_cast(key.dataType)

    return xxhash64(*map(cast_key, key_fields))


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns except those containing a map or variant, which Spark cannot hash."""
    return [
        quoted_column(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    ]


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    most_per_key: int | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``facts`` in proportion to its row count.

    Only the lookup rows of hot keys are replicated, once per salt bucket. A fact row's salt depends
    on its values and input partition, so exact duplicates are distributed too and task retries are
    deterministic. Keys are counted and broadcast as hashes, which bounds their size regardless of
    key length. A hash collision is harmless: both keys get the same number of buckets.

    Detecting hot keys costs an extra scan of ``facts``. It is skipped if ``most_per_key``, a known
    upper bound on fact rows per key, is at most ``rows_per_lane``, the target salt bucket size.
    """
    if most_per_key is not None and most_per_key <= rows_per_lane:
        return facts.join(disable_broadcast(lookup_df), list(keys), how)

    key_fields = [facts.schema[key] for key in keys]
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    n_buckets = least(ceil(col("_n_rows") / rows_per_lane), lit(4 * n_partitions))
    hot_keys = (
        facts.groupBy(_key_hash(facts, key_fields).alias("_hot_key"))
        .agg(count("*").alias("_n_rows"))
        .filter(col("_n_rows") > rows_per_lane)
        .orderBy(desc("_n_rows"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", n_buckets.alias("_n_lanes"))
    )
    hot_keys, metrics = materialize_with_metrics(hot_keys)
    if not metrics["n_rows"]:
        return facts.join(disable_broadcast(lookup_df), list(keys), how)

    hash_col, n_buckets_col, salt_col = (
        unused_name(facts, name) for name in (*hot_keys.columns, "_lane")
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        is_hot = _key_hash(df, key_fields) == col(hash_col)
        return df.join(
            broadcast(hot_keys.toDF(hash_col, n_buckets_col)), is_hot, "left"
        ).drop(hash_col)

    salt = pmod(
        xxhash64(spark_partition_id(), *_hashable_columns(facts)), n_buckets_col
    )
    all_salts = sequence(lit(0), coalesce(n_buckets_col, lit(1)) - 1)
    salted = with_bucket_count(facts).withColumn(salt_col, coalesce(salt, lit(0)))
    replicated = with_bucket_count(lookup_df).withColumn(salt_col, explode(all_salts))
    return salted.join(disable_broadcast(replicated), [*keys, salt_col], how).drop(
        salt_col, n_buckets_col
    )


class Lookup:
    """The lookup side of a join (few rows per key), materialized once with size metrics.

    It is broadcast if its measured size is within the session's broadcast threshold; for a semi or
    anti join only the key columns count. Otherwise it is shuffled, and the hot keys of the other
    side are salted. ``metrics`` are extra aggregates to compute during materialization.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        path: str | None = None,
        **metrics: Column,
    ):
        self.keys = list(keys)
        size_metrics = {
            "n_bytes": _total_bytes(df.schema.fields),
            "n_key_bytes": _total_bytes([df.schema[key] for key in keys]),
        }
        self.rows, self.totals = materialize_with_metrics(
            df, path, **size_metrics, **metrics
        )
        self.n_rows = self.totals["n_rows"]
        threshold = broadcast_limit(df.sparkSession)
        self.fits_broadcast = self.totals["n_bytes"] <= threshold
        self.keys_fit_broadcast = self.totals["n_key_bytes"] <= threshold

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        costly: bool = False,
        most_per_key: int | None = None,
    ) -> DataFrame:
        """Run an ``inner``, ``left``, ``semi`` or ``anti`` join with ``facts`` as the left side.

        Salting needs an extra scan of the fact keys. Set ``costly`` to materialize ``facts`` before
        salting if it is expensive to recompute. See :func:`salted_join` for ``most_per_key``.
        """
        if how in ("semi", "anti"):
            lookup_df = self.rows.select(*self.keys)
            can_broadcast = self.keys_fit_broadcast
        else:
            lookup_df = self.rows
            can_broadcast = self.fits_broadcast
        if can_broadcast:
            return facts.join(broadcast(lookup_df), self.keys, how)
        facts = materialize(facts) if costly else facts
        return salted_join(facts, lookup_df, self.keys, how, most_per_key=most_per_key)


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
    most_per_key: Callable[[], int | None] = lambda: None,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a single-use :class:`Lookup`.

    ``most_per_key`` is called after the lookup is materialized, so it can read metrics observed in
    that step. It is not called for an empty lookup, because Spark drops the observations of a plan
    that turns out to be empty.
    """
    lookup = Lookup(lookup_df, keys)
    return lookup.join(facts, how, costly, most_per_key() if lookup.n_rows else None)


def anti_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``table``. Keys must be unique in ``df``.

    If those keys fit in a broadcast, the table is filtered during the scan to avoid shuffling all
    of it.
    """
    lookup = Lookup(df, keys)
    existing_keys = table.select(*keys)
    if lookup.keys_fit_broadcast:
        existing_keys = lookup.join(existing_keys, "semi")
    return lookup.rows.join(existing_keys.distinct(), list(keys), "anti")
