"""Tests that skew-safe operators match their plain Spark equivalents and distribute hot keys."""

import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from postlake.operators.joins import Lookup, broadcast_limit, salted_join
from postlake.operators.labels import image_labels, label_pairs
from postlake.operators.ranking import (
    top_per_group,
    with_median_value,
    with_row_number,
    with_running_total,
)
from postlake.sources.datasets import load
from tests.comparing import assert_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return 6000 rows: half are exact duplicates with key ``hot``, a quarter have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 4 == 1, (row_id % 101).cast("string")
    )
    value = when(row_id % 2 == 0, 1).when(row_id % 7 > 0, row_id % 50)
    return spark.range(0, 6000, 1, 60).select(key.alias("key"), value.alias("value"))


@pytest.fixture
def colours(spark):
    rows = [
        ("hot", "red"),
        ("hot", "pink"),
        ("5", "blue"),
        ("unused", "green"),
        (None, "black"),
    ]
    return spark.createDataFrame(rows, "key string, colour string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, colours, how):
    salted_df = salted_join(skewed, colours, ["key"], how, rows_per_lane=50)
    assert_rows(salted_df, collect_sorted_rows(skewed.join(colours, "key", how)))


def test_salted_join_matches_keys_of_different_types(spark, skewed):
    int_key_df = spark.createDataFrame(
        [(1, "one"), (3, "three")], "value int, name string"
    )
    salted_df = salted_join(skewed, int_key_df, ["value"], "inner", rows_per_lane=50)
    assert_rows(salted_df, collect_sorted_rows(skewed.join(int_key_df, "value")))


def test_salted_join_does_not_broadcast_raw_join_keys(skewed, colours, capsys):
    salted_join(skewed, colours, ["key"], "left", rows_per_lane=50).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    broadcasts = [node for node in plan_nodes if ") BroadcastExchange" in node]
    assert broadcasts and all("Input [2]: [_hot_key#" in node for node in broadcasts)


def test_salted_join_distributes_duplicate_rows_and_null_keys(skewed, colours):
    joined_df = salted_join(skewed, colours, ["key"], "left", rows_per_lane=50)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_salting_is_deterministic_when_lost_shuffle_output_is_recomputed(
    spark, skewed, colours
):
    joined_df = salted_join(skewed, colours, ["key"], "left", rows_per_lane=50)
    with_partition_df = joined_df.withColumn("task", spark_partition_id())
    before = Counter(with_partition_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(with_partition_df.collect()) == before


def test_lookup_broadcast_check_uses_uncompressed_size(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
    assert broadcast_limit(spark) == 1 << 20
    assert Lookup(spark.range(100), ["id"]).fits_broadcast
    padding = repeat(lit("x"), 20_000)
    for wide_col in (padding, array(padding)):
        lookup = Lookup(spark.range(100).withColumn("wide", wide_col), ["id"])
        assert lookup.keys_fit_broadcast and not lookup.fits_broadcast


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group_matches_single_window(skewed, limit):
    order = desc_nulls_last("value")
    window = Window.partitionBy("key").orderBy(order)
    ranked_df = skewed.withColumn("rank", row_number().over(window))
    expected = collect_sorted_rows(ranked_df.filter(col("rank") <= limit))
    assert_rows(top_per_group(skewed, ["key"], [order], limit, "rank"), expected)


def test_running_total_and_row_number_match_single_window(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        row_number().over(window.orderBy("value")).alias("n"),
        count("*").over(window),
    )
    assert_rows(
        with_running_total(skewed, ["key"], ["value"], lit(1)),
        collect_sorted_rows(expected_df),
    )
    numbered_df = with_row_number(skewed, ["key"], ["value"], "n")
    assert_rows(
        numbered_df, collect_sorted_rows(expected_df.select(*numbered_df.columns))
    )


def test_running_total_respects_broadcast_threshold(skewed):
    totals_df = with_running_total(skewed, ["key"], ["value"], lit(1))
    assert "Broadcast" not in totals_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_preserves_columns_of_any_name_and_type(skewed, colours):
    edge_case_exprs = [
        "1 `a.b`",
        "2 _lane",
        "3 _N_LANES",
        "4 _hot_key",
        "map('x', value) notes",
    ]
    facts_df = skewed.selectExpr("*", *edge_case_exprs, "parse_json('[1]') extra")
    salted_df = salted_join(facts_df, colours, ["key"], "left", rows_per_lane=100)
    unsalted_df = facts_df.join(colours, "key", "left")
    assert salted_df.columns == unsalted_df.columns
    row_json = to_json(struct("*"))
    assert_rows(
        salted_df.select(row_json), collect_sorted_rows(unsalted_df.select(row_json))
    )


def test_mean_of_middle_values_is_the_median(skewed):
    values_by_key = {}
    for key, value in collect_sorted_rows(skewed.dropna(subset="value")):
        values_by_key.setdefault(key, []).append(value)
    middle_values_df = with_median_value(
        skewed.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_rows(middle_values_df.groupBy("key").agg(avg("middle_value")), expected)


@pytest.mark.parametrize("max_expanded", [0, 3, 7])
def test_label_pairs_are_independent_of_expansion_threshold(
    spark, awkward_dir, max_expanded
):
    labels_df = image_labels(load(spark, awkward_dir, "image_labels"))
    expected = collect_sorted_rows(label_pairs(labels_df))
    assert expected
    assert_rows(label_pairs(labels_df, max_expanded), expected)


def test_image_with_a_billion_label_pairs_is_not_expanded(spark):
    labels_df = spark.range(50_000).selectExpr(
        "'r/a' AS subreddit", "string(id) AS label", "id AS n"
    )
    two_per_image_df = labels_df.withColumn("id", expr("string(n div 2)"))
    pairs_df = label_pairs(
        two_per_image_df.union(labels_df.withColumn("id", lit("all")))
    )
    assert_rows(pairs_df.groupBy("n_both", "n_a", "n_b").count(), [(2, 2, 2, 25_000)])


def test_skewed_image_sharing_labels_with_other_over_threshold_images_is_not_expanded(
    spark,
):
    labels_df = spark.range(50_000).selectExpr(
        "'r/a' AS subreddit", "string(id) AS label", "id AS n"
    )
    five_per_image_df = labels_df.withColumn("id", expr("string(n div 5)"))
    pairs_df = label_pairs(
        five_per_image_df.union(labels_df.withColumn("id", lit("all"))), max_expanded=4
    )
    assert_rows(pairs_df.groupBy("n_both", "n_a", "n_b").count(), [(2, 2, 2, 100_000)])
