"""Tests for connected components and PageRank."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, col, collect_list, sort_array

from postlake import filesystem
from postlake.operators.graphs import connected_components, page_rank
from postlake.workspace import get_shared_root
from tests.comparing import assert_rows

# Node 4 is dangling (no outgoing edges) and node 5 is isolated.
WEIGHTED_EDGES = [(0, 1, 3), (1, 0, 1), (2, 0, 1), (2, 4, 2), (3, 2, 5), (1, 3, 1)]


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(1100, neighbor) for neighbor in range(1000, 1200)] * 2
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    components_df = connected_components(spark.createDataFrame(edges, "x long, y long"))
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    expected = [range(300), range(1000, 1200), range(2000, 2003)]
    labelled_by_member_df = members_df.filter(array_contains("nodes", col("component")))
    assert_rows(
        labelled_by_member_df.select("nodes"), [(list(nodes),) for nodes in expected]
    )


def test_graph_with_only_a_self_loop_has_no_components(spark):
    assert_rows(
        connected_components(spark.createDataFrame([(1, 1)], "x long, y long")), []
    )


@pytest.mark.parametrize("edges_per_lane", [1000, 1])
def test_page_rank_matches_closed_form_solution(spark, like_a_cluster, edges_per_lane):
    transition_matrix = np.zeros((6, 6))
    for source, target, weight in WEIGHTED_EDGES:
        transition_matrix[target, source] = weight
    transition_matrix[:, 4:] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(6) - 0.85 * transition_matrix, np.full(6, 0.15 / 6)
    )

    edges_df = spark.createDataFrame(WEIGHTED_EDGES, "x long, y long, weight long")
    ranks_df = page_rank(spark.range(6), edges_df, 0.85, 1e-9, edges_per_lane)
    assert (
        np.abs(
            [row.rank for row in ranks_df.orderBy("node").collect()] - expected
        ).sum()
        < 2e-9
    )


def test_scratch_space_does_not_grow_with_iterations(spark):
    edges_df = spark.createDataFrame(WEIGHTED_EDGES, "x long, y long, weight long")

    def count_leftover_dirs(tolerance):
        before = len(filesystem.list_names(spark, get_shared_root(spark)))
        page_rank(spark.range(6), edges_df, tolerance=tolerance)
        return len(filesystem.list_names(spark, get_shared_root(spark))) - before

    assert count_leftover_dirs(1e-3) == count_leftover_dirs(0.9)
