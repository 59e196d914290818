"""Connected components and PageRank over edge tables.

Both use joins and partial aggregation regardless of graph size, and handle skew by spreading the
edges of high-degree nodes across many tasks.
"""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from postlake.operators.joins import ROWS_PER_SALT_BUCKET, Lookup, lookup_join
from postlake.session import overridden_settings, get_shuffle_partitions
from postlake.workspace import (
    LatestResult,
    cached,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

DAMPING = 0.85
# Upper bound on the L1 error of the ranks.
RANK_TOLERANCE = 1e-12
# PageRank iterations per Spark job. Ranks are then checkpointed and tested for convergence.
STEPS_PER_JOB = 8
LINKS_PER_TASK = 500_000


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated, undirected edges without self-loops."""
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter("a != b").select(*endpoints).distinct()


def _contract_edges(edges: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from each ``node`` to its merge ``target``, and the contracted edges."""

    def rank_endpoint(endpoint: str) -> Column:
        rank = xxhash64(lit(step), endpoint) if step else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("to"))

    min_endpoint = least(rank_endpoint("a"), rank_endpoint("b"))
    targets = Lookup(
        edges.select(explode(array("a", "b")).alias("node"), min_endpoint.alias("best"))
        .groupBy("node")
        .agg(F.min("best")["to"].alias("target")),
        ["node"],
    )
    for endpoint in ("a", "b"):
        joined = targets.join(
            edges.withColumnRenamed(endpoint, "node"), costly=endpoint == "b"
        )
        edges = joined.drop("node").withColumnRenamed("target", endpoint)
    return targets.rows, edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for a two-column edge table.

    Nodes with no edge to another node are omitted. Each step merges every node into the node with
    the lowest hash among itself and its neighbours. This shrinks any graph, even a long chain, by
    a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis"). The
    first step compares node ids instead, which collapses any star centred on its smallest node.
    """
    checkpoint = LatestResult()
    edges, metrics = checkpoint.store(_normalise_edges(edges.toDF("a", "b")))
    mappings: list[DataFrame] = []
    while metrics["n_rows"]:
        targets, contracted = _contract_edges(edges, step=len(mappings))
        edges, metrics = checkpoint.store(_normalise_edges(contracted))
        mappings.append(targets)
        log.info("%d edges remain after %d steps", metrics["n_rows"], len(mappings))

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, components.toDF("target", "component"), ["target"], "left"
        )
        components = resolved.select(
            "node", coalesce("component", "target").alias("component")
        )
    return components


def _links(edges: DataFrame, sources: Lookup, damping: float) -> DataFrame:
    """Add each edge's damped transition probability (``passed_on``) and salt bucket (``lane``).

    ``target_lanes`` is the number of salt buckets that the target's visits must be replicated to.
    """
    outgoing = sources.join(edges).select(
        col("source").alias("origin"),
        pmod(xxhash64("target"), "n_lanes").alias("lane"),
        col("target").alias("source"),
        (damping * col("weight") / col("total")).alias("passed_on"),
    )
    return sources.join(outgoing, "left", costly=True).select(
        col("origin").alias("source"),
        "lane",
        col("source").alias("target"),
        coalesce("n_lanes", lit(1)).alias("target_lanes"),
        "passed_on",
    )


def _propagate_visits(links: DataFrame, visits: DataFrame | None) -> DataFrame:
    """Return the expected visits to each node after one more random walk step."""
    previous_visits = lit(0.0)
    if visits is not None:
        salt = explode(sequence(lit(0), col("n_lanes") - 1)).alias("lane")
        replicated = visits.select("source", salt, "visits")
        links = links.join(replicated.hint("merge"), ["source", "lane"], "left")
        previous_visits = coalesce("visits", previous_visits)
    incoming = F.sum(col("passed_on") * (1 + previous_visits))
    return (
        links.groupBy("target", "target_lanes")
        .agg(incoming)
        .toDF("source", "n_lanes", "visits")
    )


def _compute_visits(
    edges: DataFrame, damping: float, tolerance: float, edges_per_salt_bucket: int
) -> DataFrame:
    spark = edges.sparkSession
    edges, edge_metrics = materialize_with_metrics(edges)
    n_salt_buckets = ceil(count("*") / edges_per_salt_bucket).alias("n_lanes")
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"), n_salt_buckets)
    sources = Lookup(totals, ["source"])
    links = materialize(_links(edges, sources, damping))

    # Partition and sort the links once. With a fixed partition count, only visits are reshuffled.
    n_tasks = min(
        get_shuffle_partitions(spark), edge_metrics["n_rows"] // LINKS_PER_TASK + 2
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(n_tasks),
    }
    partitioned = links.repartition(n_tasks, "source", "lane").sortWithinPartitions(
        "source", "lane"
    )
    max_steps = math.ceil(math.log(tolerance * (1 - damping), damping))
    decay = damping**STEPS_PER_JOB
    checkpoint = LatestResult()
    visits = None
    previous_sum = 0.0
    with overridden_settings(spark, conf), cached(partitioned):
        for _ in range(0, max_steps, STEPS_PER_JOB):
            for _ in range(STEPS_PER_JOB):
                visits = _propagate_visits(partitioned, visits)
            visits, metrics = checkpoint.store(
                visits, total=coalesce(F.sum("visits"), lit(0.0))
            )
            # Visits never decrease, and each job adds at most ``decay`` times the last increase.
            error_bound = (metrics["total"] - previous_sum) * decay / (1 - decay)
            if error_bound <= tolerance * sources.n_rows:
                break
            previous_sum = metrics["total"]
    return visits.select(col("source").alias("node"), "visits")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = RANK_TOLERANCE,
    edges_per_salt_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return ``node`` and ``rank``, given distinct nodes and (source, target, weight) edges.

    A random walk starts at every node and continues with probability ``damping``. A node's rank is
    its fraction of all visits, which equals PageRank with the rank of dangling nodes redistributed
    uniformly. This formulation keeps isolated nodes out of the iteration.
    """
    incoming_visits = _compute_visits(
        edges.toDF("source", "target", "weight"),
        damping,
        tolerance,
        edges_per_salt_bucket,
    )
    initial_visits = nodes.toDF("node").withColumn("visits", lit(1.0))
    visits, metrics = materialize_with_metrics(
        initial_visits.union(incoming_visits)
        .groupBy("node")
        .agg(F.sum("visits").alias("visits")),
        visits=F.sum("visits"),
    )
    return visits.select("node", (col("visits") / lit(metrics["visits"])).alias("rank"))
