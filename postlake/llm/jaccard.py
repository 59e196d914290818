"""Exact Jaccard similarity join on word shingles, using multiple prefix filters.

Two sets are *linked* if they meet the similarity threshold. Their prefixes then share a shingle
under any global shingle ordering. A candidate pair must pass this filter under several orderings
before verification (Rong et al., "Efficient and scalable processing of string similarity join").

The first ordering, by ascending frequency, also determines partitioning. The *hub* of a shingle is
the most representative set with that shingle in its prefix, so linked sets share a hub. Each hub's
sets are split into blocks, and a task compares at most two blocks at a time. Joins on a hot hub,
shingle or group are salted.

Shingles and sets are compared by 64-bit hashes; the result is otherwise exact.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from postlake.llm.batches import to_table
from postlake.llm.jaccard_sets import JoinSettings, index_sets
from postlake.llm.jaccard_tiles import Tile
from postlake.llm.rows import columns_except, document_key, join_annotations
from postlake.operators.columns import unused_name
from postlake.operators.graphs import connected_components
from postlake.operators.joins import Lookup, lookup_join
from postlake.schemas import LONG, record
from postlake.workspace import materialize, materialize_with_metrics

_EDGE = record(a=LONG, b=LONG)
_LINK = record(a=LONG, b=LONG, n_common=LONG, n_either=LONG)

# Per-set overhead, in shingles, used when sizing blocks so that their row count is bounded too.
_SET_OVERHEAD = 500


def _with_hubs(sets: DataFrame, percent: int) -> DataFrame:
    """Add the ``hubs`` of the prefix shingles that could yield a link; drop sets with no hubs."""
    prefix = expr(
        f"slice(shared, 1, size(shared) - ({percent} * n_shingles + 99) div 100 + 1)"
    )
    # Positional filter: overlap is limited to the first common shingle and those that follow it.
    max_match_size = expr(
        f"(n_shared - place) * {100 + percent}L div {percent} - n_shingles"
    )
    postings = sets.select(
        "set_id",
        "n_shingles",
        "priority",
        size("shared").alias("n_shared"),
        posexplode(prefix).alias("place", "shingle"),
    ).withColumn("reach", max_match_size)
    shingle_stats = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("n_sets"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("widest_reach"),
            F.max("priority").alias("hub"),
        )
        .filter("n_sets > 1 AND smallest <= widest_reach")
    )
    hubs = (
        lookup_join(postings, shingle_stats, ["shingle"])
        .filter("smallest <= reach AND n_shingles <= widest_reach")
        .groupBy("set_id")
        .agg(collect_set("hub").alias("hubs"))
    )
    return materialize(join_annotations(sets, Lookup(hubs, ["set_id"])))


def _weight() -> Column:
    return F.sum(col("n_shingles") + _SET_OVERHEAD)


def _block_id(n_blocks_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "set_id"), n_blocks_col)


def _assign_tiles(members: DataFrame, *keys: Column | str) -> DataFrame:
    # Grouping directly by hub would reuse the join's partitioning and leave a hot hub in one task.
    return members.select(
        xxhash64("hub", *keys).alias("tile"), "label", "n_shingles", "shared"
    )


def _build_best_hub_tiles(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set to a block of its top-priority hub, and replicate the hub to all its blocks.

    A sample of sets is also sent to a second block, to connect the blocks if the hub has no links.
    """
    best_hub = array_max("hubs")
    blocks = (
        sets.filter(best_hub != col("priority"))
        .groupBy(best_hub.alias("hub"))
        .agg(ceil(_weight() / block_shingles).alias("n_blocks"))
    )
    primary = _block_id("n_blocks")
    secondary = _block_id("n_blocks", seed=1)
    block_ids = (
        when(col("hub") == col("priority"), sequence(lit(0), col("n_blocks") - 1))
        .when(col("set_id") % 8 == 0, array_distinct(array(primary, secondary)))
        .otherwise(array(primary))
    )
    members = sets.withColumn(
        "hub", explode(array_distinct(array(best_hub, "priority")))
    )
    assigned = lookup_join(members, blocks, ["hub"]).withColumn(
        "block", explode(block_ids)
    )
    return _assign_tiles(assigned.withColumn("label", col("set_id")), "block")


def _build_cross_label_tiles(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles covering every pair of sets with a common hub and different labels.

    Blocks of a hub's largest label by weight are paired only with blocks of its other labels.
    """
    members = sets.withColumn("hub", explode("hubs")).drop("hubs")
    hubs = (
        members.groupBy("hub", "label")
        .agg(_weight().alias("weight"))
        .groupBy("hub")
        .agg(
            F.max(struct("weight", "label"))["label"].alias("main_label"),
            ceil(F.max("weight") / block_shingles).alias("n_main"),
            ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("n_rest"),
        )
        .filter("n_rest > 0")
    )
    is_main = col("label") == col("main_label")
    n_rest = col("n_rest")
    block = when(is_main, n_rest + _block_id("n_main")).otherwise(_block_id("n_rest"))
    n_partners = when(is_main, n_rest).otherwise(n_rest + col("n_main"))
    assigned = (
        lookup_join(members, hubs, ["hub"])
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter("block != partner")
    )
    return _assign_tiles(
        assigned, least("block", "partner"), greatest("block", "partner")
    )


def _merge_labels(tiles: DataFrame, settings: JoinSettings) -> Lookup:
    """Return a lookup from each ``label`` linked to another in any tile to its ``merged`` label."""

    def merge_tile(rows: pa.Table) -> pa.Table:
        merged = Tile(rows, settings).merge_labels(rows["label"].to_pylist())
        return to_table(_EDGE, list(merged), list(merged.values()))

    edges = tiles.groupBy("tile").applyInArrow(merge_tile, _EDGE)
    return Lookup(connected_components(edges).toDF("label", "merged"), ["label"])


def _apply_label_merges(df: DataFrame, *mappings: Lookup) -> DataFrame:
    """Initialize ``label`` to ``set_id``, then apply each label mapping in order."""

    def apply_mapping(labelled: DataFrame, mapping: Lookup) -> DataFrame:
        joined = join_annotations(labelled, mapping, "left")
        return joined.withColumn("label", coalesce("merged", "label")).drop("merged")

    return reduce(apply_mapping, mappings, df.withColumn("label", col("set_id")))


def _find_connected_components(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``document``, ``n_shingles`` and ``component_id`` for every row."""
    documents, sets = index_sets(docs, settings)
    sets = _with_hubs(sets, settings.percent)
    block_size = settings.block_shingles
    # The first pass does linear work and finds nearly all components. The second checks every
    # candidate pair that is still in different components.
    pass1 = _merge_labels(_build_best_hub_tiles(sets, block_size), settings)
    pass2 = _merge_labels(
        _build_cross_label_tiles(_apply_label_merges(sets, pass1), block_size), settings
    )

    has_words = col("set_id").isNotNull()
    doc_id = col("document.doc_id")
    labelled = materialize(
        _apply_label_merges(documents.filter(has_words), pass1, pass2)
    )
    groups = labelled.groupBy("label").agg(
        F.min(doc_id).alias("first_id"), count("*").alias("n")
    )
    return (
        lookup_join(labelled, groups.filter("n > 1"), ["label"], "left")
        .unionByName(documents.filter(~has_words), allowMissingColumns=True)
        .select(
            "document", "n_shingles", coalesce("first_id", doc_id).alias("component_id")
        )
    )


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each ``(doc_id, text)`` row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. ``component_id`` is the minimum id in the connected component. Rows with
    null or blank text have no shingles or links and keep their own id. Duplicate rows and rows
    sharing an id are each matched on their own text, and the minimum ignores null ids.
    Other columns are ignored, and empty input returns no rows.
    """
    return _find_connected_components(docs, settings).select(
        "document.doc_id", "n_shingles", "component_id"
    )


def jaccard_links(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the classes of documents with identical shingle sets, and all links between classes.

    The first DataFrame has ``doc_id`` and ``class_id`` (the minimum id in the class) for each row
    with words. The second has ``class_a``, ``class_b``, ``n_common`` and ``n_either``. Links grow
    quadratically in a near-duplicate cluster; :func:`jaccard_components` avoids enumerating them.
    """
    documents, sets = index_sets(docs, settings)
    sets = _apply_label_merges(_with_hubs(sets, settings.percent))

    def find_links(rows: pa.Table) -> pa.Table:
        ids = rows["label"].to_pylist()
        links = [
            (*sorted((ids[a], ids[b])), *n) for a, b, *n in Tile(rows, settings).links()
        ]
        return to_table(_LINK, *(zip(*links) if links else [()] * len(_LINK)))

    tiles = _build_cross_label_tiles(sets, settings.block_shingles)
    classes = materialize(
        documents.groupBy("set_id").agg(F.min("document.doc_id").alias("id"))
    )
    links = (
        tiles.groupBy("tile")
        .applyInArrow(find_links, _LINK)
        .distinct()
        .join(classes.toDF("a", "id_a"), "a")
        .join(classes.toDF("b", "id_b"), "b")
    )
    members = lookup_join(documents, classes.toDF("set_id", "class_id"), ["set_id"])
    return members.select("document.doc_id", "class_id"), links.select(
        least("id_a", "id_b").alias("class_a"),
        greatest("id_a", "id_b").alias("class_b"),
        "n_common",
        "n_either",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Texts without words have no links and are kept.
    """
    is_canonical = col("document.doc_id").eqNullSafe(col("component_id")).alias("stays")
    counts = (
        _find_connected_components(docs, settings)
        .groupBy("document", is_canonical)
        .count()
    )
    duplicates, metrics = materialize_with_metrics(
        counts.filter("NOT stays OR count > 1"), n_repeated=count_if("stays")
    )
    key = unused_name(docs, "document")
    keyed = docs.withColumn(key, document_key())

    def to_lookup(documents: DataFrame) -> Lookup:
        return Lookup(documents.select(col("document").alias(key)), [key])

    unique_docs = join_annotations(keyed, to_lookup(duplicates), "anti").drop(key)
    if not metrics["n_repeated"]:
        return unique_docs
    row = struct(*columns_except(docs))
    exact_duplicates = join_annotations(
        keyed, to_lookup(duplicates.filter("stays")), "semi"
    )
    deduped = exact_duplicates.groupBy(key).agg(
        min_by(row, md5(to_json(row))).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))
