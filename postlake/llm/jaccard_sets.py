"""Shingle set indexing and candidate pruning for the Jaccard join.

Identical sets share one id. Shingle frequencies are then counted over the distinct sets. Shingles
unique to one set cannot be in any intersection, so only their count matters, and a set with too
many of them cannot match any other. In a typical corpus, this prunes most of the sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from postlake.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    search_sorted_keys,
    splitmix64,
    concat_ranges,
    runs,
    segmented_sum,
)
from postlake.llm.batches import slice_batches, to_batch, to_table
from postlake.llm.packets import PACKET, PacketPartitioner
from postlake.llm.rows import document_key
from postlake.llm.words import shingle_sets, split_words
from postlake.schemas import LONG, record
from postlake.workspace import materialize, materialize_with_metrics

# ``shared`` lists the shingles that also occur in other sets, by ascending frequency. ``priority``
# is highest for the sets that are most representative of their neighbours.
CANDIDATE_SET = record(
    set_id=LONG, n_shingles=LONG, priority=LONG, shared=ArrayType(LONG)
)

# Maximum number of hot shingles, whose postings are spread over all buckets. The list takes 16 MB.
MAX_HOT_SHINGLES = 1_000_000
# A batch reports only the shingles that occur in at least this many of its sets.
_MIN_REPORTED_FREQUENCY = 3


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings. Only the first two fields affect results."""

    shingle_words: int = 5
    # Similarity threshold: two sets are linked when 100 * intersection >= percent * union.
    percent: int = 80
    # Number of global shingle orderings; candidates must pass the prefix filter under each.
    n_orders: int = 3
    # Target number of shingles per counting bucket and per comparison block.
    bucket_shingles: int = 1_500_000
    block_shingles: int = 250_000
    # A shingle is hot if it is reported in at least this many sets.
    hot_holders: int = 1_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1 or self.n_orders < 1:
            raise ValueError(f"invalid settings: {self}")

    def least_overlap(self, n_shingles: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of each size needs to meet the similarity threshold."""
        return -(-self.percent * n_shingles // 100)


@dataclass(frozen=True)
class _Sets:
    ids: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "_Sets":
        words = split_words(texts)
        shingles, bounds = shingle_sets(words.hashes(), words.bounds, shingle_words)
        return cls(splitmix64(segmented_sum(shingles, bounds)), shingles, bounds)

    def postings(self, seen: set[int]) -> np.ndarray:
        """Return (shingle, set id, set size) postings for unseen sets, and update ``seen``."""
        unseen = {
            set_id: row
            for row, set_id in enumerate(self.ids.tolist())
            if set_id not in seen
        }
        seen.update(unseen)
        rows = np.fromiter(unseen.values(), np.int64, len(unseen))
        sizes = np.diff(self.bounds)[rows]
        set_metadata = np.repeat([self.ids[rows], sizes.view(np.uint64)], sizes, axis=1)
        return np.vstack(
            [self.shingles[concat_ranges(self.bounds[rows], sizes)], set_metadata]
        )


def _summarize_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per document, plus one per frequent shingle in each batch."""
    texts = docs.select(document_key().alias("document"), "text")
    key_type = texts.schema["document"].dataType
    fields = record(
        document=key_type, n_shingles=LONG, set_id=LONG, shingle=LONG, holders=LONG
    )
    schema = to_arrow_schema(fields)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slice_batches(batches):
            sets = _Sets.of(batch["text"], shingle_words)
            sizes = np.diff(sets.bounds)
            set_ids = pa.array(sets.ids.view(np.int64), mask=sizes == 0)
            yield to_batch(
                schema, [batch["document"], sizes, set_ids, *[pa.nulls(len(sizes))] * 2]
            )

            shingles, freqs = np.unique(sets.postings(seen)[0], return_counts=True)
            mask = freqs >= _MIN_REPORTED_FREQUENCY
            nulls = [None] * mask.sum()
            yield to_batch(
                schema, [*[nulls] * 3, shingles[mask].view(np.int64), freqs[mask]]
            )

    return texts.mapInArrow(summarize_batches, fields)


def _find_hot_shingles(
    summary: DataFrame, min_freq: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot shingles and their reported frequencies."""
    hot = (
        summary.where(col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .where(col("holders") >= min_freq)
        .orderBy(desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    shingles = hot["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], hot["holders"].to_numpy()[order]


def _filter_shared_postings(
    postings: np.ndarray, hot: np.ndarray, hot_freqs: np.ndarray
) -> np.ndarray:
    """Keep the distinct postings of shingles found in multiple sets, and append their frequency."""
    order = np.argsort(postings[0])
    shingles = postings[0, order]
    lengths = np.diff(runs(shingles))
    postings = postings[
        :, order[np.repeat(lengths > 1, lengths) | search_sorted_keys(hot, shingles)[0]]
    ]

    # Deduplicate, since multiple tasks may have emitted the same set.
    postings = postings[:, np.lexsort((postings[1], postings[0]))]
    postings = postings[:, runs(postings[0], postings[1])[:-1]]
    lengths = np.diff(runs(postings[0]))
    freqs = np.repeat(lengths, lengths)
    is_hot, hot_indices = search_sorted_keys(hot, postings[0])
    freqs[is_hot] = hot_freqs[hot_indices]
    return np.vstack([postings, freqs.view(np.uint64)])[:, freqs > 1]


def _build_candidate_sets(postings: np.ndarray, settings: JoinSettings) -> pa.Table:
    """Sort each set's shared shingles by frequency, and drop sets below the minimum overlap."""
    order = np.lexsort((postings[0], postings[3], postings[1]))
    shingles, set_ids, sizes, freqs = (
        field[order].view(np.int64) for field in postings
    )
    bounds = runs(set_ids)
    rarity = segmented_sum(1 / freqs, bounds)
    n_shared, starts = np.diff(bounds), bounds[:-1]
    is_candidate = n_shared >= settings.least_overlap(sizes[starts])
    n_shared = n_shared[is_candidate]
    starts = starts[is_candidate]
    rarity = rarity[is_candidate]
    set_ids, sizes = set_ids[starts], sizes[starts]

    overlap_scores = ((n_shared - rarity) / sizes * (1 << 14)).astype(np.int64)
    priorities = (overlap_scores << 48) | (set_ids & ((1 << 48) - 1))
    shared = to_list_array(
        shingles[concat_ranges(starts, n_shared)], lengths_to_bounds(n_shared)
    )
    return to_table(CANDIDATE_SET, set_ids, sizes, priorities, shared)


def index_sets(docs: DataFrame, settings: JoinSettings) -> tuple[DataFrame, DataFrame]:
    """Return each ``document`` with its ``n_shingles`` and ``set_id``, and the candidate sets.

    An empty set has a null id. Text is scanned twice and never shuffled. The first scan finds the
    hot shingles; they are known to be shared, so their postings need not be co-located in a bucket.
    """
    summary, metrics = materialize_with_metrics(
        _summarize_shingles(docs, settings.shingle_words),
        n_shingles=F.sum("n_shingles"),
    )
    hot = docs.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(summary, settings.hot_holders)
    )
    n_buckets = (metrics["n_shingles"] or 0) // settings.bucket_shingles + 1
    by_shingle = PacketPartitioner(n_buckets, n_fields=3)
    by_set = PacketPartitioner(n_buckets, n_fields=4)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slice_batches(batches):
            postings = _Sets.of(batch["text"], settings.shingle_words).postings(seen)
            is_hot, _ = search_sorted_keys(hot.value[0], postings[0])
            buckets = by_shingle.bucket_of(np.where(is_hot, postings[1], postings[0]))
            yield from by_shingle.pack(buckets, postings).to_batches()

    def count_shingles(packets: pa.Table) -> pa.Table:
        shared = _filter_shared_postings(by_shingle.unpack(packets), *hot.value)
        return by_set.pack(by_set.bucket_of(shared[1]), shared)

    def build_sets(packets: pa.Table) -> pa.Table:
        return _build_candidate_sets(by_set.unpack(packets), settings)

    shingle_packets = docs.select("text").mapInArrow(emit_postings, PACKET)
    set_packets = by_shingle.grouped(shingle_packets).applyInArrow(
        count_shingles, PACKET
    )
    candidates = materialize(
        by_set.grouped(set_packets).applyInArrow(build_sets, CANDIDATE_SET)
    )
    documents = summary.where(col("n_shingles").isNotNull()).drop("shingle", "holders")
    return documents, candidates
