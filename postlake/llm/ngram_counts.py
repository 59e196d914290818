"""Distributed n-gram counting, with one shuffle per model table.

Each task pre-aggregates its records before the shuffle. Each shuffle bucket becomes one shard, so
the shard count grows with the corpus while task memory stays bounded. No n-grams are pruned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length

from postlake.llm.arrays import runs, segmented_sum
from postlake.llm.batches import slice_batches, to_table
from postlake.llm.ngram_store import (
    FIRST_WORD,
    START,
    VOCABULARY,
    NgramTable,
    ShardFiles,
    Vocabulary,
    hash_columns,
    build_ngrams,
    hash_tokens,
)
from postlake.llm.packets import PACKET, PacketPartitioner
from postlake.schemas import INT, LONG, extend_schema, record
from postlake.workspace import LatestResult

# After aggregating words within a batch slice, prose yields about one record per 30 bytes.
_TEXT_BYTES_PER_RECORD = 24
# A word is frequent if its successors could fill this fraction of a shard.
_FREQUENT_SHARE = 1 / 8

_VOCABULARY_SHARD = record(n_tokens=LONG, n_distinct=LONG, n_frequent=LONG)
# Counting a shard yields three kinds of rows: packets of next-lower-order n-grams, packets of
# hot-context statistics, and counts of counts (``n_records`` n-grams have the count ``bucket``).
_SHORTER, _CONTEXTS, _FREQUENCIES = range(3)
_OUTPUT = extend_schema(PACKET, kind=INT)


def _sum_by_hash(records: np.ndarray) -> np.ndarray:
    """Sort and group records by their first field, summing the remaining fields."""
    records = records.take(np.argsort(records[0]), axis=1)
    bounds = runs(records[0])
    return np.stack(
        [
            records[0, bounds[:-1]],
            *(segmented_sum(field, bounds) for field in records[1:]),
        ]
    )


def count_vocabulary(texts: DataFrame, root: str, shard_size: int) -> Vocabulary:
    """Count the tokens in ``text`` and assign their ids.

    Each shard ranks its own words by frequency, and ids are interleaved across shards. This gives
    frequent words small ids, which compress well, without a global sort.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitioner = PacketPartitioner(
        n_bytes // (_TEXT_BYTES_PER_RECORD * shard_size) + 1, n_fields=2
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((2, 0), np.uint64)
        for batch in slice_batches(batches):
            if partial_counts.shape[1] > shard_size // 4:
                yield from partitioner.pack(
                    partitioner.bucket_of(partial_counts[0]), partial_counts
                ).to_batches()
                partial_counts = partial_counts[:, :0]
            hashes, counts = np.unique(
                hash_tokens(batch["text"])[0], return_counts=True
            )
            partial_counts = _sum_by_hash(
                np.hstack([partial_counts, [hashes, counts.view(np.uint64)]])
            )
        yield from partitioner.pack(
            partitioner.bucket_of(partial_counts[0]), partial_counts
        ).to_batches()

    def write_shard(packets: pa.Table) -> pa.Table:
        shard = packets["bucket"][0].as_py()
        hashes, counts = _sum_by_hash(partitioner.unpack(packets))
        counts = counts.view(np.int64)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = FIRST_WORD + ranks * partitioner.n_buckets + shard
        ShardFiles(root).save(VOCABULARY, shard, hashes, counts, ids)
        n_frequent = (counts > _FREQUENT_SHARE * shard_size).sum()
        return to_table(_VOCABULARY_SHARD, [counts.sum()], [len(counts)], [n_frequent])

    shard_stats = partitioner.grouped(
        texts.mapInArrow(emit_partial_counts, PACKET)
    ).applyInArrow(write_shard, _VOCABULARY_SHARD)
    n_tokens, n_distinct, max_distinct, max_frequent = shard_stats.agg(
        F.sum("n_tokens"), F.sum("n_distinct"), F.max("n_distinct"), F.max("n_frequent")
    ).first()
    return Vocabulary(
        partitioner.n_buckets,
        n_tokens,
        n_distinct,
        id_bits=(FIRST_WORD + max_distinct * partitioner.n_buckets).bit_length(),
        first_rare_id=FIRST_WORD + max_frequent * partitioner.n_buckets,
    )


def _ngram_partitioner(table: NgramTable) -> PacketPartitioner:
    return PacketPartitioner(table.n_shards, table.order + 1, small_values=True)


def _context_partitioner(table: NgramTable) -> PacketPartitioner:
    return PacketPartitioner(table.n_context_shards, n_fields=5, small_values=True)


def _pack(table: NgramTable, ngrams: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pre-aggregate counts by n-gram and pack them by destination shard."""
    shift = np.uint64(32)
    sort_indices = np.argsort(
        (ngrams[0] << shift) | (hash_columns(ngrams[1:]) >> shift)
    )
    ngrams = ngrams.take(sort_indices, axis=1)
    bounds = runs(*ngrams)
    ngrams = ngrams.take(bounds[:-1], axis=1)
    records = np.vstack([ngrams, segmented_sum(counts[sort_indices], bounds)])
    return _ngram_partitioner(table).pack(table.locate(ngrams)[2], records)


def _emit_highest_order_ngrams(
    texts: DataFrame, root: str, table: NgramTable
) -> DataFrame:
    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        files = ShardFiles(root)
        for batch in slice_batches(batches):
            hashes, bounds = hash_tokens(batch["text"])
            _, ids = table.vocabulary.look_up(files, hashes)
            ngrams = build_ngrams(ids, bounds, table.order)
            yield from _pack(table, ngrams, np.ones_like(ids)).to_batches()

    return texts.mapInArrow(emit_partial_counts, PACKET)


def _count_shard(
    packets: pa.Table,
    root: str,
    table: NgramTable,
    lower_order_table: NgramTable | None,
) -> Iterator[tuple[int, pa.Table]]:
    """Aggregate and write one shard, yielding (kind, rows) for each kind of output."""
    records = _ngram_partitioner(table).unpack(packets)
    contexts, keys, _ = table.locate(records[:-1])
    sort_indices = np.argsort(keys)
    bounds = runs(keys[sort_indices])
    counts = segmented_sum(records[-1, sort_indices], bounds)
    first_indices = sort_indices[bounds[:-1]]
    ngrams = records[:-1].take(first_indices, axis=1)
    contexts = contexts[first_indices]
    keys = keys[first_indices]
    del records, sort_indices, bounds, first_indices
    is_hot = table.is_spread(ngrams)
    contexts = contexts[is_hot]

    if lower_order_table:
        # Lower-order n-grams use continuation counts (the number of distinct preceding words).
        # An n-gram at the start of a text has no preceding word, so it uses its raw count instead.
        starts_text = ngrams[1] == START
        yield _SHORTER, _pack(
            lower_order_table, ngrams[1:], np.where(starts_text, counts, np.uint64(1))
        )
        counts[starts_text] = 0
    del ngrams
    table.save(ShardFiles(root), packets["bucket"][0].as_py(), keys, counts)

    hot_counts = counts[is_hot]
    context_stats = [
        contexts,
        hot_counts == 1,
        hot_counts == 2,
        hot_counts > 2,
        hot_counts,
    ]
    context_stats = _sum_by_hash(np.stack(context_stats))
    partitioner = _context_partitioner(table)
    yield _CONTEXTS, partitioner.pack(
        partitioner.bucket_of(context_stats[0]), context_stats
    )

    count_values = [1, 2, 3, 4]
    yield _FREQUENCIES, to_table(
        PACKET, count_values, [(counts == n).sum() for n in count_values], [None] * 4
    )


def _count_shards(
    packets: DataFrame,
    root: str,
    table: NgramTable,
    lower_order_table: NgramTable | None,
) -> DataFrame:
    def count_bucket(bucket: pa.Table) -> pa.Table:
        return pa.concat_tables(
            rows.append_column("kind", pa.array([kind] * len(rows), pa.int32()))
            for kind, rows in _count_shard(bucket, root, table, lower_order_table)
        )

    return (
        _ngram_partitioner(table).grouped(packets).applyInArrow(count_bucket, _OUTPUT)
    )


def _store_contexts(packets: DataFrame, root: str, table: NgramTable) -> None:
    partitioner = _context_partitioner(table)

    def write_shard(bucket: pa.Table) -> pa.Table:
        context_stats = _sum_by_hash(partitioner.unpack(bucket))
        ShardFiles(root).save(
            table.contexts_name, bucket["bucket"][0].as_py(), *context_stats
        )
        return bucket.slice(0, 0)

    partitioner.grouped(packets).applyInArrow(write_shard, PACKET).write.format(
        "noop"
    ).mode("append").save()


def count_ngrams(
    texts: DataFrame, root: str, vocabulary: Vocabulary, order: int, shard_size: int
) -> Iterator[tuple[NgramTable, list[int]]]:
    """Write the n-gram tables, from the highest order down to unigrams.

    Yields each table with its numbers of n-grams with counts 1 to 4. Only the highest order is
    read from the text; each lower order is derived from the one above it.
    """

    def plan_table(ngram_order: int) -> NgramTable:
        n_shards = vocabulary.n_tokens // shard_size + 1
        max_context_records = min(
            vocabulary.first_rare_id ** (ngram_order - 1) * n_shards,
            vocabulary.n_tokens,
        )
        return NgramTable(
            vocabulary, ngram_order, n_shards, max_context_records // shard_size + 1
        )

    table: NgramTable | None = plan_table(order)
    packets = _emit_highest_order_ngrams(texts, root, table)
    latest_result = LatestResult()
    kind = col("kind")
    frequency_exprs = {
        f"n{n}": expr(f"sum(if(kind = {_FREQUENCIES} AND bucket = {n}, n_records, 0))")
        for n in range(1, 5)
    }
    while table:
        lower_order_table = plan_table(table.order - 1) if table.order > 1 else None
        outputs, totals = latest_result.store(
            _count_shards(packets, root, table, lower_order_table), **frequency_exprs
        )
        _store_contexts(outputs.filter(kind == _CONTEXTS), root, table)
        yield table, [totals[name] for name in frequency_exprs]
        table = lower_order_table
        packets = outputs.filter(kind == _SHORTER)
