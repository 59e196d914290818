"""Sharded storage for n-gram counts, as sorted hash arrays that workers memory-map.

A key packs the context hash into its high bits and the last word's id into its low bits, so n-grams
with the same context are adjacent. Each key points to an *entry*: its count and the context
statistics needed for smoothing. Few entries are distinct, so each shard deduplicates them and most
n-grams take ten bytes. A single binary search finds an n-gram's entry or, for an unseen n-gram,
that of an adjacent key with the same context.
"""

import hashlib
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

from postlake.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    factorize_rows,
    search_sorted_keys,
    splitmix64,
    downcast_unsigned,
    sequence_indices,
    places,
    runs,
)
from postlake.llm.words import split_words
from postlake.objectstore import ObjectStore

# Reserved token ids. Word ids start at FIRST_WORD, roughly in descending order of frequency.
START, UNKNOWN, FIRST_WORD = range(3)
VOCABULARY = "vocabulary"

_END_HASH = 0
_ENTRY_FIELDS = 5
# Linux allows 65,530 memory mappings per process by default.
_MAX_MAPPED_SHARDS = 50_000


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, with an end token appended to each text, and the per-text bounds."""
    words = split_words(texts)
    hashes = np.insert(words.hashes(), words.bounds[1:], _END_HASH)
    return hashes, lengths_to_bounds(np.diff(words.bounds) + 1)


def build_ngrams(ids: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, one per column, left-padded with the start token."""
    ngrams = np.full((order, len(ids)), START, np.uint64)
    positions = places(np.diff(bounds))
    for lag in range(order):
        np.copyto(ngrams[-1 - lag], np.roll(ids, lag), where=positions >= lag)
    return ngrams


def hash_columns(ids: np.ndarray) -> np.ndarray:
    """Hash each column of a matrix of word ids."""
    hashes = np.zeros(ids.shape[1], np.uint64)
    for row in ids:
        hashes = splitmix64(hashes + row)
    return hashes


class ShardFiles:
    """Per-task access to a model's shard files. Each file stores a few arrays as one Arrow row.

    Shards on a mounted filesystem are memory-mapped in place. Remote shards are first downloaded
    to the executor's working directory, where all of its workers share one copy.
    """

    def __init__(self, root: str):
        self._root = root
        self._store = ObjectStore(root)
        self._mapped: dict[str, list[np.ndarray]] = {}

    def save(self, table: str, shard: int, *arrays: np.ndarray) -> None:
        """Write a shard atomically. Task retries are idempotent, as they write the same bytes."""
        columns = [
            to_list_array(array, lengths_to_bounds([len(array)])) for array in arrays
        ]
        row = pa.record_batch(columns, names=[str(i) for i in range(len(columns))])
        self._store.write(
            f"{table}/{shard:08d}", [row.schema.serialize(), row.serialize()]
        )

    def load(self, table: str, shard: int) -> list[np.ndarray]:
        """Return a shard's arrays, caching the memory mapping.

        Every batch slice scans the shards in the same order, so evicting the oldest mapping would
        always drop the next one needed. Instead, a full cache stops accepting new entries.
        """
        key = f"{table}/{shard:08d}"
        arrays = self._mapped.get(key) or self._map(key)
        if len(self._mapped) < _MAX_MAPPED_SHARDS:
            self._mapped[key] = arrays
        return arrays

    def _map(self, key: str) -> list[np.ndarray]:
        # Unlike NumPy's, Arrow's memory mapping stays valid after its file handle is closed.
        with pa.memory_map(
            self._store.mounted_path(key) or self._download(key)
        ) as file:
            row = pa.ipc.open_stream(file).read_next_batch()
        return [column.values.to_numpy() for column in row.columns]

    def _download(self, key: str) -> str:
        root_hash = hashlib.sha256(self._root.encode()).hexdigest()
        local_cache = ObjectStore(
            f"file:{os.path.abspath(SparkFiles.getRootDirectory())}/{root_hash}"
        )
        if not local_cache.info(key).is_file:
            local_cache.write(key, self._store.chunks(key))
        return local_cache.mounted_path(key)


class _LookupKeys:
    """Deduplicated lookup ``keys`` and their ``shards``, sorted by shard and then by key.

    ``sources`` holds one input position for each distinct key. ``numbers`` is the inverse index,
    mapping every input position to its distinct key.
    """

    def __init__(self, keys: np.ndarray, shards: np.ndarray):
        sort_indices = np.argsort(keys)
        shards = downcast_unsigned(shards)
        sort_indices = sort_indices[np.argsort(shards[sort_indices], kind="stable")]
        keys, shards = keys[sort_indices], shards[sort_indices]
        bounds = runs(keys, shards)
        self.keys, self.shards, self.sources = (
            array[bounds[:-1]] for array in (keys, shards, sort_indices)
        )
        self.numbers = np.empty(len(sort_indices), np.int64)
        self.numbers[sort_indices] = sequence_indices(bounds)

    def by_shard(self) -> Iterator[tuple[int, slice]]:
        """Yield each shard id with its slice of ``keys``."""
        for start, end in pairwise(runs(self.shards).tolist()):
            yield int(self.shards[start]), slice(start, end)


def _look_up(
    files: ShardFiles, table: str, n_shards: int, keys: np.ndarray, n_values: int
) -> np.ndarray:
    """Look up values by hash in a sharded, sorted table, returning zeros for missing keys."""
    probes = _LookupKeys(keys, keys % np.uint64(n_shards))
    results = np.zeros((n_values, len(probes.keys)), np.uint64)
    for shard, key_slice in probes.by_shard():
        stored_keys, *columns = files.load(table, shard)
        found, positions = search_sorted_keys(stored_keys, probes.keys[key_slice])
        for result, column in zip(results, columns):
            result[key_slice][found] = column[positions]
    return results.take(probes.numbers, axis=1)


@dataclass(frozen=True)
class Vocabulary:
    """The training vocabulary, stored as a table mapping token hash to count and id."""

    n_shards: int
    n_tokens: int
    n_distinct: int
    id_bits: int
    # Words with this id or higher are too rare for their successors to overload a shard.
    first_rare_id: int

    def look_up(
        self, files: ShardFiles, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and the id of each token."""
        counts, ids = _look_up(files, VOCABULARY, self.n_shards, hashes, 2)
        return counts, np.maximum(ids, np.uint64(UNKNOWN))


def _deduplicate_entries(
    counts: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct entries and each n-gram's index into them.

    ``bounds`` groups the n-grams by context. An entry holds the n-gram's count, the numbers of its
    context's successors with counts 1, 2 and 3+, and the total count of those successors.
    """
    context_indices = sequence_indices(bounds)
    context_stats = [
        np.diff(lengths_to_bounds(values)[bounds])
        for values in (counts == 1, counts == 2, counts > 2, counts)
    ]
    entry_indices = factorize_rows(
        factorize_rows(*context_stats)[context_indices], counts
    )
    source_indices = np.empty(entry_indices.max(initial=-1) + 1, np.int64)
    source_indices[entry_indices] = np.arange(len(counts))
    fields = [
        counts[source_indices],
        *(stat[context_indices[source_indices]] for stat in context_stats),
    ]
    return downcast_unsigned(np.column_stack(fields)), downcast_unsigned(entry_indices)


@dataclass(frozen=True)
class NgramTable:
    """A sharded table of the n-grams of one order.

    N-grams are partitioned by context, except for *hot* contexts, which contain only frequent words.
    Those are spread across all shards to avoid skew, with statistics aggregated in a separate table.
    """

    vocabulary: Vocabulary
    order: int
    n_shards: int
    n_context_shards: int = 1

    @property
    def name(self) -> str:
        """The directory name for the n-gram shards."""
        return f"{self.order}-grams"

    @property
    def contexts_name(self) -> str:
        """The directory name for the hot-context statistics."""
        return f"{self.order}-gram-contexts"

    def is_spread(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams whose context is hot and therefore spread across shards."""
        return (ngrams[:-1] < self.vocabulary.first_rare_id).all(axis=0)

    def locate(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context hash, key and shard id of each n-gram."""
        contexts = hash_columns(ngrams[:-1])
        keys = (contexts << np.uint64(self.vocabulary.id_bits)) | ngrams[-1]
        shards = splitmix64(
            np.where(self.is_spread(ngrams), keys, contexts)
        ) % np.uint64(self.n_shards)
        return contexts, keys, shards

    def save(
        self, files: ShardFiles, shard: int, keys: np.ndarray, counts: np.ndarray
    ) -> None:
        """Write a shard's sorted, distinct keys and their entries, dropping zero-count keys."""
        keys = keys[counts > 0]
        counts = counts[counts > 0].view(np.int64)
        entries, entry_indices = _deduplicate_entries(
            counts, runs(keys >> np.uint64(self.vocabulary.id_bits))
        )
        files.save(self.name, shard, keys, entries.ravel(), entry_indices)

    def weights(
        self, files: ShardFiles, ngrams: np.ndarray, discounts: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability and its context's backoff weight.

        ``discounts`` apply to counts of 1, 2 and 3+. An unseen context has a backoff weight of 1.
        """
        contexts, keys, shards = self.locate(ngrams)
        probes = _LookupKeys(keys, shards)
        entries = np.zeros((_ENTRY_FIELDS, len(probes.keys)), np.int64)
        for shard, key_slice in probes.by_shard():
            entries[:, key_slice] = self._search(
                files.load(self.name, shard), probes.keys[key_slice]
            )

        hot_indices = np.flatnonzero(self.is_spread(ngrams)[probes.sources])
        entries[1:, hot_indices] = _look_up(
            files,
            self.contexts_name,
            self.n_context_shards,
            contexts[probes.sources[hot_indices]],
            4,
        )
        counts, *successor_counts, totals = entries
        denominators = np.maximum(totals, 1)
        backoff_weights = (
            sum(map(np.multiply, discounts, successor_counts)) + (totals == 0)
        ) / denominators
        discounted_probs = (
            counts - np.array([0, *discounts])[np.minimum(counts, 3)]
        ) / denominators
        return discounted_probs[probes.numbers], backoff_weights[probes.numbers]

    def _search(self, shard_arrays: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
        """Return each key's entry as a column, with zeros for unseen n-grams and contexts."""
        stored_keys, entries, entry_indices = shard_arrays
        if not len(stored_keys):
            return np.zeros((_ENTRY_FIELDS, len(keys)), np.int64)
        word_id_mask = np.uint64((1 << self.vocabulary.id_bits) - 1)
        positions = np.searchsorted(stored_keys, keys)
        # An unseen word may sort after all successors of its context, so try the previous key.
        positions -= (stored_keys.take(positions, mode="clip") ^ keys) > word_id_mask
        differing_bits = stored_keys.take(positions, mode="clip") ^ keys
        matched_entries = entries.reshape(-1, _ENTRY_FIELDS).take(
            entry_indices.take(positions, mode="clip"), axis=0
        )
        matched_entries[differing_bits > word_id_mask] = 0
        matched_entries[differing_bits > 0, 0] = 0
        return matched_entries.T
