"""Candidate pair filtering and verification within a tile, a bounded group of shingle sets.

Python integers are used as bitsets over the tile's rows or shingles.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa

from postlake.llm.arrays import from_list_array, splitmix64
from postlake.llm.jaccard_sets import JoinSettings


def _to_bitset(members: np.ndarray) -> int:
    flags = np.zeros(members.max() + 1, bool)
    flags[members] = True
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _members(bits: int) -> Iterator[int]:
    while bits:
        yield (member := bits.bit_length() - 1)
        bits ^= 1 << member


class Tile:
    """In-memory Jaccard self-join over rows with ``n_shingles`` and ``shared`` columns."""

    def __init__(self, rows: pa.Table, settings: JoinSettings):
        self._settings = settings
        self._shingles, bounds = from_list_array(rows["shared"].combine_chunks())
        self._spans = list(pairwise(bounds.tolist()))
        sizes = rows["n_shingles"].to_numpy()
        self._sizes = sizes.tolist()
        # Unshared shingles sort first in every ordering and account for the rest of each prefix.
        self._prefix_lengths = (
            np.diff(bounds) - settings.least_overlap(sizes) + 1
        ).tolist()
        codes = np.unique(self._shingles, return_inverse=True)[1]
        self._contents = [_to_bitset(codes[start:end]) for start, end in self._spans]

    def _prefixes(self) -> Iterator[list[np.ndarray]]:
        """Yield all sets' prefixes per ordering: ascending frequency, then successive rehashes."""
        prefix_specs = list(zip(self._spans, self._prefix_lengths))
        ranks = self._shingles.view(np.uint64)
        yield [ranks[start : start + length] for (start, _), length in prefix_specs]
        for _ in range(1, self._settings.n_orders):
            ranks = splitmix64(ranks)
            yield [
                np.sort(ranks[start:end])[:length]
                for (start, end), length in prefix_specs
            ]

    def candidates(self) -> list[int]:
        """Return, for each row, a bitset of the earlier rows that pass every prefix filter."""
        masks = [(1 << row) - 1 for row in range(len(self._sizes))]
        for arrays in self._prefixes():
            prefixes = [prefix.tolist() for prefix in arrays]
            inverted_index: dict[int, int] = defaultdict(int)
            for row, prefix in enumerate(prefixes):
                bit = 1 << row
                for shingle in prefix:
                    inverted_index[shingle] |= bit
            for row, prefix in enumerate(prefixes):
                if masks[row]:
                    masks[row] &= reduce(or_, map(inverted_index.get, prefix))
        return masks

    def _verify(self, row: int, other: int) -> tuple[int, int] | None:
        """Return the intersection and union sizes, or None if the pair is below the threshold."""
        overlap = (self._contents[row] & self._contents[other]).bit_count()
        union = self._sizes[row] + self._sizes[other] - overlap
        return (
            (overlap, union)
            if 100 * overlap >= self._settings.percent * union
            else None
        )

    def links(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield each row pair that meets the threshold, with its intersection and union sizes."""
        for row, candidates in enumerate(self.candidates()):
            for other in _members(candidates):
                if sizes := self._verify(row, other):
                    yield row, other, *sizes

    def merge_labels(self, labels: list[int]) -> dict[int, int]:
        """Map each label to the minimum in its connected component, omitting unchanged labels.

        Rows with the same label are treated as connected. Connected pairs skip verification,
        so a tile of near-duplicates needs about one comparison per row.
        """
        rows_by_label: dict[int, int] = defaultdict(int)
        for row, label in enumerate(labels):
            rows_by_label[label] |= 1 << row
        current_labels = list(labels)
        for row, candidates in enumerate(self.candidates()):
            while candidates := candidates & ~rows_by_label[current_labels[row]]:
                other = candidates.bit_length() - 1
                candidates ^= 1 << other
                if self._verify(row, other):
                    smaller, larger = sorted(
                        (current_labels[row], current_labels[other])
                    )
                    for member in _members(rows_by_label[larger]):
                        current_labels[member] = smaller
                    rows_by_label[smaller] |= rows_by_label.pop(larger)
        return {old: new for old, new in zip(labels, current_labels) if old != new}
