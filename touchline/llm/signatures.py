"""Compute shingle sets and their PartEnum signatures for batches of texts.

PartEnum is from Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    GOLDEN_RATIO_64,
    list_sums,
    mix,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mark_run_starts,
)
from touchline.llm.texts import TextBuffer

_NUM_PARTS = 3
_SUBSETS = tuple(combinations(range(_NUM_PARTS), _NUM_PARTS - 1))


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit hashes, concatenated into a flat array."""

    members: np.ndarray
    sizes: np.ndarray


class KeyLists(NamedTuple):
    """Lists of 64-bit keys, concatenated into a flat array. Other fields have one value per list.

    Each list belongs to the set at index ``row``. Any similar set has a list that is missing at
    most ``may_lack`` of this list's keys, and ``may_lack`` is less than ``size``.
    """

    keys: np.ndarray
    size: np.ndarray
    row: np.ndarray
    may_lack: np.ndarray

    def rarest_shared(
        self, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply prefix filtering and return the index, row and rank of each candidate key.

        The rarest key two lists share is preceded only by keys missing from the other list.
        Boilerplate keys rank last and are dropped, as are lists with too many unique keys.
        """
        num_unique = list_sums((counts == 1).astype(np.int32), self.size)
        can_match = num_unique <= self.may_lack
        key_idx = np.flatnonzero((counts > 1) & np.repeat(can_match, self.size))
        num_shared = (self.size - num_unique) * can_match
        list_idx = parent_indices(num_shared)
        ranks = concat_ranges(num_unique, num_shared)
        key_idx = key_idx[np.lexsort((self.keys[key_idx], counts[key_idx], list_idx))]
        in_prefix = ranks <= self.may_lack[list_idx]
        return key_idx[in_prefix], self.row[list_idx[in_prefix]], ranks[in_prefix]


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``threshold`` over shingles of ``shingle_words`` words."""

    threshold: Fraction
    shingle_words: int

    @classmethod
    def of(cls, threshold: float, shingle_words: int) -> "Similarity":
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and a shingle must have words"
            )
        return cls(Fraction(threshold).limit_denominator(10_000), shingle_words)

    def sets(self, column: pa.Array) -> ShingleSets:
        """Hash each text's distinct shingles. A text with too few words is a single shingle."""
        texts = TextBuffer(pc.ascii_lower(column))
        words = texts.words()
        padded_offsets = sizes_to_offsets(words.counts + self.shingle_words)
        padded_hashes = np.zeros(padded_offsets[-1] + self.shingle_words, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = texts.hashes(
            words.starts, words.ends
        )
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(self.shingle_words):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]

        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = mix(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
        offsets = sizes_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_run_start = mark_run_starts(shingles, parent_indices(counts))
        return ShingleSets(
            shingles[is_run_start], list_sums(is_run_start.astype(np.int64), counts)
        )

    def holds(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a mask of the text pairs that meet the similarity threshold."""
        left_sets = self.sets(left)
        right_sets = self.sets(right)
        shingle_lists = (
            np.split(side.members, sizes_to_offsets(side.sizes)[1:-1])
            for side in (left_sets, right_sets)
        )
        overlaps = np.array(
            [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(*shingle_lists)
            ]
        )
        union_sizes = left_sets.sizes + right_sets.sizes - overlaps
        return (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def signatures(self, sets: ShingleSets) -> KeyLists:
        """Compute each set's signatures for its size band and that of its largest possible match.

        Sets must be non-empty. Each band partitions the hash space into groups of three parts.
        Similar sets differ in fewer than twice as many shingles as there are groups, so in some
        group they differ in at most one part. Each pair of parts in a group forms a signature, so
        similar sets share at least one signature.
        """
        upper_bounds = self._band_tops()
        max_match_size = (
            sets.sizes * self.threshold.denominator // self.threshold.numerator
        )
        first_band = np.searchsorted(upper_bounds, sets.sizes)
        num_bands = np.searchsorted(upper_bounds, max_match_size) - first_band + 1
        row = parent_indices(num_bands)
        band = concat_ranges(first_band, num_bands)
        size = sets.sizes[row]
        upper_bound = upper_bounds[band]
        # Use a third more groups than the guarantee requires, to leave spare signatures.
        num_groups = 2 * self._max_difference(upper_bound, upper_bound) // 3 + 1

        members = sets.members[concat_ranges(sizes_to_offsets(sets.sizes)[row], size)]
        part_offsets = sizes_to_offsets(num_groups * _NUM_PARTS)
        part_idx = (members >> 33).view(np.int64) * np.repeat(
            num_groups * _NUM_PARTS, size
        ) >> 31
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(part_hashes, part_idx + np.repeat(part_offsets[:-1], size), members)
        part_hashes = part_hashes.reshape(-1, _NUM_PARTS)
        keys = mix(concat_ranges(band << 40, num_groups * len(_SUBSETS))).reshape(
            -1, len(_SUBSETS)
        )
        for subset_idx, subset in enumerate(_SUBSETS):
            for part in subset:
                keys[:, subset_idx] += part_hashes[:, part]

        # A group's first difference changes all but one signature; a second can change the last.
        max_diffs = self._max_difference(
            size, np.minimum(upper_bound, max_match_size[row])
        )
        affected_groups = np.minimum(max_diffs, num_groups)
        max_missing = (
            affected_groups * (len(_SUBSETS) - 1) + max_diffs - affected_groups
        )
        return KeyLists(mix(keys.ravel()), num_groups * len(_SUBSETS), row, max_missing)

    def shingle_keys(self, sets: ShingleSets) -> KeyLists:
        """Use the shingles themselves as keys."""
        max_distance = 1 - self.threshold
        max_missing = sets.sizes * max_distance.numerator // max_distance.denominator
        return KeyLists(
            sets.members, sets.sizes, np.arange(len(sets.sizes)), max_missing
        )

    def _max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (size + other_size) * ratio.numerator // ratio.denominator

    def _band_tops(self) -> np.ndarray:
        """Return each size band's upper bound. Similar sets fall in the same or adjacent bands."""
        numerator, denominator = max(
            1 / self.threshold, Fraction(9, 8)
        ).as_integer_ratio()
        upper_bounds = [1]
        while upper_bounds[-1] * denominator < 2**32 * numerator:
            upper_bounds.append((upper_bounds[-1] + 1) * numerator // denominator)
        return np.array(upper_bounds)
