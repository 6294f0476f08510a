"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets always share signatures, dissimilar ones rarely.

Two sets that meet a Jaccard threshold have a bounded Hamming distance. The element domain is hashed into
partitions, each split into parts, and a signature is the set's projection onto a subset of one partition's parts.
All leave-one-out subsets are enumerated, so it takes two differing elements to change every signature of a
partition, and there are more partitions than the allowed distance can fully change. The partitioning depends on a
size band, which spans consecutive powers of two. A pair is matched in the band of its larger set.

Partitions are over-provisioned, so a set need not emit all its signatures. It emits those with the most elements,
which are least likely to be empty or boilerplate, until the allowed distance cannot change them all. Every set uses
the same ordering, so an unchanged signature in the prefix that ends first is also emitted by the other set.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

PARTS = 3
SPARE_PARTITIONS = 1.15

# Require one extra matching signature per this many elements, so a shared quotation alone is rarely enough.
ELEMENTS_PER_MATCH = 48

# Arbitrary odd multiplier that keeps identical contents in different subsets or bands from colliding.
_POSITION_SALT = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets of 64-bit hashes whose Jaccard similarity is at least ``threshold``."""

    threshold: Fraction

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return a set's signatures for its own size band and the bands of any larger sets it could match."""
        size = len(elements)
        if not size:
            return elements
        max_match_size = size * self.threshold.denominator // self.threshold.numerator
        bands = range(size.bit_length(), max_match_size.bit_length() + 1)
        return np.concatenate(
            [
                self._band_signatures(elements, 2**band - 1, max_match_size)
                for band in bands
            ]
        )

    @staticmethod
    def matches_needed(size: int) -> int:
        """Return the minimum number of signatures that a set of this size shares with any similar set."""
        return 1 + 2 ** size.bit_length() // ELEMENTS_PER_MATCH

    def _max_differences(self, combined_size: int) -> int:
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def _band_signatures(
        self, elements: np.ndarray, band_max_size: int, max_match_size: int
    ) -> np.ndarray:
        min_matches = self.matches_needed(band_max_size)
        num_partitions = math.ceil(
            (self._max_differences(2 * band_max_size) + min_matches)
            / 2
            * SPARE_PARTITIONS
        )
        num_buckets = PARTS * num_partitions
        bucket_ids = elements % num_buckets
        counts = np.bincount(bucket_ids, minlength=num_buckets).reshape(
            PARTS, num_partitions
        )
        sums = np.zeros((PARTS, num_partitions), np.int64)
        np.add.at(sums.ravel(), bucket_ids, elements)

        # From here on, row i represents the subsets that exclude part i.
        subset_hashes = sums.sum(axis=0) - sums
        subset_sizes = counts.sum(axis=0) - counts
        sort_keys = (
            np.arange(num_buckets).reshape(PARTS, num_partitions)
            - subset_sizes * num_buckets
        )

        # Changing a partition's first emitted signature takes one differing element; its last takes a second.
        boundary_keys = np.concatenate([sort_keys.min(axis=0), sort_keys.max(axis=0)])
        cutoff_idx = (
            self._max_differences(len(elements) + min(max_match_size, band_max_size))
            + min_matches
            - 1
        )
        selected = np.flatnonzero(
            sort_keys <= np.partition(boundary_keys, cutoff_idx)[cutoff_idx]
        )
        return (
            subset_hashes.ravel()[selected]
            + (selected << 6 | band_max_size.bit_length()) * _POSITION_SALT
        )
