"""Vectorized 64-bit hashing of words and word n-grams, computed directly on the bytes of a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of the UTF-8 bytes that form words: all non-whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NOT_BLANK = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per text, stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Ragged":
        """Build a ragged array from an Arrow list array that has no nulls."""
        offsets = list_array.offsets.to_numpy()
        return cls(list_array.flatten().to_numpy(), offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def rows(self) -> list[np.ndarray]:
        """Return each row as a view of ``values``."""
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        ordered = Ragged(self.values.copy(), self.bounds)
        for row in ordered.rows():
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_first[self.bounds] = True
        return ordered.where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def text_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of non-null texts, each with a trailing space so that no word spans two texts."""
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    _, offsets, data = padded.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(padded) + 1)
    return Ragged(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


class Words:
    """Texts tokenized into runs of word bytes, with A-Z lower-cased."""

    def __init__(self, texts: Ragged, word_bytes: np.ndarray = NOT_BLANK):
        is_word_byte = word_bytes.take(texts.values)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.lengths = Ragged(
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(boundaries[::2], texts.bounds),
        )
        self._firsts = np.cumsum(self.lengths.values) - self.lengths.values

        # A word's hash sums one pseudorandom value per (position, byte), so cumulative sums give any prefix's hash.
        lowercased = _LOWER_CASE.take(texts.values[is_word_byte])
        positions = np.arange(len(lowercased)) - np.repeat(
            self._firsts, self.lengths.values
        )
        self._sums = np.zeros(len(lowercased) + 1, np.int64)
        np.cumsum(mix64(positions << 8 | lowercased), out=self._sums[1:])

    def hashes(self, stem_bytes: int | None = None) -> Ragged:
        """Return the hash of each word in order, using only its first ``stem_bytes`` bytes if given."""
        lengths = (
            self.lengths.values
            if stem_bytes is None
            else np.minimum(self.lengths.values, stem_bytes)
        )
        return Ragged(
            mix64(self._sums[self._firsts + lengths] - self._sums[self._firsts]),
            self.lengths.bounds,
        )


def ngrams(words: Ragged, n: int) -> Ragged:
    """Hash each word n-gram. A text with at least one but fewer than ``n`` words yields one hash of all its words."""
    num_words = len(words.values)
    remaining = np.repeat(words.bounds[1:], words.sizes) - np.arange(num_words)
    padded = np.pad(words.values, (0, n))
    hashes = np.zeros(num_words, np.int64)
    for offset in range(n):
        hashes = mix64(
            hashes + padded[offset : offset + num_words] * (remaining > offset)
        )
    return Ragged(hashes, words.bounds).where(
        remaining >= np.repeat(np.minimum(words.sizes, n), words.sizes)
    )
