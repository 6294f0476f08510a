"""Byte-level BPE encoding and decoding, using an inverted index from symbol pairs to their positions.

Each task pre-tokenizes its texts into pieces and concatenates the distinct pieces into one linked list of symbols.
Merges are applied in ascending rank order, each at all of its positions at once, and the resulting pairs are added
to the index. Unused ranks therefore cost nothing, and the cost of a word is independent of its frequency. Each
partition is indexed a few megabytes at a time, which bounds memory without affecting the result.
"""

import heapq
import json
import sys
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import BATCH_BYTES, with_computed_columns
from feedlens.llm.columns import text_or_empty
from feedlens.llm.words import Ragged

# Pre-tokenization pattern for byte-level tokenizers. Merges never cross piece boundaries.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a vocabulary file; the rest map to characters starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)

_INDEXED_BYTES = 2 * BATCH_BYTES
_NONE = -1


def encode(docs: DataFrame, tokenizer: "ByteBpe", text_col: str = "text") -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without a shuffle.

    Special tokens are not inserted, but any that appear in the text are encoded as their IDs. Null or empty text
    yields an empty list. All rows are preserved, including duplicates, and an existing ``token_ids`` is overwritten.
    """
    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
        _INDEXED_BYTES,
    )


def decode(
    docs: DataFrame, tokenizer: "ByteBpe", token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token IDs, including special tokens, into a ``decoded`` column.

    A null list yields an empty string, null and unknown IDs are skipped, and invalid UTF-8 is replaced with
    U+FFFD. All rows are preserved, and an existing ``decoded`` is overwritten.
    """
    return with_computed_columns(
        docs,
        F.col(token_ids_col),
        lambda ids: [tokenizer.decode(ids)],
        "decoded string",
    )


def round_trip(
    docs: DataFrame, tokenizer: "ByteBpe", text_col: str = "text"
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one Python worker to avoid sending the IDs to a second one."""

    def encode_and_decode(texts: pa.Array) -> tuple:
        token_ids = tokenizer.encode(texts)
        return token_ids, tokenizer.decode(token_ids)

    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        encode_and_decode,
        "token_ids array<int>, decoded string",
        _INDEXED_BYTES,
    )


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, defined by its vocabulary, special tokens and merge rules.

    ``pair_keys`` holds the mergeable pairs in ascending order, ``pair_ranks`` their ranks, and ``merged_ids`` the
    token ID produced by each rank. ``newer_characters`` matches the letters and digits that the ``tokenizers``
    library does not yet classify as such.
    """

    token_bytes: pa.Array
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    newer_characters: str | None

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` for anything other than plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = config["model"]["vocab"]
        characters = _byte_characters()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        by_id = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        by_id |= {token_id: token.encode() for token, token_id in special_ids.items()}

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        triples = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left_ids, right_ids, merged_ids = np.array(triples, np.int32).T
        rank_by_id = np.full(max(by_id) + 1, _NONE)
        rank_by_id[merged_ids] = np.arange(len(merges))
        if (
            np.maximum(rank_by_id[left_ids], rank_by_id[right_ids])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                f"{path} has a merge that ranks before one that makes its parts"
            )
        keys = _pair_keys(left_ids, right_ids)
        return cls(
            token_bytes=pa.array(
                [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array(
                [vocabulary[character] for character in characters], np.int32
            ),
            special_ids=special_ids,
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged_ids=merged_ids,
            newer_characters=_newer_unicode_class(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        pieces, piece_indices = self._split(texts)
        tokens = self._encode_pieces(pieces).take(piece_indices.values)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(piece_indices.bounds), tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token IDs to a string."""
        offsets = np.cumulative_sum(
            token_ids.value_lengths().fill_null(0).to_numpy(), include_initial=True
        )
        ids = token_ids.flatten().fill_null(_NONE).to_numpy()
        valid = (
            Ragged(ids, offsets)
            .where((ids >= 0) & (ids < len(self.token_bytes)))
            .to_arrow()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                valid.offsets, self.token_bytes.take(valid.values)
            ),
            b"",
        )
        return [data.decode(errors="replace") for data in joined.to_pylist()]

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token IDs, or -1 if the pair has no merge rule."""
        keys = _pair_keys(left_ids, right_ids)
        indices = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NONE
        )

    def _piece_finders(self, texts: pa.Array) -> list[Callable[[str], list[str]]]:
        """Return a pre-tokenizer for each text.

        The pattern that excludes ``newer_characters`` is slow, so it is used only for texts that contain them.
        """
        find_fast = regex.compile(PIECE_PATTERN).findall
        if not self.newer_characters:
            return [find_fast] * len(texts)
        pattern = regex.sub(
            r"\\p\{[LN]\}",
            lambda match: f"[{match[0]}--{self.newer_characters}]",
            PIECE_PATTERN,
        )
        find_exact = regex.compile(pattern, regex.VERSION1).findall
        has_newer = pc.match_substring_regex(texts, self.newer_characters).to_pylist()
        return [find_exact if found else find_fast for found in has_newer]

    def _split(self, texts: pa.Array) -> tuple[list[str], Ragged]:
        """Pre-tokenize the texts, returning the distinct pieces and each text's indices into them."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            "(" + ("|".join(map(regex.escape, longest_first)) or "(?!)") + ")"
        )
        piece_to_index = defaultdict(count().__next__)
        indices, offsets = [], [0]
        for text, find_pieces in zip(texts.to_pylist(), self._piece_finders(texts)):
            for part in special_pattern.split(text):
                indices.extend(
                    map(
                        piece_to_index.__getitem__,
                        [part] if part in self.special_ids else find_pieces(part),
                    )
                )
            offsets.append(len(indices))
        return list(piece_to_index), Ragged(
            np.array(indices, np.int32), np.array(offsets)
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        # Use a one-byte placeholder for each special token; its ID is filled in below.
        piece_bytes = [
            b" " if piece in self.special_ids else piece.encode() for piece in pieces
        ]
        offsets = np.cumulative_sum(
            np.fromiter(map(len, piece_bytes), np.int64), include_initial=True
        )
        symbols = self.byte_ids.take(np.frombuffer(b"".join(piece_bytes), np.uint8))
        for token in self.special_ids.keys() & pieces:
            symbols[offsets[pieces.index(token)]] = self.special_ids[token]
        _PairIndex(self, symbols, offsets).merge_all()
        return Ragged(symbols, offsets).where(symbols != _NONE).to_arrow()


class _PairIndex:
    """An index from merge rank to pair positions, over pieces stored as doubly linked lists of symbols."""

    def __init__(self, vocabulary: ByteBpe, symbols: np.ndarray, offsets: np.ndarray):
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._before = self._after - 2
        self._after[offsets[1:] - 1] = self._before[offsets[:-1]] = _NONE
        self._rank_at = np.full(len(symbols), _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._add(np.flatnonzero(self._after != _NONE).astype(np.int32))

    def merge_all(self) -> None:
        """Apply all merges in place. Each merged symbol replaces the left symbol, and the right one is set to -1."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            left_pos = self._still_standing(
                rank, np.sort(np.concatenate(self._positions.pop(rank)))
            )
            if len(left_pos):
                self._merge(left_pos, self._vocabulary.merged_ids[rank])

    def _add(self, left_pos: np.ndarray) -> None:
        ranks = self._vocabulary.ranks(
            self._symbols[left_pos], self._symbols[self._after[left_pos]]
        )
        self._rank_at[left_pos] = ranks
        order = np.argsort(ranks)
        ranks, left_pos = ranks[order], left_pos[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(left_pos[start:end])

    def _still_standing(self, rank: int, left_pos: np.ndarray) -> np.ndarray:
        """Drop positions invalidated by earlier merges, and every second overlapping pair in a run such as ``aaaa``."""
        left_pos = left_pos[self._rank_at[left_pos] == rank]
        overlaps = self._after[left_pos[:-1]] == left_pos[1:]
        if not overlaps.any():
            return left_pos
        indices = np.arange(len(left_pos))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return left_pos[(indices - run_starts) % 2 == 0]

    def _merge(self, left_pos: np.ndarray, merged_id: int) -> None:
        right_pos = self._after[left_pos]
        next_pos = self._after[right_pos]
        has_next = next_pos != _NONE
        self._symbols[left_pos], self._symbols[right_pos] = merged_id, _NONE
        self._rank_at[left_pos] = self._rank_at[right_pos] = _NONE
        self._after[left_pos] = next_pos
        self._before[next_pos[has_next]] = left_pos[has_next]

        # When two merged symbols are adjacent, index their pair only once, from the first symbol.
        prev_pos = self._before[left_pos]
        prev_pos[1:][prev_pos[1:] == left_pos[:-1]] = _NONE
        self._add(np.concatenate([prev_pos[prev_pos != _NONE], left_pos[has_next]]))


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _newer_unicode_class() -> str | None:
    """Build a character class of letters and digits in the Unicode version of ``regex`` but not of ``tokenizers``."""
    # Import lazily so that executors, which receive the loaded vocabulary, do not need the package.
    from tokenizers import Regex, normalizers

    alphanumerics = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    newer_chars = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(
        alphanumerics
    )
    if not newer_chars:
        return None
    code_points = np.fromiter(map(ord, newer_chars), np.int32)
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


def _byte_characters() -> list[str]:
    substitutes = count(0x100)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(substitutes))
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    )
