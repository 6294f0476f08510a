"""Detect and redact credentials using known patterns and entropy analysis.

Entropy analysis slides a window over each long run of a single character class. The Shannon entropy is updated
incrementally from the counts of the incoming and outgoing characters, so each run is scanned in linear time.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedlens.llm.batches import with_computed_columns
from feedlens.llm.columns import text_or_empty


class SecretPattern(NamedTuple):
    """A regex whose last capture group is the secret, which must have at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A regex character class (without brackets) and the minimum entropy, in bits per character, to flag a window.

    If ``digits_suffice`` is false, a span must pass the randomness score check even if it mixes letters and digits.
    """

    kind: str
    characters: str
    window: int
    min_entropy: float
    digits_suffice: bool = True


# Values assigned to a credential keyword, cloud access key ids, and long hexadecimal keys.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", "([0-9a-f]{24,})", 24),
)

# Each threshold is about two standard deviations below the entropy of a truly random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 4.0),
    CharacterClass("entropy_lower", "a-z0-9", 20, 3.5),
    CharacterClass("entropy_upper", "A-Z0-9", 20, 3.5),
    # Identifiers such as ``readUtf8StringFromBlock`` also reach this threshold.
    CharacterClass("entropy_mixed", "A-Za-z0-9+/_-", 20, 3.7, digits_suffice=False),
)

# High-entropy false positives: UUIDs, integrity hashes, placeholders and sequential letters or digits.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefghij|0123456789",
)

# Approximate frequencies of a to z per 1,000 letters of English, German, French and Spanish.
_LETTER_FREQUENCIES = (
    83,
    15,
    33,
    45,
    143,
    14,
    18,
    31,
    70,
    4,
    6,
    45,
    27,
    76,
    62,
    19,
    6,
    67,
    74,
    68,
    41,
    12,
    11,
    2,
    8,
    5,
)
_LETTER_BITS = {
    letter: math.log2(1000 / 26 / freq)
    for letter, freq in zip(ascii_lowercase, _LETTER_FREQUENCIES)
}
# Transitions that are rare in words: lower to upper case, between a letter and a digit, and four consonants in a row.
_BREAKS = re.compile(
    "(?=[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]|(?i:[b-df-hj-np-tv-xz]{4}))"
)
_MIN_RANDOMNESS_SCORE = 8

_CANDIDATE_CHARACTERS = "A-Za-z0-9+/_-"
_SPANS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, value_start: long>>"
)


class Span(NamedTuple):
    """A finding's code point offsets, with ``end`` exclusive. The secret starts at ``value_start``, after any key name."""

    kind: str
    start: int
    end: int
    value_start: int


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window over ``text``, in bits per character."""
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for idx, incoming in enumerate(text):
        if idx >= window_size:
            outgoing = text[idx - window_size]
            total += terms[counts[outgoing] - 1] - terms[counts[outgoing]]
            counts[outgoing] -= 1
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        if idx >= window_size - 1:
            yield math.log2(window_size) - total / window_size


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules.

    Matches of known patterns are always reported. A high-entropy span is reported if it alternates between letters
    and digits more than once, unlike a word with a number attached, or if it has a high randomness score. In both
    cases it is skipped if the enclosing string matches a pattern in ``allow_list``.
    """

    forms: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def find_all(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans in each text, prefiltering the batch with one regex to skip texts that cannot match."""
        prefilter = "|".join(
            [
                *(rule.pattern for rule in self.forms),
                *(_run_pattern(char_class) for char_class in self.classes),
            ]
        )
        candidate_mask = pc.match_substring_regex(texts, prefilter).to_pylist()
        return [
            self.find(texts[idx].as_py()) if matched else []
            for idx, matched in enumerate(candidate_mask)
        ]

    def find(self, text: str) -> list[Span]:
        """Return the spans in ``text``, sorted by start offset and then by the order of ``forms`` and ``classes``."""
        spans = [
            Span(rule.kind, *match.span(), match.start(match.lastindex))
            for rule in self.forms
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= rule.min_length
        ]
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for span in self._random_spans(text):
            if 0 in covered[span.start : span.end]:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
        return sorted(spans, key=lambda span: span.start)

    def _random_spans(self, text: str) -> Iterator[Span]:
        min_window = min(
            (char_class.window for char_class in self.classes), default=len(text) + 1
        )
        for candidate in re.finditer(
            f"[{_CANDIDATE_CHARACTERS}]{{{min_window},}}", text
        ):
            if any(re.search(pattern, candidate[0]) for pattern in self.allow_list):
                continue
            for char_class in self.classes:
                for run in re.compile(_run_pattern(char_class)).finditer(
                    text, *candidate.span()
                ):
                    for start, end in _find_high_entropy_spans(run[0], char_class):
                        yield Span(
                            char_class.kind,
                            run.start() + start,
                            run.start() + end,
                            run.start() + start,
                        )


def scan_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column listing each text's findings as structs with the fields of :class:`Span`.

    Matches of the same pattern never overlap, but matches of different patterns may. A high-entropy span is omitted
    if earlier findings fully cover it. Null and empty texts get an empty array. All rows are preserved, including
    duplicates, and an existing ``secrets`` column is overwritten. No shuffle is required.
    """
    return with_computed_columns(
        docs, text_or_empty(text), lambda texts: [rules.find_all(texts)], _SPANS_SCHEMA
    )


def redact_secrets(
    docs: DataFrame,
    rules: SecretRules = SecretRules(),
    mask: str = "[SECRET]",
    text: str = "text",
) -> DataFrame:
    """Add a ``redacted`` column: the text with each secret replaced by ``mask``, or null if it has no secrets.

    Key names in assignments are left intact, and overlapping or adjacent findings share one mask. All rows are
    preserved, including duplicates, and an existing ``redacted`` column is overwritten.
    """

    def redact(texts: pa.Array) -> list[list[str | None]]:
        findings = zip(texts, rules.find_all(texts))
        return [
            [
                _mask_spans(original.as_py(), spans, mask) if spans else None
                for original, spans in findings
            ]
        ]

    return with_computed_columns(docs, text_or_empty(text), redact, "redacted string")


def _run_pattern(char_class: CharacterClass) -> str:
    return f"[{char_class.characters}]{{{char_class.window},}}"


def _alternates_letters_and_digits(candidate: str) -> bool:
    return (
        re.search("[A-Za-z][0-9]+[A-Za-z]|[0-9][A-Za-z]+[0-9]", candidate) is not None
    )


def _randomness_score(candidate: str) -> float:
    """Return the letters' log-likelihood ratio (random vs. natural language) in bits, plus one per rare transition."""
    return sum(_LETTER_BITS.get(letter, 0) for letter in candidate.lower()) + len(
        _BREAKS.findall(candidate)
    )


def _looks_like_key(candidate: str, char_class: CharacterClass) -> bool:
    return (
        char_class.digits_suffice and _alternates_letters_and_digits(candidate)
    ) or _randomness_score(candidate) >= _MIN_RANDOMNESS_SCORE


def _find_high_entropy_spans(run: str, char_class: CharacterClass) -> list[list[int]]:
    """Merge overlapping high-entropy windows and return the start and end offsets of the spans that look like keys."""
    spans = []
    for start, entropy in enumerate(window_entropies(run, char_class.window)):
        if entropy < char_class.min_entropy:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1][1] = start + char_class.window
        else:
            spans.append([start, start + char_class.window])
    # A prefix or suffix shorter than one window cannot be scored on its own, so treat it as part of the same key.
    if spans and spans[0][0] < char_class.window:
        spans[0][0] = 0
    if spans and len(run) - spans[-1][1] < char_class.window:
        spans[-1][1] = len(run)
    return [
        [start, end]
        for start, end in spans
        if _looks_like_key(run[start:end], char_class)
    ]


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
