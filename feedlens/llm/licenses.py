"""Find license notices and SPDX tags in documents, in one Aho-Corasick pass over each text.

Phrases are matched as consecutive words, ignoring case, punctuation and line breaks. A word is a run of
ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.batches import with_computed_columns
from feedlens.llm.columns import text_or_empty
from feedlens.llm.license_expressions import (
    RESTRICTION,
    UNKNOWN,
    LicenseTerms,
    evaluate,
)
from feedlens.llm.words import ALPHANUMERIC

TAG = "spdx license identifier"

# Common notice phrases, mapped to their license family.
NOTICES = {
    "affero general public license": "agpl",
    "all rights reserved": "reserved",
    "apache licence": "apache",
    "apache license": "apache",
    "bsd licence": "bsd",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "public-domain",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "general public license": "gpl",
    "into the public domain": "public-domain",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

_SEPARATORS_TO_SPACES = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string, labels: array<string>>>, "
    "labels array<string>, restriction double"
)


class _PhraseMatch(NamedTuple):
    word: int
    end_word: int
    phrase: str


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, text: str = "text"
) -> DataFrame:
    """Add the columns ``n_words``, ``notices``, ``labels`` (sorted and distinct) and ``restriction``.

    Each notice has a zero-based ``word`` offset, a ``phrase`` and ``labels``. Overlapping matches are all listed.
    An SPDX tag is labelled with the license families in its expression. The restriction score, from 0 to 1, is the
    maximum over notices not contained in a longer one; a label without a known score is scored as ``unknown``.
    A text without notices, including a null or empty one, scores 0, meaning only that no restriction is stated.

    Preserves all rows, including duplicates, and overwrites existing columns with these names. Requires no shuffle.
    """
    phrase_labels = {
        b" ".join(_words(phrase.encode())).decode(): label
        for phrase, label in notices.items()
    }
    automaton = ahocorasick.Automaton()
    for phrase in [*phrase_labels, TAG]:
        automaton.add_word(_to_search_text(_words(phrase.encode())), phrase)
    automaton.make_automaton()

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(
                    _scan_text(data, automaton, phrase_labels)
                    for data in texts.cast(pa.binary()).to_pylist()
                )
            )
        )

    return with_computed_columns(docs, text_or_empty(text), scan_batch, _SCHEMA)


def _words(data: bytes) -> list[bytes]:
    return data.translate(_SEPARATORS_TO_SPACES).split()


def _to_search_text(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Latin-1 decoding gives one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _find_phrase_matches(
    search_text: str, automaton: ahocorasick.Automaton
) -> Iterator[_PhraseMatch]:
    prev_end = word_offset = 0
    for end, phrase in automaton.iter(search_text):
        word_offset += search_text.count(" ", prev_end, end)
        prev_end = end
        yield _PhraseMatch(word_offset - phrase.count(" ") - 1, word_offset, phrase)


def _parse_tag_terms(
    data: bytes, tags: list[_PhraseMatch]
) -> dict[_PhraseMatch, LicenseTerms]:
    """Evaluate the SPDX expression after each tag, using the raw text because punctuation is significant."""
    if not tags:
        return {}
    word_ends = [
        word.end()
        for word in re.finditer(rb"[^ ]+", data.translate(_SEPARATORS_TO_SPACES))
    ]
    text = data.lower().decode("latin-1")
    separator = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")
    return {
        tag: evaluate(text, separator.match(text, word_ends[tag.end_word - 1]).end())
        for tag in tags
    }


def _scan_text(
    data: bytes, automaton: ahocorasick.Automaton, phrase_labels: Mapping[str, str]
) -> tuple:
    words = _words(data)
    matches = sorted(
        _find_phrase_matches(_to_search_text(words), automaton),
        key=lambda m: (m.word, -m.end_word),
    )
    tag_terms = _parse_tag_terms(
        data, [match for match in matches if match.phrase == TAG]
    )
    notices, restriction, covered_end = [], 0.0, 0
    for match in matches:
        label = phrase_labels.get(match.phrase)
        terms = tag_terms.get(match) or LicenseTerms(
            frozenset([label]), RESTRICTION.get(label, RESTRICTION[UNKNOWN])
        )
        notices.append((match.word, match.phrase, sorted(terms.labels)))
        if match.end_word > covered_end:
            restriction = max(restriction, terms.restriction)
            covered_end = match.end_word + len(_words(terms.expression.encode()))
    return (
        len(words),
        notices,
        sorted({label for _, _, labels in notices for label in labels}),
        restriction,
    )
