"""Keyword lexicon for selecting posts to collect, with token, phrase and substring matching.

Terms are matched literally against the lowercased post, so matching is case-insensitive but accent-sensitive.
Null text matches no terms.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import tokens

# A lexicon is manually maintained configuration that is embedded in the query plan, so its size is checked on load.
MAX_TERMS = 10_000

# Portuguese terms for violence against women, with and without accents, mapped to their topics.
DEFAULT_TOPICS_BY_TERM = {
    "assédio": "harassment",
    "assedio": "harassment",
    "estupro": "rape",
    "feminicídio": "femicide",
    "feminicidio": "femicide",
    "maria da penha": "protection",
    "violência doméstica": "domestic_violence",
    "violencia domestica": "domestic_violence",
    "violência familiar": "family_violence",
    "violencia familiar": "family_violence",
    "violência sexual": "sexual_violence",
    "violencia sexual": "sexual_violence",
}


@dataclass(frozen=True)
class Lexicon:
    """Lowercase single-word and multi-word terms, each mapped to a topic."""

    topics_by_term: Mapping[str, str]

    @classmethod
    def default(cls) -> Self:
        """Return the built-in Portuguese lexicon."""
        return cls(DEFAULT_TOPICS_BY_TERM)

    @classmethod
    def from_table(cls, df: DataFrame, max_terms: int = MAX_TERMS) -> Self:
        """Load a lexicon from ``term`` and ``topic`` columns. Raise ValueError for more than ``max_terms`` rows."""
        rows = df.select("term", "topic").take(max_terms + 1)
        if len(rows) > max_terms:
            raise ValueError(
                f"a lexicon holds at most {max_terms} terms unless max_terms allows more"
            )
        return cls({row.term: row.topic for row in rows})

    @property
    def terms(self) -> list[str]:
        """The terms, sorted by code point."""
        return sorted(self.topics_by_term)

    def term_array(self) -> Column:
        """Return the terms as an array literal."""
        return F.lit(self.terms).cast("array<string>")

    def topic_of(self, term: Column) -> Column:
        """Look up a term's topic, returning null for unknown terms."""
        topics = F.lit([self.topics_by_term[key] for key in self.terms]).cast(
            "array<string>"
        )
        return F.try_element_at(F.map_from_arrays(self.term_array(), topics), term)

    def matches(self, text: Column | str) -> Column:
        """Check whether any token equals a term (the collector's filter). Multi-word terms never match."""
        return F.coalesce(
            F.arrays_overlap(tokens(F.lower(text)), self.term_array()), F.lit(False)
        )

    def token_terms(self, text: Column | str) -> Column:
        """Return the sorted terms that exactly match a token."""
        return F.array_intersect(self.term_array(), tokens(F.lower(text)))

    def phrase_terms(self, text: Column | str) -> Column:
        """Return the sorted terms that appear delimited by spaces or the start or end of the text."""
        return self._contained(text, lambda col: F.concat(F.lit(" "), col, F.lit(" ")))

    def substring_terms(self, text: Column | str) -> Column:
        """Return the sorted terms that appear as substrings, including inside words."""
        return self._contained(text, lambda col: col)

    def topics(self, text: Column | str) -> Column:
        """Return the distinct topics of the terms matched by :meth:`phrase_terms`."""
        return F.array_distinct(F.transform(self.phrase_terms(text), self.topic_of))

    def _contained(self, text: Column | str, pad: Callable[[Column], Column]) -> Column:
        def find_terms(lower_text: Column) -> Column:
            return F.filter(
                self.term_array(), lambda term: lower_text.contains(pad(term))
            )

        # Wrap the text in a single-element array so it is lowercased once instead of once per term.
        return F.transform(F.array(pad(F.lower(text))), find_terms)[0]
