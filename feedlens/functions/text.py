"""Extract tokens, hashtags, handles, words and n-grams from post text.

A *token* is delimited by spaces (U+0020) only, not by other whitespace, and keeps any attached punctuation.
A *word* is a sequence of word characters. Null text returns a null array, which explodes to no rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WORD = r"[A-Za-z0-9_]+"
UNICODE_WORD = r"[\p{L}\p{N}_]+"


def tokens(text: Column | str) -> Column:
    """Split the text into tokens, preserving order."""
    return F.split(text, " ")


def _tokens_starting_with(text: Column | str, prefix: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{prefix}(?<![^ ]{prefix})[^ ]*"), 0)


def hashtags(text: Column | str) -> Column:
    """Extract tokens starting with ``#``, preserving case, punctuation and duplicates."""
    return _tokens_starting_with(text, "#")


def mentions(text: Column | str) -> Column:
    """Extract tokens starting with ``@``, without normalizing them."""
    return _tokens_starting_with(text, "@")


def mentioned_handle(token: Column | str) -> Column:
    """Normalize a mention to a lowercase handle without colons, so the mention in ``RT @Ana:`` becomes ``@ana``."""
    return F.replace(F.lower(token), F.lit(":"), F.lit(""))


def account_handle(screen_name: Column | str) -> Column:
    """Convert a screen name to a lowercase handle with an ``@`` prefix."""
    return F.concat(F.lit("@"), F.lower(screen_name))


def words(text: Column | str, pattern: str = UNICODE_WORD) -> Column:
    """Extract the words of the lowercased text, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def content_words(text: Column | str) -> Column:
    """Extract words after stripping the retweet prefix, handles and URLs. Combining accents are preserved."""
    return words(
        F.regexp_replace(text, r"\ART |@\w+|https?://\S+", " "),
        r"[\p{L}\p{N}_][\p{L}\p{M}\p{N}_]*",
    )


def ngrams(word_list: Column | str, max_words: int = 2) -> Column:
    """Return the distinct n-grams of 1 to ``max_words`` words as space-separated strings."""
    sentence = F.array_join(word_list, " ")
    # The lookahead captures the full n-gram while the match consumes only its first word, so n-grams can overlap.
    multiword_ngrams = [
        F.regexp_extract_all(
            sentence, F.lit(f"\\G(?=([^ ]++(?: [^ ]++){{{extra_words}}}))[^ ]++ "), 1
        )
        for extra_words in range(1, max_words)
    ]
    return F.array_distinct(F.concat(word_list, *multiword_ngrams))


def message_tokens(text: Column | str) -> Column:
    """Split the lowercased text on spaces, tabs and line breaks, excluding handles and URLs."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(r"(?<![^ \t\r\n])(?!@|https?://)[^ \t\r\n]+"), 0
    )
