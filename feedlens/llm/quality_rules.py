"""Quality rules based on simple text metrics and the n-gram log-likelihood ratio of trusted to raw text.

The ratio is the importance weight of Xie, Santurkar, Ma and Liang (2023), normalized by the number of n-grams.
Unigrams and bigrams are hashed into a fixed number of buckets, and each corpus is modelled as a multinomial over them.
Only built-in Spark functions are used, and the text is never shuffled.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.columns import bind_once, text_or_empty, with_struct_fields, words_of

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# A token is a run of ASCII punctuation or of other non-whitespace. Case is preserved: all caps is a quality signal.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"


@dataclass(frozen=True)
class LikelihoodRatios:
    """Log-likelihood ratio of trusted to raw text for each hash bucket."""

    by_bucket: tuple[float, ...]

    def mean_of(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio of a text's n-grams, or 0 if it has none."""
        # Spark constant-folds this expression; one literal per bucket would take minutes to plan.
        ratios = F.from_json(F.lit(json.dumps(self.by_bucket)), "array<double>")

        def compute_mean(tokens: Column) -> Column:
            def sum_ngram_ratios(token: Column, idx: Column) -> Column:
                unigram_bucket, bigram_bucket = _buckets(
                    tokens, token, idx, len(self.by_bucket)
                )
                return ratios[unigram_bucket] + ratios[bigram_bucket]

            total = F.aggregate(
                F.transform(tokens, sum_ngram_ratios),
                F.lit(0.0),
                lambda acc, ratio: acc + ratio,
            )
            return total / F.greatest(2 * F.size(tokens), F.lit(1))

        return bind_once(_tokenize(text), compute_mean)


def fit_likelihood_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    num_buckets: int = 1 << 15,
    smoothing: float = 5.0,
    text: str = "text",
) -> LikelihoodRatios:
    """Fit log-likelihood ratios from the n-gram counts of both inputs, collecting only two counts per bucket.

    ``smoothing`` is added to each bucket's trusted count, and proportionally to its raw count, so that sparse
    buckets have ratios near 0. If either input has no n-grams, all ratios are 0.
    """

    def explode_buckets(docs: DataFrame, is_trusted: bool) -> DataFrame:
        tokens = docs.select(_tokenize(text_or_empty(text)).alias("tokens")).select(
            "*", F.posexplode_outer("tokens")
        )
        ngrams = F.array(
            *_buckets(F.col("tokens"), F.col("col"), F.col("pos"), num_buckets)
        )
        return tokens.where(F.isnotnull("pos")).select(
            F.explode(ngrams), F.lit(is_trusted)
        )

    buckets_df = (
        explode_buckets(trusted_df, True)
        .union(explode_buckets(raw_df, False))
        .toDF("bucket", "is_trusted")
    )
    counts = (
        buckets_df.groupBy("bucket")
        .agg(F.count_if("is_trusted"), F.count_if(~F.col("is_trusted")))
        .collect()
    )
    trusted_total = sum(row[1] for row in counts)
    raw_total = sum(row[2] for row in counts)
    ratios = [0.0] * num_buckets
    if trusted_total and raw_total:
        for bucket, trusted_count, raw_count in counts:
            expected = raw_count * trusted_total / raw_total
            ratios[bucket] = round(
                math.log((trusted_count + smoothing) / (expected + smoothing)), 4
            )
    return LikelihoodRatios(tuple(ratios))


def apply_quality_rules(
    docs: DataFrame,
    ratios: LikelihoodRatios,
    min_log_ratio: float = -0.25,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document.

    * ``n_words`` and ``word_chars``: number of whitespace-delimited words, and their total length in code points.
    * ``n_symbols``: number of characters that are in ``SYMBOLS``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a repeated five-word window, including its first occurrence.
    * ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated.
    * ``log_ratio``: mean log-likelihood ratio. A text is kept if it passes the base rules and this is at least
      ``min_log_ratio``. This is a fixed threshold rather than a quota, so identical texts get the same result and
      a clean corpus loses no documents.

    Null and empty texts have all-zero metrics and fail the length check. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten.
    """
    content = text_or_empty(text)

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(content, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": _count_repeated_lines(content),
            "n_repeat_words": bind_once(
                _window_hashes(words), _count_words_in_repeated_windows
            ),
        }
        columns = (count.cast("long").alias(name) for name, count in counts.items())
        return F.struct(*columns, ratios.mean_of(content).alias("log_ratio"))

    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    flag_cols = {
        "base_failed": failed,
        "kept": ~failed & (F.col("log_ratio") >= min_log_ratio),
    }
    return with_struct_fields(
        docs, bind_once(words_of(content), compute_metrics)
    ).withColumns(flag_cols)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _buckets(
    tokens: Column, token: Column, idx: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return the buckets of the unigram and bigram ending at ``token``. An empty string pads the first bigram."""
    prev_token = F.coalesce(F.get(tokens, idx - 1), F.lit(""))
    return F.pmod(F.hash(token), num_buckets), F.pmod(
        F.hash(prev_token, token), num_buckets
    )


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    return bind_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _window_hashes(words: Column) -> Column:
    def hash_window(last_word: Column, start: Column) -> Column:
        return F.xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS - 1)), last_word
        )

    return F.transform(F.slice(words, WINDOW_WORDS, F.size(words)), hash_window)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Find duplicate windows by sorting on their hash, then count the words they cover, counting overlaps once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            prev_hash = F.get(sorted_windows, idx - 1)["hash"]
            next_hash = F.get(sorted_windows, idx + 1)["hash"]
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, idx: F.least(
                start - F.get(starts, idx - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, increment: acc + increment)

    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        bind_once(bind_once(F.sort_array(indexed), find_duplicate_starts), count_words),
    ).otherwise(0)
