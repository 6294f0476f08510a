"""Text analysis queries: lexicon terms, topics, n-grams and hashtags."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import expressions, hashtags, statuses, topics
from feedlens.queries.sql_parts import (
    FEED,
    HAS_TERM,
    MATCHING_STATUSES,
    TIMESTAMPED_POSTS,
    UNICODE_WORDS,
    hashtags_sql,
    ngrams_sql,
)
from feedlens.sources.dataset import Dataset
from feedlens.sources.sinks import write_table


def lexicon_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses that pass the collector's lexicon filter, with their matched terms."""
    dataset = Dataset(spark, data_dir)
    lexicon = dataset.lexicon()
    matched_statuses = statuses.filter_by_lexicon(dataset.statuses, lexicon)
    return matched_statuses.select(
        "id", "text", lexicon.token_terms("text").alias("matched_terms")
    )


LEXICON_FILTER_SQL = f"""
SELECT id, text,
    list_sort(list_intersect(string_split(lower(text), ' '), (SELECT list(term) FROM lexicon))) AS matched_terms
FROM {MATCHING_STATUSES}
"""


def lexicon_phrase_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses that contain a single-word or multi-word lexicon term, with their matched terms."""
    dataset = Dataset(spark, data_dir)
    return statuses.find_phrase_matches(dataset.statuses, dataset.lexicon())


LEXICON_PHRASE_FILTER_SQL = f"""
SELECT * FROM (
    SELECT id, text, (SELECT list(term ORDER BY term) FROM lexicon WHERE {HAS_TERM}) AS matched_terms,
        is_match AS token_match
    FROM {FEED})
WHERE matched_terms NOTNULL
"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses that the collector matches and misses for each lexicon term."""
    dataset = Dataset(spark, data_dir)
    return statuses.lexicon_coverage(dataset.statuses, dataset.lexicon())


LEXICON_COVERAGE_SQL = f"""
SELECT term, count(*) FILTER (list_contains(string_split(lower(text), ' '), term)) AS token_hits,
    count(*) FILTER ({HAS_TERM}) AS phrase_hits, count(id) AS substring_hits, count(*) FILTER (NOT is_match) AS missed
FROM lexicon LEFT JOIN {FEED} ON contains(lower(text), term) GROUP BY term
"""


def topic_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's daily share of tweets and its day-over-day change in tweet count."""
    dataset = Dataset(spark, data_dir)
    return topics.topic_daily_share(dataset.tweets, dataset.lexicon())


TOPIC_DAILY_SHARE_SQL = f"""
WITH posts AS {TIMESTAMPED_POSTS},
days AS (SELECT day, count(DISTINCT id) AS total FROM posts GROUP BY day),
counts AS (
    SELECT day, topic, count(DISTINCT id) AS tweets, count(DISTINCT user_id) AS authors
    FROM posts JOIN lexicon ON {HAS_TERM} GROUP BY day, topic)
SELECT today.*, today.tweets / total AS share, today.tweets - coalesce(yesterday.tweets, 0) AS day_change
FROM counts today JOIN days USING (day)
LEFT JOIN counts yesterday ON yesterday.topic = today.topic AND yesterday.day = today.day - 1
"""


def topic_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by their odds ratio in each topic's tweets versus all other tweets."""
    dataset = Dataset(spark, data_dir)
    return topics.distinctive_words(dataset.tweets, dataset.lexicon())


TOPIC_DISTINCTIVE_WORDS_SQL = f"""
WITH topics AS (SELECT DISTINCT id, topic FROM tweets JOIN lexicon ON {HAS_TERM}),
words AS (SELECT DISTINCT id, unnest({UNICODE_WORDS}) AS word FROM tweets),
sizes AS (SELECT topic, count(*) AS a, (SELECT count(DISTINCT id) FROM tweets) - count(*) AS b FROM topics GROUP BY 1),
totals AS (SELECT word, count(*) AS anywhere FROM words GROUP BY word),
counts AS (SELECT topic, word, count(*) AS in_topic FROM topics JOIN words USING (id) GROUP BY ALL)
SELECT topic, word, in_topic, anywhere - in_topic AS elsewhere,
    (in_topic + 0.5e0) * (b - elsewhere + 0.5e0) / ((a - in_topic + 0.5e0) * (elsewhere + 0.5e0)) AS odds_ratio
FROM counts JOIN totals USING (word) JOIN sizes USING (topic) WHERE in_topic > 20
"""


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of author follower counts for each topic."""
    dataset = Dataset(spark, data_dir)
    return topics.follower_quantiles(dataset.statuses, dataset.lexicon())


def tweet_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct unigrams and bigrams longer than six characters from each archived row."""
    return expressions.explode_ngrams(Dataset(spark, data_dir).tweets, ["id"])


TWEET_NGRAMS_SQL = f"SELECT id, ngram FROM {ngrams_sql('tweets', UNICODE_WORDS)}"


def ngram_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the document frequencies of common unigrams and bigrams, using Unicode-aware tokenization."""
    return write_table(expressions.ngram_frequencies(Dataset(spark, data_dir).tweets))


NGRAM_DOC_FREQUENCY_SQL = f"""
SELECT ngram, if(contains(ngram, ' '), 2, 1) AS n_words, count(DISTINCT id) AS cnt, count(DISTINCT user_id) AS authors
FROM {ngrams_sql("tweets", UNICODE_WORDS)} GROUP BY ngram HAVING cnt > 20
"""


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence in the feed."""
    return hashtags.explode_hashtags(Dataset(spark, data_dir).statuses, ["id"])


EXTRACT_HASHTAGS_SQL = f"SELECT id, hashtag FROM {hashtags_sql('statuses')}"


def hashtag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inverted index from hashtags to tweets."""
    return write_table(hashtags.hashtag_index(Dataset(spark, data_dir).tweets))


HASHTAG_INDEX_SQL = f"""
SELECT hashtag, id AS tweet_id, max(len([t FOR t IN string_split(text, ' ') IF t = hashtag]))::INT AS occurrences
FROM {hashtags_sql("tweets")} GROUP BY hashtag, id
"""


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for hashtag pairs."""
    return hashtags.hashtag_cooccurrence(Dataset(spark, data_dir).tweets)


HASHTAG_COOCCURRENCE_SQL = f"""
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY hashtag) AS size
    FROM (SELECT DISTINCT id, hashtag FROM {hashtags_sql("tweets")}))
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS together, a.size AS tweets_a, b.size AS tweets_b,
    count(*) * (SELECT count(DISTINCT id) FROM uses) / (a.size * b.size) AS lift
FROM uses a JOIN uses b ON a.id = b.id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.size, b.size HAVING together >= 3
"""


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours in which a hashtag's tweet count spiked above its trailing baseline."""
    return hashtags.hashtag_bursts(Dataset(spark, data_dir).tweets)


HASHTAG_BURSTS_SQL = f"""
WITH hourly AS (
    SELECT hashtag, date_trunc('hour', posted_at) AS hour_start, count(DISTINCT id) AS cnt
    FROM {hashtags_sql(TIMESTAMPED_POSTS)} GROUP BY ALL)
SELECT now.hashtag, now.hour_start, now.cnt, coalesce(sum(earlier.cnt), 0)::BIGINT AS prior_cnt
FROM hourly now LEFT JOIN hourly earlier ON earlier.hashtag = now.hashtag
    AND earlier.hour_start BETWEEN now.hour_start - INTERVAL 24 HOUR AND now.hour_start - INTERVAL 1 HOUR
WHERE now.cnt >= 5 GROUP BY now.hashtag, now.hour_start, now.cnt HAVING 24 * now.cnt >= 5 * prior_cnt
"""


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hashtag's distinct authors per day and trailing week from a stored table of daily sketches."""
    return hashtags.hashtag_reach(
        write_table(hashtags.daily_author_sketches(Dataset(spark, data_dir).tweets))
    )
