"""Queries that run each corpus operator on a full table, given a Spark session and a corpus directory.

Long outputs, such as token ids, are reported as digests, which makes two runs easy to compare.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import bpe
from feedlens.llm.columns import labelled_sample
from feedlens.llm.corpus import SOURCE_WEIGHT_CYCLE, Corpus, load_tokenizer
from feedlens.llm.embeddings import embedding_duplicates
from feedlens.llm.jaccard import jaccard_components
from feedlens.llm.licenses import scan_licenses
from feedlens.llm.mixing import cyclic_weights, plan_mix
from feedlens.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_style_features,
)
from feedlens.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from feedlens.llm.secrets import SECRET_PATTERNS, scan_secrets
from feedlens.llm.toxicity import score_toxicity
from feedlens.llm.urls import ALLOW, BLOCK, filter_urls, site_rule_table
from feedlens.plans.workspace import materialize

SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# Notices whose counts and positions are listed separately in the licence report.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")

QUALITY_FOLDS = 5
QUALITY_CUTOFF = 0.3


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Return each document's expected severity and toxicity flag, training on at most ``max_examples`` labels."""
    corpus = Corpus(spark, data_dir)
    scored_df = score_toxicity(corpus.documents, corpus.severity_model(max_examples))
    return scored_df.select("doc_id", "severity", "grade", "p_toxic", "toxic")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block decision for each page, using the site rules and patterns mined from their results."""
    pages = Corpus(spark, data_dir).pages.select("page_id", "url")
    return filter_urls(pages, site_rule_table(spark, SITE_RULES)).drop("url")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and a score for how restrictive they are."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return scan_licenses(Corpus(spark, data_dir).documents).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(F.flatten(base_notices["labels"]))), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def quality_rule_verdicts(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Return each document's quality metrics, log-likelihood ratio and ``kept`` flag.

    Trusted counts use at most ``max_examples`` documents labelled as good; raw counts use the full corpus.
    """
    corpus = Corpus(spark, data_dir)
    positive_labels = corpus.labels.where(F.col("quality") == 1)
    trusted_df = labelled_sample(
        corpus.documents, positive_labels, "quality", max_examples
    )
    scored_df = apply_quality_rules(
        corpus.documents, fit_likelihood_ratios(trusted_df, corpus.documents)
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, training on the positive labels of four folds and holding out the fifth."""
    corpus = Corpus(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % QUALITY_FOLDS == 0
    features_df = materialize(
        with_style_features(corpus.documents).select("doc_id", "style")
    )
    trusted_df = materialize(
        features_df.join(
            corpus.labels.where((F.col("quality") == 1) & ~held_out),
            "doc_id",
            "left_semi",
        )
    )
    scored_df = score_quality(
        features_df, fit_quality_model(trusted_df, features_df), QUALITY_CUTOFF
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix, capped at three epochs."""
    docs = Corpus(spark, data_dir).documents
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(Corpus(spark, data_dir).documents, load_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a digest of those that match known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    known_kinds = [rule.kind for rule in SECRET_PATTERNS]
    return scan_secrets(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


# Recursive DuckDB CTE that pairs each ``id`` in ``items`` with each ``root <= id`` reached through ``links``.
_REACHED_SQL = """reached(id, root) AS (
    SELECT id, id FROM items UNION SELECT other, root FROM reached JOIN links USING (id) WHERE root < other)"""


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its component, and whether it is kept."""
    return embedding_duplicates(Corpus(spark, data_dir).embeddings)


EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM items WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95),
{_REACHED_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links, min(root) AS component_id,
    id = min(root) AS kept
FROM reached GROUP BY id
"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_components(Corpus(spark, data_dir).documents)


NEAR_COPY_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT id,
        string_agg(word, ' ') OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM places QUALIFY place <= greatest(n - 4, 1)),
items AS (SELECT id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
sized AS (FROM shingles JOIN items USING (id)),
links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
{_REACHED_SQL}
SELECT id AS doc_id, size AS n_shingles, min(root) AS component_id FROM items JOIN reached USING (id) GROUP BY ALL
"""
