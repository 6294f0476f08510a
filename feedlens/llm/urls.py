"""Allow or block pages by URL, using site rules first and then association rules mined from labelled URLs.

The host runs from after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased.
The path runs from there to ``?``, ``#`` or the end. Both are empty for nulls and for strings without ``://``.
This module uses only built-in Spark functions.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.columns import text_or_empty
from feedlens.plans.joins import join_lookup
from feedlens.plans.workspace import ScratchLog, ScratchTable, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_QUERY = r"://[^?#]*\?([^#]*)"
_MINED_RULES_SCHEMA = "array<struct<tokens: array<string>, verdict: string, confidence: double, support: double>>"


def site_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A short list such as ``{"example.net/en/": "allow"}`` as a table of ``rule`` and ``verdict``."""
    entries = F.create_map(
        *(F.lit(text) for entry in verdicts.items() for text in entry)
    ).cast("map<string, string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(entries).alias("rule", "verdict")
    )


def apply_site_rules(
    pages: DataFrame, site_rules: DataFrame, url: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, plus the matching ``rule`` and ``verdict`` (null if no rule matches).

    Each ``rule`` in ``site_rules`` is a host followed by a path prefix, and matches that host and all its subdomains.
    The longest match takes precedence, and ties resolve to block. Rules containing nulls are ignored, and the rule
    table can be any size. All pages are preserved, including duplicates, and existing columns with these names are
    overwritten.
    """
    rule_host = F.substring_index("rule", "/", 1)
    rules = site_rules.select("rule", "verdict").dropna()
    rules = rules.select(
        "*",
        _ascii_lower(rule_host).alias("site"),
        F.substr("rule", F.length(rule_host) + 1).alias("start"),
    )
    max_depth = rules.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 1

    address = F.col("address")
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    parsed_urls = _distinct_urls(pages, url).select(
        "*", _extract_host(address).alias("host"), _path(address).alias("path")
    )
    sites = parsed_urls.withColumn("site", F.explode(domains))
    matches = join_lookup(sites, rules, "site").where(F.startswith("path", "start"))
    best_matches = matches.groupBy("address").agg(
        F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")
    )
    fields = F.struct(
        _extract_host(address).alias("host"),
        _path(address).alias("path"),
        "best.rule",
        "best.verdict",
    )
    return _join_url_fields(pages, url, best_matches, fields)


def mine_token_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_examples: int = 3,
    url: str = "url",
) -> DataFrame:
    """Mine association rules from sets of ``tokens`` to a ``verdict``, with their ``confidence`` and ``support``.

    ``labelled`` contains URLs and their verdicts. Rows are deduplicated, and verdicts other than allow and block are
    ignored. Tokens are the words of the host, path and query. A rule must hold for at least a ``min_support`` fraction
    of the examples and at least ``min_examples``. Each rule is a closed itemset: it includes every token its examples
    share, so a domain that was only seen with one blocked path is not blocked entirely.

    All tokens of all examples are considered. The cost scales with the number of closed itemsets rather than the
    number of their subsets, so long URLs that share many tokens stay cheap.
    """
    valid_examples = labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        text_or_empty(url).alias("address"), "verdict"
    )
    examples = ScratchTable(valid_examples.distinct(), size=F.count("*"))
    num_examples = examples.measured["size"]
    min_count = max(min_examples, min_support * num_examples, 1)
    if num_examples < min_count:
        return labelled.limit(0).select(F.inline(F.lit(None).cast(_MINED_RULES_SCHEMA)))

    url_tokens = _explode_tokens(examples.rows)
    frequent_tokens = (
        url_tokens.groupBy("token")
        .agg(F.count("*").alias("uses"))
        .where(F.col("uses") >= min_count)
    )
    baskets = materialize(
        _baskets(join_lookup(url_tokens, frequent_tokens, "token", "left"))
    )
    matches = _join_on_token_subset(
        baskets.drop("verdict"), _mine_closed_itemsets(baskets, min_count), "tokens"
    )
    confidence = (F.col("agreeing") / F.sum("examples")).alias("confidence")
    rules = matches.groupBy("tokens", "verdict", "agreeing").agg(confidence)
    rules = rules.select(
        "tokens",
        "verdict",
        "confidence",
        (F.col("agreeing") / num_examples).alias("support"),
    )
    return materialize(rules.where(F.col("confidence") >= min_confidence))


def apply_token_rules(
    pages: DataFrame, token_rules: DataFrame, url: str = "url"
) -> DataFrame:
    """Add ``mined_rule``, ``mined_verdict`` and ``confidence`` from the best rule whose tokens all occur in the URL.

    An inverted index keys each rule by its least frequent token across rules, so a URL is checked only against
    rules indexed under its own tokens. The index is broadcast if it is small.
    Matches rank by confidence, then support, and ties resolve to block. All three columns are null without a match.
    All pages are preserved, including duplicates, and existing columns with these names are overwritten.
    """
    rules = token_rules.select(
        F.struct("confidence", "support", "verdict", "tokens").alias("rule")
    )
    postings = rules.withColumn("token", F.explode("rule.tokens"))
    rarest_token = F.min(F.struct("count", "token"))["token"].alias("token")
    index = (
        postings.join(postings.groupBy("token").count(), "token")
        .groupBy("rule")
        .agg(rarest_token)
    )

    tokenized = _distinct_urls(pages, url).withColumn(
        "held", _tokenize_url(F.col("address"))
    )
    best_matches = (
        _join_on_token_subset(tokenized, materialize(index), "rule.tokens")
        .groupBy("address")
        .agg(F.max("rule").alias("best"))
    )
    rule = F.array_join("best.tokens", " ").alias("mined_rule")
    verdict = F.col("best.verdict").alias("mined_verdict")
    return _join_url_fields(
        pages, url, best_matches, F.struct(rule, verdict, "best.confidence")
    )


def filter_urls(
    pages: DataFrame,
    site_rules: DataFrame,
    token_rules: DataFrame | None = None,
    url: str = "url",
) -> DataFrame:
    """Apply site and token rules. The ``verdict`` comes from the site rule, then the mined rule, defaulting to allow.

    If ``token_rules`` is omitted, rules are mined from the site-rule verdicts on these pages, which generalizes
    the site rules to similar URLs.
    """
    site_verdicts = materialize(
        apply_site_rules(_distinct_urls(pages, url), site_rules, "address")
    )
    if token_rules is None:
        token_rules = mine_token_rules(site_verdicts, url="address")
    verdict = F.coalesce("verdict", "mined_verdict", F.lit(ALLOW)).alias("verdict")
    fields = F.struct(
        "host", "path", "rule", verdict, "mined_rule", "mined_verdict", "confidence"
    )
    return _join_url_fields(
        pages, url, apply_token_rules(site_verdicts, token_rules, "address"), fields
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host(address: Column) -> Column:
    return _ascii_lower(F.regexp_extract(address, _HOST_AND_PATH, 1))


def _path(address: Column) -> Column:
    return F.regexp_extract(address, _HOST_AND_PATH, 2)


def _tokenize_url(address: Column) -> Column:
    """Return the distinct tokens of a URL, each prefixed with its URL component, as in ``host:example``."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    parts = {
        "host": _extract_host(address),
        "path": _path(address),
        "query": F.regexp_extract(address, _QUERY, 1),
    }
    return F.array_distinct(
        F.concat(*(tokenize_part(prefix, part) for prefix, part in parts.items()))
    )


def _url_digest() -> Column:
    return F.unhex(F.sha2("address", 256))


def _explode_tokens(urls: DataFrame) -> DataFrame:
    """Explode to one row per ``token`` (null if there are none). A ``digest`` replaces the URL, which may be very long."""
    hashed_urls = urls.withColumn("digest", _url_digest())
    return hashed_urls.withColumn(
        "token", F.explode_outer(_tokenize_url(F.col("address")))
    ).drop("address")


def _distinct_urls(pages: DataFrame, url: str) -> DataFrame:
    return pages.select(text_or_empty(url).alias("address")).distinct()


def _join_url_fields(
    pages: DataFrame, url: str, url_lookup: DataFrame, fields: Column
) -> DataFrame:
    """Left join pages to ``url_lookup`` on ``address`` and add the members of the ``fields`` struct as columns."""
    packed = pages.select(
        text_or_empty(url).alias("address"), F.struct("*").alias("page")
    )
    joined = join_lookup(packed, url_lookup, "address", "left").select(
        "page", fields.alias("found")
    )
    passthrough_cols = pages.drop(*joined.schema["found"].dataType.names).columns
    return joined.select(
        *(F.col("page")[name].alias(name) for name in passthrough_cols), "found.*"
    )


def _join_on_token_subset(
    df: DataFrame, index: DataFrame, tokens_col: str, *join_keys: str
) -> DataFrame:
    """Join to ``index`` on ``token`` and ``join_keys``, keeping rows where ``tokens_col`` is a subset of ``held``."""
    candidates = join_lookup(
        df.withColumn("token", F.explode_outer("held")), index, ["token", *join_keys]
    )
    return candidates.where(F.size(F.array_except(tokens_col, "held")) == 0)


def _baskets(url_tokens: DataFrame) -> DataFrame:
    """Count the ``examples`` for each verdict and distinct set of frequent tokens (``held``)."""
    frequent_tokens = F.sort_array(
        F.collect_list(F.when(F.isnotnull("uses"), F.col("token")))
    )
    by_example = url_tokens.groupBy("digest", "verdict").agg(
        frequent_tokens.alias("held")
    )
    return by_example.groupBy("verdict", "held").agg(F.count("*").alias("examples"))


def _mine_closed_itemsets(baskets: DataFrame, min_count: float) -> DataFrame:
    """Mine the closed frequent itemsets (``tokens``) for each verdict, with their support counts (``agreeing``).

    An itemset is closed if adding any token would reduce its support. As in FP-growth, an itemset is extended by one
    ``chosen`` token at a time, rarest first, within the baskets that contain it. Spark's FP-growth would enumerate
    every subset, whereas this adds all tokens common to those baskets in one step.
    """
    empty_array = F.array().cast("array<string>")
    roots = _token_counts(baskets.withColumn("chosen", empty_array), min_count)
    itemsets = ScratchLog(
        roots.withColumns({"tokens": empty_array, "open": F.col("counts.token")}).drop(
            "counts"
        )
    )
    while itemsets.added:
        itemsets.append(_extend_itemsets(itemsets.latest, baskets, min_count))
    closed_itemsets = itemsets.rows.where(F.size("chosen") > 0)
    return closed_itemsets.select(
        "verdict", "tokens", "agreeing", F.get("chosen", 0).alias("token")
    )


def _extend_itemsets(
    itemsets: DataFrame, baskets: DataFrame, min_count: float
) -> DataFrame:
    """Extend each itemset by each of its candidate (``open``) tokens, then take the closure.

    Only tokens after the chosen one remain candidates. A branch whose closure contains any other new token is
    pruned, because the branch that chose that token finds the same itemsets.
    """
    branches = itemsets.select(
        "*", F.posexplode("open").alias("place", "token")
    ).select(
        "verdict",
        "token",
        F.array_append("chosen", F.col("token")).alias("chosen"),
        F.concat("tokens", F.slice("open", F.col("place") + 1, F.size("open"))).alias(
            "within"
        ),
    )
    token_counts = _token_counts(
        _join_on_token_subset(baskets, branches.drop("within"), "chosen", "verdict"),
        min_count,
    )
    closure = F.filter("counts", lambda entry: entry["agreeing"] == F.col("agreeing"))[
        "token"
    ]
    outside_closure = F.filter(
        "counts", lambda entry: entry["agreeing"] < F.col("agreeing")
    )["token"]
    candidates = F.filter(
        outside_closure, lambda token: F.array_contains("within", token)
    )
    extended = token_counts.join(branches, ["verdict", "chosen"]).where(
        F.size(F.array_except(closure, "within")) == 0
    )
    return extended.select(
        "verdict",
        "chosen",
        "agreeing",
        closure.alias("tokens"),
        candidates.alias("open"),
    )


def _token_counts(baskets: DataFrame, min_count: float) -> DataFrame:
    """Return the support (``agreeing``) and ascending frequent-token ``counts`` per verdict and ``chosen`` prefix."""
    basket_tokens = baskets.select(
        "verdict", "chosen", "examples", F.explode("held").alias("token")
    )
    counts = basket_tokens.groupBy("verdict", "chosen", "token").agg(
        F.sum("examples").alias("agreeing")
    )
    sorted_counts = F.sort_array(F.collect_list(F.struct("agreeing", "token")))
    frequent = counts.where(F.col("agreeing") >= min_count)
    return frequent.groupBy("verdict", "chosen").agg(
        F.max("agreeing").alias("agreeing"), sorted_counts.alias("counts")
    )
