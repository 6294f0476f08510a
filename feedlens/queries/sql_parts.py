"""Shared DuckDB SQL fragments for the SQL equivalents of the queries. Timestamps are timezone-naive UTC."""

from pyspark.sql.types import BooleanType, StringType, StructField, StructType

UNICODE_WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')"
ASCII_WORDS = "regexp_extract_all(lower(text), '[a-z0-9_]+')"
HAS_TERM = "contains(' ' || lower(text) || ' ', ' ' || term || ' ')"


def parse_timestamp_sql(text_expr: str) -> str:
    """Build an expression that parses a Twitter date string to a timestamp, or NULL if it is malformed."""
    pattern = r"[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}"
    parsed = f"make_timestamp(epoch_us(try_strptime(substr({text_expr}, 5), '%b %d %H:%M:%S %z %Y')))"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN {parsed} END"


def date_text(timestamp_expr: str) -> str:
    """Build an expression that formats a timestamp as a Twitter date string."""
    return f"strftime(make_timestamp(epoch_us({timestamp_expr})), '%a %b %d %H:%M:%S +0000 %Y')"


def tokens_sql(posts: str) -> str:
    """Build a subquery that explodes posts into one row per space-delimited ``token`` of their text."""
    return f"(SELECT *, unnest(string_split(text, ' ')) AS token FROM {posts})"


def hashtags_sql(posts: str) -> str:
    """Build a subquery that explodes posts into one row per ``hashtag`` occurrence."""
    return f"(SELECT *, token AS hashtag FROM {tokens_sql(posts)} WHERE starts_with(token, '#'))"


def mentions_sql(posts: str) -> str:
    """Build a subquery that explodes posts into one row per mention, with its normalized ``handle``."""
    return f"(SELECT *, replace(lower(token), ':', '') AS handle FROM {tokens_sql(posts)} WHERE starts_with(token, '@'))"


def edges_sql(posts: str, users: str = "users") -> str:
    """Build a subquery that explodes posts into one row per mention edge from ``src`` to ``dst``."""
    handle_lookup = f"(SELECT '@' || lower(screen_name) AS handle, max(id) AS dst FROM {users} GROUP BY 1)"
    return f"(SELECT *, user_id AS src FROM {mentions_sql(posts)} JOIN {handle_lookup} USING (handle) WHERE user_id NOTNULL)"


def influence_ranking_sql(posts: str, users: str) -> str:
    """Build a query for the top 10 screen names by mentions received and the top 10 by mentions sent."""
    return f"""
    WITH posts AS {posts}, accounts AS {users}, edges AS {edges_sql("posts", "accounts")},
    degrees AS (
        SELECT 'influencers' AS list, dst AS id, count(*) AS degree FROM edges GROUP BY dst
        UNION ALL SELECT 'influenced', src, count(*) FROM edges GROUP BY src)
    SELECT list, row_number() OVER (PARTITION BY list ORDER BY degree DESC, screen_name)::INT AS rank,
        screen_name, degree
    FROM (SELECT DISTINCT list, screen_name, degree FROM degrees JOIN accounts USING (id))
    QUALIFY rank <= 10"""


def ngrams_sql(posts: str, words_expr: str) -> str:
    """Build a subquery that explodes each post into one row per distinct ``ngram`` longer than six characters."""
    ngrams_expr = "list_distinct(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])"
    exploded = f"(SELECT *, unnest({ngrams_expr}) AS ngram FROM (SELECT *, {words_expr} AS words FROM {posts}))"
    return f"(SELECT * FROM {exploded} WHERE length(ngram) > 6)"


def _trim_field_sql(position: int) -> str:
    return (
        rf"regexp_replace(fields[{position}], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    )


def _cast_field_sql(position: int, field: StructField) -> str:
    pattern = "true|false" if isinstance(field.dataType, BooleanType) else "[+-]?[0-9]+"
    value = f"lower({_trim_field_sql(position)})"
    return f"if(regexp_full_match({value}, '{pattern}'), try_cast({value} AS {field.dataType.simpleString()}), NULL)"


def scan_sql(lines_table: str, schema: StructType) -> str:
    """Build a subquery that permissively parses a table of raw lines into ``schema``."""
    column_exprs = (
        (
            f"nullif(fields[{position}], '')"
            if isinstance(field.dataType, StringType)
            else _cast_field_sql(position, field)
        )
        + f" AS {field.name}"
        for position, field in enumerate(schema, 1)
    )
    return f"(SELECT {', '.join(column_exprs)} FROM (SELECT string_split(line, ',') AS fields FROM {lines_table}))"


def validate_sql(lines_table: str, schema: StructType) -> str:
    """Build a subquery that strictly parses raw lines, adding ``line``, ``reject_reason`` and ``bad_column``."""
    column_exprs = (
        (
            f"fields[{position}]"
            if isinstance(field.dataType, StringType)
            else f"if({_trim_field_sql(position)} = '', 0::{field.dataType.simpleString()}, {_cast_field_sql(position, field)})"
        )
        + f" AS {field.name}"
        for position, field in enumerate(schema, 1)
    )
    null_checks = " ".join(f"WHEN {name} ISNULL THEN '{name}'" for name in schema.names)
    return f"""(
        SELECT *, CASE WHEN is_short THEN NULL {null_checks} END AS bad_column,
            CASE WHEN is_short THEN 'too_few_fields' WHEN bad_column NOTNULL THEN 'bad_value' END AS reject_reason
        FROM (SELECT line, len(fields) < {len(schema)} AS is_short, {", ".join(column_exprs)}
              FROM (SELECT line, string_split(rtrim(line, ','), ',') AS fields FROM {lines_table})))"""


def accepted(lines_table: str, schema: StructType) -> str:
    """Build a subquery that returns the typed rows that pass strict validation."""
    return f"(SELECT {', '.join(schema.names)} FROM {validate_sql(lines_table, schema)} WHERE reject_reason ISNULL)"


POSTS = f"""(
    SELECT *, {parse_timestamp_sql("created_at")} AS posted_at, coalesce(retweeted_status_id > 0, false) AS is_retweet
    FROM tweets)"""

TIMESTAMPED_POSTS = (
    f"(SELECT *, posted_at::DATE AS day FROM {POSTS} WHERE posted_at NOTNULL)"
)

EDGES = edges_sql("tweets")

SIMPLE_EDGES = f"(SELECT DISTINCT src, dst FROM {EDGES} WHERE src <> dst)"

UNDIRECTED_EDGES = f"(SELECT DISTINCT unnest([src, dst]) AS src, unnest([dst, src]) AS dst FROM {SIMPLE_EDGES})"

FEED = """(
    SELECT * REPLACE (
            make_timestamp(epoch_us(created_at)) AS created_at, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts),
        author.id AS user_id,
        coalesce(list_has_any(string_split(lower(text), ' '), (SELECT list(term) FROM lexicon)), false) AS is_match
    FROM statuses)"""

MATCHING_STATUSES = f"(SELECT * FROM {FEED} WHERE is_match)"
