"""Read the feed of nested statuses from files that a receiver writes to a landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.times import parse_date_text
from feedlens.plans.rows import with_columns_no_pushdown
from feedlens.schemas import JSON_STATUSES, STATUSES
from feedlens.sources.delimited import ValidationResult
from feedlens.sources.lines import create_file_stream_reader

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def stream_statuses(
    spark: SparkSession, source: str, source_format: str = "parquet"
) -> DataFrame:
    """Stream statuses from the ``parquet`` or ``json`` files that land in ``source``.

    JSON lines that are not valid statuses are dropped here; ``streaming.ingest.FeedIngest`` quarantines them.
    """
    if source_format == "parquet":
        return create_file_stream_reader(spark).schema(STATUSES).parquet(source)
    if source_format == "json":
        return validate_statuses(
            parse_json_lines(stream_json_lines(spark, source))
        ).accepted
    raise ValueError(
        f"the feed is read from 'parquet' or 'json' files, not {source_format!r}"
    )


def stream_json_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream each ``line`` of the files in ``source``, using the file modification time as ``arrival_ts``."""
    raw_df = create_file_stream_reader(spark).text(source)
    return raw_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
    )


def _is_one_json_object(line: Column) -> Column:
    """Check whether a line is exactly one complete JSON object.

    ``from_json`` partially parses truncated objects and ignores trailing content. To detect both, wrap the line in
    an array with its own hash as a sentinel, which parses as the second element only after a single complete value.
    """
    sentinel = F.xxhash64(line).cast("string")
    items = F.from_json(
        F.concat(F.lit("["), line, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return line.rlike(r"\A[ \t]*\{") & F.get(items, 1).eqNullSafe(sentinel)


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Add a parsed ``status`` column, which is null unless the line is one complete JSON object."""
    line = F.col("line")
    return with_columns_no_pushdown(
        lines,
        status=F.when(
            _is_one_json_object(line), F.from_json(line, JSON_STATUSES, _STRICT_JSON)
        ),
    )


def validate_statuses(parsed_df: DataFrame) -> ValidationResult:
    """Accept parsed objects with a 64-bit integer ``id`` as typed statuses and reject all other lines."""
    is_valid = F.isnotnull("status.id")
    author = F.col("author").withField(
        "created_at", parse_date_text("author.created_at")
    )
    accepted_df = (
        parsed_df.where(is_valid)
        .select("status.*", "arrival_ts")
        .withColumns({"created_at": parse_date_text("created_at"), "author": author})
    )
    reason = (
        F.when(F.trim("line") == "", "empty")
        .when(F.isnull("status"), "not_an_object")
        .otherwise("no_id")
    )
    rejected_df = parsed_df.where(~is_valid).select(
        "line", reason.alias("reject_reason")
    )
    return ValidationResult(accepted_df.select(*STATUSES.names), rejected_df)
