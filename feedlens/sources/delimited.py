"""Parse and serialize the unquoted comma-delimited format of raw capture files.

Every comma is a delimiter and quotes are literal, so a comma inside a value shifts the fields after it. There are
two parsing modes: :func:`scan` parses every line leniently, while :func:`validate` accepts or rejects each line.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from feedlens.functions.fields import (
    parse_numeric_id,
    cast_lenient,
    cast_strict,
    unquote,
)
from feedlens.plans.rows import with_columns_no_pushdown
from feedlens.plans.workspace import materialize
from feedlens.schemas import TWEETS

_DATE_PREFIX_PATTERN = r"\A[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


@dataclass(frozen=True)
class ValidationResult:
    """Typed ``accepted`` rows and ``rejected`` lines. Each input line appears in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def scan(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into a row. Empty, missing and malformed fields become null; extra fields are ignored."""
    split_df = lines.select(F.split("line", ",", len(schema) + 1).alias("fields"))
    return split_df.select(
        *(
            cast_lenient(F.get("fields", index), field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        )
    )


def validate(
    lines: DataFrame,
    schema: StructType,
    null_token: str | None = None,
    required: Sequence[str] = (),
) -> ValidationResult:
    """Split the input into accepted rows and rejected lines using :func:`parse_with_reject_reason`."""
    parsed_df = parse_with_reject_reason(lines, schema, null_token, required)
    return ValidationResult(
        accepted=parsed_df.where(F.isnull("reject_reason")).select(*schema.names),
        rejected=parsed_df.where(F.isnotnull("reject_reason")).select(
            "line", "reject_reason", "bad_column"
        ),
    )


def validate_materialized(
    lines: DataFrame,
    schema: StructType,
    null_token: str | None = None,
    required: Sequence[str] = (),
    keep: Sequence[str] | None = None,
) -> ValidationResult:
    """Like :func:`validate`, but materialize to a scratch table so jobs that use both outputs parse only once.

    The table stores the ``keep`` columns (all by default) of accepted rows and the raw text of rejected lines.
    """
    is_valid = F.isnull("reject_reason")
    outputs = {
        "accepted": F.when(is_valid, F.struct(*(keep or schema.names))),
        "rejected": F.when(~is_valid, F.struct("line", "reject_reason", "bad_column")),
    }
    result_df = materialize(
        parse_with_reject_reason(lines, schema, null_token, required)
        .withColumns(outputs)
        .select(*outputs)
    )
    return ValidationResult(
        **{
            name: result_df.where(F.isnotnull(name)).select(f"{name}.*")
            for name in outputs
        }
    )


def parse_with_reject_reason(
    lines: DataFrame,
    schema: StructType,
    null_token: str | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse each ``line`` into typed columns, setting ``reject_reason`` if any field is missing or invalid.

    Trailing empty fields count as missing, extra fields are ignored, and blank numbers and booleans become 0 and
    false. A field equal to ``null_token`` is treated as empty; pass ``"null"`` to read :func:`serialize` output.
    Numeric columns listed in ``required`` must be nonzero.

    The reason is ``too_few_fields``, or ``bad_value`` with the first invalid column named in ``bad_column``.
    """

    def get_field(index: int) -> Column:
        raw_value = F.get("fields", index)
        return (
            raw_value
            if null_token is None
            else F.when(raw_value == null_token, "").otherwise(raw_value)
        )

    trimmed_line = F.expr("trim(TRAILING ',' FROM line)")
    split_df = lines.select(
        "line", F.split(trimmed_line, ",", len(schema) + 1).alias("fields")
    )
    values = {
        field.name: cast_strict(get_field(index), field.dataType)
        for index, field in enumerate(schema)
    }
    values |= {name: F.nullifzero(values[name]) for name in required}
    parsed_df = with_columns_no_pushdown(
        split_df, is_complete=F.size("fields") >= len(schema), **values
    )

    non_string_columns = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    bad_column = F.coalesce(
        *(F.when(F.isnull(name), name) for name in non_string_columns),
        F.lit(None).cast("string"),
    )
    return parsed_df.withColumn(
        "bad_column", F.when(F.col("is_complete"), bad_column)
    ).withColumn(
        "reject_reason",
        F.when(~F.col("is_complete"), "too_few_fields").when(
            F.isnotnull("bad_column"), "bad_value"
        ),
    )


def serialize(df: DataFrame) -> DataFrame:
    """Serialize each row to a comma-delimited ``line`` without quoting or escaping, writing nulls as ``null``."""
    values = F.array(*(F.col(name).cast("string") for name in df.columns))
    return df.select(F.array_join(values, ",", "null").alias("line"))


def recover_shifted_tweets(lines: DataFrame) -> DataFrame:
    """Recover tweets from lines that have extra fields because the tweet text contains commas.

    Fields after the text are indexed from the end of the line. A line is recovered only if it starts with an id
    and has a date at the expected ``created_at`` position; everything between the two is the text.
    """

    def get_field_from_end(name: str) -> Column:
        return F.try_element_at("fields", F.lit(TWEETS.names.index(name) - len(TWEETS)))

    extra_field_count = F.size("fields") - len(TWEETS)
    split_df = with_columns_no_pushdown(
        lines.select("line"), fields=F.split("line", ",")
    )
    split_df = split_df.where(
        (extra_field_count > 0)
        & get_field_from_end("created_at").rlike(_DATE_PREFIX_PATTERN)
    )
    recovered_df = split_df.select(
        parse_numeric_id(F.get("fields", 0)).alias("id"),
        F.array_join(F.slice("fields", F.lit(2), extra_field_count + 1), ",").alias(
            "text"
        ),
        get_field_from_end("created_at").alias("created_at"),
        parse_numeric_id(get_field_from_end("user_id")).alias("user_id"),
        get_field_from_end("lang").alias("lang"),
    )
    return recovered_df.where(F.isnotnull("id")).withColumn(
        "text", unquote(F.col("text"))
    )
