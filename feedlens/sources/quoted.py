"""Parse and serialize the lossless quoted CSV format.

A field either contains no double quotes, or is enclosed in them with embedded quotes doubled. The writer quotes
all strings and writes nulls as empty fields, so null, the empty string and the string ``null`` stay distinct.
"""

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from feedlens.functions.fields import cast_lenient, quote, unquote
from feedlens.sources.delimited import ValidationResult

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def validate(lines: DataFrame, schema: StructType) -> ValidationResult:
    """Accept lines that are one correctly quoted record with the schema's field count. Empty fields become null.

    A malformed line never affects the next one. The ``reject_reason`` is ``bad_quoting`` or ``wrong_field_count``.
    """
    terminated = F.concat("line", F.lit(","))
    is_valid = terminated.rlike(rf"\A(?:{_FIELD},){{{len(schema)}}}\z")
    split_df = lines.where(is_valid).select(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD}),"), 1).alias("fields")
    )
    values = (
        cast_lenient(unquote(F.get("fields", index)), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    reason = F.when(
        terminated.rlike(rf"\A(?:{_FIELD},)++\z"), "wrong_field_count"
    ).otherwise("bad_quoting")
    return ValidationResult(
        split_df.select(*values),
        lines.where(~is_valid).select("line", reason.alias("reject_reason")),
    )


def serialize(rows: DataFrame) -> DataFrame:
    """Serialize each row to a CSV record in the ``line`` column, preserving line breaks inside quoted values."""
    fields = (
        (
            quote(F.col(field.name))
            if isinstance(field.dataType, StringType)
            else F.col(field.name).cast("string")
        )
        for field in rows.schema
    )
    return rows.select(F.array_join(F.array(*fields), ",", "").alias("line"))


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files of records produced by :func:`serialize`. A malformed record fails the job."""
    return spark.read.options(
        multiLine=True,
        lineSep="\n",
        escape='"',
        # This defaults to the NUL character, which would then be dropped when next to a quote.
        charToEscapeQuoteEscaping='"',
        mode="FAILFAST",
        # Spark reads any field equal to this as null, even if quoted, so it must not collide with a real value.
        nullValue=uuid.uuid4().hex,
    ).csv(path, schema)


def fingerprint_aggregates(columns: list[str]) -> dict[str, Column]:
    """Return the named aggregates used by :func:`fingerprint`, so they can be observed during a write."""
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    return {
        "row_count": F.count("*"),
        "checksum": F.sum(row_hash.cast("decimal(38,0)")),
    }


def fingerprint(rows: DataFrame) -> Row:
    """Compute the row count and an order-independent checksum without shuffling the input rows."""
    return rows.agg(
        *(
            metric.alias(name)
            for name, metric in fingerprint_aggregates(rows.columns).items()
        )
    ).first()
