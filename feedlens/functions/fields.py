"""Parse the fields of delimited records into typed values.

Spark's built-in casts are too permissive for validation: they accept ``yes`` and ``1`` as booleans. Fields are
therefore validated with a regex, and the cast is used only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType

_PADDING = r"[\x00-\x20]*"


def _matches_padded(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A{_PADDING}(?:{pattern}){_PADDING}\z")


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def cast_lenient(field: Column, data_type: DataType) -> Column:
    """Cast to string, boolean or integer, returning null if empty or invalid. Booleans and integers may be padded."""
    if isinstance(data_type, StringType):
        return empty_as_null(field)
    pattern = "(?i)true|false" if isinstance(data_type, BooleanType) else "[+-]?[0-9]+"
    return F.when(_matches_padded(field, pattern), field.try_cast(data_type))


def cast_strict(field: Column, data_type: DataType) -> Column:
    """Cast to boolean or integer, mapping blanks to false or 0 and invalid values to null. Strings pass through."""
    if isinstance(data_type, StringType):
        return field
    is_blank = field.rlike(rf"\A{_PADDING}\z")
    return F.coalesce(
        cast_lenient(field, data_type), F.when(is_blank, F.lit(0).cast(data_type))
    )


def parse_numeric_id(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint. Return null for any other input or on overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def quote(text: Column) -> Column:
    """Wrap the text in double quotes, escaping embedded quotes by doubling them."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def unquote(field: Column) -> Column:
    """Reverse :func:`quote`. Unquoted fields are returned unchanged."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
