"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace (space, and tab through carriage return), for use inside a regex character class.
BLANKS = r"\x20\x09-\x0D"


def text_or_empty(column: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def words_of(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{BLANKS}]+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns, overwriting any with the same names.

    The struct is wrapped in a generator so that predicate pushdown cannot duplicate and re-evaluate its expression.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    temp_col = "_" * (max(map(len, [*df.columns, *field_names])) + 1)
    struct_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col)).drop(
        *field_names
    )
    return struct_df.select("*", f"{temp_col}.*").drop(temp_col)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``labels``, join them to ``docs``, and return ``text`` and ``label``.

    The join key is ``doc_id``; label rows with a null key or label are dropped. Sampling by a hash of the ID makes
    the result deterministic. The size limit allows the sample to be broadcast, so no text is shuffled.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_examples)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
