"""DataFrame reshaping helpers shared by several plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NUMBERS_PER_ROW = 10_000


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown for later filters on them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would reparse every line
    or date for each condition. It does not push these filters below a generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    values_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(values_struct)))


def explode_variants(*variants: dict[str, Column]) -> Column:
    """Return a generator column that emits one row per variant. All variants must define the same columns."""
    structs = (
        F.struct(*(column.alias(name) for name, column in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, splitting long ranges across tasks in chunks."""
    chunk_starts = F.explode(F.sequence(first, last, F.lit(_NUMBERS_PER_ROW)))
    chunks_df = (
        df.where(first <= last)
        .withColumn("_start", chunk_starts)
        .repartition(*df.columns, "_start")
    )
    chunk_start = F.col("_start")
    numbers = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + (_NUMBERS_PER_ROW - 1), last))
    )
    return chunks_df.withColumn(output_col, numbers).drop("_start")
