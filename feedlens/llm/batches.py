"""Apply vectorized functions to a column in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.llm.columns import with_struct_fields

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Vectorized code uses tens of bytes per byte of text; this slice size keeps the working set in the CPU cache.
SLICE_BYTES = 256 << 10


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of the strings or lists in ``input_col``.

    Each slice totals about ``slice_size`` bytes or elements, and values are never split. Only ``input_col`` is sent
    to Python. Spark's default batch size suits short values, so the session's limit is set to ``BATCH_BYTES`` unless
    already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def as_struct(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(result_type)
    def compute_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [as_struct(compute(chunk)) for chunk in _iter_slices(values, slice_size)]
        )

    return with_struct_fields(df, compute_batch(input_col))


def _iter_slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    split_indices = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    return (
        values[start:end] for start, end in pairwise([0, *split_indices, len(values)])
    )
