"""Helpers for running vectorised functions on size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from platelot.sources.shipping import ship_package

SLICE_BYTES = 2 << 20
_BYTES_PER_ROW = 64

# A task holds several copies of a batch and its result, in the JVM and in each Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and repair invalid UTF-8, as all operators expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of strings or lists into row slices of about ``limit`` in total length."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_func(values).fill_null(0).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def sliced_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | list],
    return_type: DataType,
    limit: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF whose working memory scales with ``limit``, not Spark's batch size.

    Slice boundaries are based on the UDF's first argument. ``func`` may return an Arrow array or a
    list. Also sets the session's Arrow batch byte limit if it is not already configured.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(c[row_slice] for c in columns))
            for row_slice in iter_slices(columns[0], limit)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)


def with_struct_fields(
    df: DataFrame, struct_col: Column, schema: StructType
) -> DataFrame:
    """Add each field of a struct as a column. Spark evaluates the struct only once."""
    return df.withColumns({name: struct_col[name] for name in schema.names})
