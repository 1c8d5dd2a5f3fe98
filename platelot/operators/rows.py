"""Helpers for unions, top-k selection, row comparison and deduplication."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    unhex,
    unix_micros,
)

SortOrder = Sequence[Column | str]

DIGEST = "_digest"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending ``source_col`` to identify each row's source."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality join condition on ``columns``."""
    return [left[name].eqNullSafe(right[name]) for name in columns]


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort keys for breaking ties."""
    return [asc_nulls_last(name) for name in columns]


def top_k(
    df: DataFrame, order: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1. Each task emits at most ``k`` rows."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1. Null is treated as a regular key.

    Spark also applies the limit in each task before the shuffle, so a hot key shuffles at most
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row according to ``order``."""
    return top_k_per_key(df, keys, order, 1, "_place").drop("_place")


def row_digest(df: DataFrame) -> Column:
    """Return a SHA-256 digest for comparing flat rows without shuffling all their columns.

    The digest includes each value's length, so nulls and separators cannot cause collisions.
    """

    def to_canonical_string(name: str, dtype: str) -> Column:
        # Adding zero normalises -0.0 to 0.0. Epoch microseconds avoid ambiguous local times (DST).
        canonical_by_type = {"double": col(name) + 0.0, "timestamp": unix_micros(name)}
        return canonical_by_type.get(dtype, col(name)).cast("string")

    values = [
        col(c) if dtype == "string" else to_canonical_string(c, dtype)
        for c, dtype in df.dtypes
    ]
    lengths = array(*map(octet_length, values)).cast("string")
    return unhex(sha2(concat_ws(",", lengths, *values), 256))


def with_digest(df: DataFrame) -> DataFrame:
    """Add the ``row_digest`` of all columns as ``DIGEST``."""
    return df.withColumn(DIGEST, row_digest(df))


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Remove duplicate rows like ``df.distinct()``, while still allowing column pruning.

    ``distinct`` has to shuffle every column, however wide. Here Spark shuffles only the digest and
    the columns used downstream.
    """
    return first_per_key(with_digest(df), [DIGEST], [lit(0)]).drop(DIGEST)


def unseen_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in the much larger ``existing`` table.

    ``existing`` must have the same columns or their ``DIGEST``. Only its digests are shuffled.
    """
    if DIGEST not in existing.columns:
        existing = with_digest(existing.select(*incoming.columns))
    deduplicated = first_per_key(with_digest(incoming), [DIGEST], [lit(0)])
    existing_digests = existing.select(DIGEST).distinct()
    return deduplicated.join(existing_digests, DIGEST, "left_anti").select(
        *incoming.columns
    )
