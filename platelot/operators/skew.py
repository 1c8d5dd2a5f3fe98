"""Hot key detection, skew-aware joins and repartitioning."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from platelot.sources.scratch import materialize, release

# A key with no more rows than this is never worth splitting between tasks.
HOT_KEY_ROWS_SETTING = "spark.platelot.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# The maximum number of full rows that a task should hold while sorting or grouping.
TASK_ROWS_SETTING = "spark.platelot.taskRows"
DEFAULT_TASK_ROWS = 250_000
_SAMPLES_PER_TASK = 100

# Splits are hash-partitioned, so each task needs many of them for the load to be balanced.
SPLITS_PER_TASK = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a batch DataFrame, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def repartition_if_small(
    rows: DataFrame, key: str, size_bytes: int | None = None
) -> DataFrame:
    """Repartition rows across all cores by a unique key, ahead of expensive parsing.

    Input that is large enough to give each core its own input split is returned unchanged. For a
    stream, ``size_bytes`` is an upper bound on the size of a batch.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows) if size_bytes is None else size_bytes
    if size_bytes >= num_cores * _get_sql_conf(rows).filesMaxPartitionBytes():
        return rows
    return rows.repartition(num_cores, key)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate ``num_rows``.

    A grouping, window or join on those keys then needs no shuffle of its own.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(num_rows / _get_rows_per_task(spark))
    if num_partitions <= 1:
        return rows.repartition(*keys)
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(max(num_partitions, min_partitions), *keys)


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Compute ``rows.distinct()`` in bounded memory, for stored rows that are mostly unique.

    Plain ``distinct`` first aggregates each input split in memory, at many times its size on disk.
    """
    num_rows = rows.count()
    return repartition_by_row_count(
        _pre_deduplicate_hot_rows(rows, num_rows), rows.columns, num_rows
    ).distinct()


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a ``hot_key`` struct for every key with a disproportionate share of the rows."""
    key_sizes = rows.groupBy(*keys).agg(count("*").alias("_work"))
    return _find_oversized_keys(key_sizes).select(struct(*keys).alias("hot_key"))


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_keys: DataFrame | None = None,
    deal_by: Sequence[str] = (),
    distinct_left: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` without sending all of a hot key to one task.

    A right side within Spark's broadcast threshold needs no shuffle and so no skew handling.
    Otherwise, hot keys are detected and salted. Adaptive query execution alone is not enough: it
    splits neither a side that was just aggregated nor the right side of a left join.

    Two arguments affect only performance. ``left_keys`` is counted in place of the left side: any
    cheaper DataFrame with about the same keys. ``deal_by`` names the columns hashed for the salt:
    narrow columns, of either side, that distinguish most rows of a key. A side without any is
    salted on all of its columns, which prevents column pruning.

    With ``distinct_left``, a stored left side is deduplicated in the join's own shuffle.
    """
    keys = list(keys)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    if fits_broadcast(right):
        return (deduplicate_rows(left) if distinct_left else left).join(
            right, keys, how
        )
    num_rows = left.count() if distinct_left else 0
    left = _pre_deduplicate_hot_rows(left, num_rows)

    def prepare_left(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        return (
            repartition_by_row_count(rows, join_keys, num_rows).distinct()
            if distinct_left
            else rows
        )

    for key in keys:
        right = right.where(col(key).isNotNull())
    if how in ("left_semi", "left_anti"):
        right = right.select(*keys).distinct()
    salt_grid = materialize(
        plan_salt_grid(left if left_keys is None else left_keys, right, keys)
    )
    if salt_grid.isEmpty():
        release(salt_grid)
        return prepare_left(left, keys).join(right, keys, how)
    if distinct_left:
        deal_by = [
            name
            for name in dict.fromkeys([*left.columns, *deal_by])
            if name not in keys
        ]
    return salted_join(left, right, keys, salt_grid, how, deal_by, prepare_left)


def plan_salt_grid(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number of salt values for each side of each hot key, including null keys.

    A key's work is the greatest of its left row count, its right row count and their product. The
    grid is shaped to minimize row replication.
    """
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    left_count = count_if("_is_left")
    right_count = count_if(~col("_is_left"))
    key_sizes = tagged_keys.groupBy(*keys).agg(
        greatest(
            left_count, right_count, left_count.cast("double") * right_count
        ).alias("_work"),
        try_divide(left_count, right_count).alias("_ratio"),
    )
    num_splits = col("_pieces")
    num_left_salts = greatest(
        least(F.round(sqrt(num_splits * col("_ratio"))), num_splits), lit(1)
    )
    return _find_oversized_keys(key_sizes).select(
        struct(*keys).alias("hot_key"),
        num_left_salts.cast("int").alias("_lines"),
        ceil(num_splits / num_left_salts).cast("int").alias("_columns"),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_grid: DataFrame,
    how: str = "inner",
    deal_by: Sequence[str] = (),
    prepare_left: Callable[
        [DataFrame, Sequence[str]], DataFrame
    ] = lambda rows, join_keys: rows,
) -> DataFrame:
    """Join two DataFrames, salting the hot keys in a materialized ``plan_salt_grid`` result.

    A hot key's left rows are hashed to one ``_line`` and replicated across every ``_column``, and
    its right rows the other way round, so every pair matches in exactly one grid cell. Other keys
    are not replicated. ``prepare_left`` may repartition the salted left rows by the given columns.
    """
    left = _with_salt_columns(
        left, keys, salt_grid, deal_by, dealt="_line", copied="_column"
    )
    right = _with_salt_columns(
        right, keys, salt_grid, deal_by, dealt="_column", copied="_line"
    )
    right = right.drop("_lines", "_columns").withColumn("_matched", lit(True))
    salted_keys = [*keys, "_line", "_column"]
    joined = prepare_left(left, salted_keys).join(right, salted_keys, how)
    if how == "left":
        # A key that is split on the right has matches, even if one of its cells is empty.
        joined = joined.where(col("_matched") | (col("_columns") == 1))
    return joined.drop("_line", "_lines", "_column", "_columns", "_matched")


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _pre_deduplicate_hot_rows(rows: DataFrame, num_rows: int) -> DataFrame:
    """Deduplicate, before repartitioning, rows whose duplicates would fill half a task or more.

    They are found by sampling, and there are at most two per task. Other duplicates are kept.
    """
    rows_per_task = _get_rows_per_task(rows.sparkSession)
    if num_rows <= rows_per_task:
        return rows
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    row_hash = xxhash64(*rows.columns)
    sample_counts = rows.sample(fraction, seed=0).groupBy(row_hash).count()
    hot_hashes = [
        row[0]
        for row in sample_counts.where(
            col("count") > fraction * rows_per_task / 2
        ).collect()
    ]
    if not hot_hashes:
        return rows
    return rows.where(~row_hash.isin(hot_hashes)).union(
        rows.where(row_hash.isin(hot_hashes)).distinct()
    )


def _find_oversized_keys(key_sizes: DataFrame) -> DataFrame:
    """Return the keys whose ``_work`` needs several splits, with the count in ``_pieces``.

    A split is a fixed share of the total work. So there are fewer such keys than
    ``SPLITS_PER_TASK`` times the number of tasks, and they can be broadcast without truncation.
    """
    spark = key_sizes.sparkSession
    split_size = key_sizes.agg(F.sum("_work")).scalar() / (
        SPLITS_PER_TASK * get_shuffle_partitions(spark)
    )
    min_split_size = int(
        spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    num_splits = ceil(col("_work") / greatest(split_size, lit(min_split_size)))
    return key_sizes.withColumn("_pieces", num_splits).where(col("_pieces") > 1)


def _with_salt_columns(
    rows: DataFrame,
    keys: Sequence[str],
    salt_grid: DataFrame,
    deal_by: Sequence[str],
    dealt: str,
    copied: str,
) -> DataFrame:
    with_grid = (
        rows.withColumn("hot_key", struct(*keys))
        .join(broadcast(salt_grid), "hot_key", "left")
        .drop("hot_key")
        .fillna(1, ["_lines", "_columns"])
    )
    # Salt by content hash, not at random, so a row goes to the same cell when its task is retried.
    hash_columns = [name for name in deal_by if name in rows.columns] or rows.columns
    num_salts = col(f"{dealt}s")
    salt = when(
        num_salts > 1, pmod(xxhash64(*hash_columns), num_salts).cast("int")
    ).otherwise(0)
    replica_salts = sequence(lit(0), col(f"{copied}s") - 1)
    return with_grid.withColumn(dealt, salt).withColumn(copied, explode(replica_salts))


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
