"""Window functions and exact medians over groups that are too large for one task.

A Spark window sends each group to a single task. Here the rows are instead range-partitioned into
evenly sized slices, so a large group spans many slices. Windows are evaluated within each slice,
and the carry-over from the group's other slices is joined in afterwards.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from platelot.operators.rows import SortOrder
from platelot.operators.skew import find_hot_keys, repartition_by_row_count
from platelot.sources.scratch import materialize

_SLICE = "_slice"
_GROUP = "_group"
_CARRY_OVER = "_carry"


@dataclass(frozen=True)
class SlicedRows:
    """A DataFrame range-partitioned into slices. Chain methods to add columns, then call ``rows()``.

    The ``keys`` passed to a method must be a prefix of the sort order. Rows that tie on every sort
    column share a slice, so the sort key should be close to unique.
    """

    sliced: DataFrame
    order: tuple[Column | str, ...]
    # The first row of every slice; None if there is only one slice.
    heads: DataFrame | None

    @classmethod
    def sort(cls, df: DataFrame, *order: Column | str) -> "SlicedRows":
        """Range-partition and materialize ``df``, as recomputing could change slice boundaries."""
        partitioned = df.repartitionByRange(*order)
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        if len(sliced.inputFiles()) < 2:
            return cls(sliced, order, None)
        row_number = F.row_number().over(Window.partitionBy(_SLICE).orderBy(*order))
        heads = sliced.withColumn("_place", row_number).where(col("_place") == 1)
        return cls(sliced, order, materialize(heads))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.sliced.drop(_SLICE)

    def running_sums(self, keys: Sequence[str], **values: Column) -> "SlicedRows":
        """Add a per-group cumulative sum of each non-null value, including the current row."""
        slice_window = self._in_order(keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prior_slices = _cross_slice_window().rowsBetween(Window.unboundedPreceding, -1)
        return self._sums(
            keys, values, slice_window, lambda total: F.sum(total).over(prior_slices)
        )

    def group_sums(self, keys: Sequence[str], **values: Column) -> "SlicedRows":
        """Add the group total of each non-null value to every row."""
        slice_window = Window.partitionBy(_SLICE, *keys)
        group_window = Window.partitionBy(_GROUP)
        return self._sums(
            keys,
            values,
            slice_window,
            lambda total: F.sum(total).over(group_window) - total,
        )

    def previous(
        self, keys: Sequence[str], output_col: str, columns: Sequence[str]
    ) -> "SlicedRows":
        """Add a struct of ``columns`` from the group's previous row, or null for its first row."""
        value = struct(*columns)
        local_lag = lag(value).over(self._in_order(keys))
        if self.heads is None:
            return replace(self, sliced=self.sliced.withColumn(output_col, local_lag))
        is_last_in_slice = lead(lit(False), default=True).over(self._in_order(keys))
        last_rows = (
            self._split_groups(keys)
            .withColumn("_ends", is_last_in_slice)
            .where("_ends")
        )
        carry_overs = last_rows.select(
            _GROUP, _SLICE, lag(value).over(_cross_slice_window()).alias(_CARRY_OVER)
        )
        return self._carried(
            keys, carry_overs, {output_col: coalesce(local_lag, _CARRY_OVER)}
        )

    def _sums(self, keys, values, slice_window, carry_over_fn) -> "SlicedRows":
        sums = {name: F.sum(value).over(slice_window) for name, value in values.items()}
        if self.heads is None:
            return replace(self, sliced=self.sliced.withColumns(sums))
        slice_totals = (
            self._split_groups(keys)
            .groupBy(_GROUP, _SLICE)
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        )
        carry_over = struct(*(carry_over_fn(col(name)).alias(name) for name in values))
        sums = {
            name: sums[name] + coalesce(col(_CARRY_OVER)[name], lit(0))
            for name in values
        }
        return self._carried(
            keys,
            slice_totals.select(_GROUP, _SLICE, carry_over.alias(_CARRY_OVER)),
            sums,
        )

    def _split_groups(self, keys: Sequence[str]) -> DataFrame:
        """Return the rows of groups that start a slice. Only these can span multiple slices."""
        boundary_groups = self.heads.select(struct(*keys).alias(_GROUP))
        keyed = self.sliced.withColumn(_GROUP, struct(*keys))
        return keyed.join(broadcast(boundary_groups), _GROUP, "left_semi")

    def _carried(
        self, keys, carry_overs: DataFrame, columns: dict[str, Column]
    ) -> "SlicedRows":
        # Safe to broadcast: each slice has at most two carry-overs, for its first and last groups.
        keyed = self.sliced.withColumn(_GROUP, struct(*keys))
        joined = keyed.join(broadcast(carry_overs), [_GROUP, _SLICE], "left")
        return replace(
            self, sliced=joined.withColumns(columns).drop(_GROUP, _CARRY_OVER)
        )

    def _in_order(self, keys: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(_SLICE, *keys).orderBy(*self.order[len(keys) :])


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_SLICE)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. Ties are broken arbitrarily.

    Only hot keys incur the cost of slicing; the rest use a standard window. Hot keys are detected
    in ``row_keys`` if given: a cheaper DataFrame with roughly the same key distribution as ``df``.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    row_keys = df if row_keys is None else row_keys
    hot_keys = materialize(find_hot_keys(row_keys, keys))
    num_rows = row_keys.count()
    if hot_keys.isEmpty():
        return repartition_by_row_count(df, keys, num_rows).withColumn(
            output_col, row_number
        )
    is_hot = struct(*keys) == col("hot_key")
    regular_df = df.join(broadcast(hot_keys), is_hot, "left_anti")
    numbered_regular = repartition_by_row_count(regular_df, keys, num_rows).withColumn(
        output_col, row_number
    )
    hot_df = df.join(broadcast(hot_keys), is_hot, "left_semi")
    with_tiebreaker = hot_df.withColumn("_tie", xxhash64(*df.columns))
    numbered_hot = SlicedRows.sort(with_tiebreaker, *keys, *order, "_tie").running_sums(
        keys, **{output_col: lit(1)}
    )
    return numbered_regular.unionByName(numbered_hot.rows().drop("_tie"))


def with_rank_ranges(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each value's rank range to a histogram with one row per group and value.

    The range runs from ``first_rank`` to ``last_rank``; ``group_rows`` is the group's total count.
    """
    ranked = (
        SlicedRows.sort(histogram, *keys, value_col)
        .running_sums(keys, last_rank=col(count_col))
        .group_sums(keys, group_rows=col(count_col))
    )
    return ranked.rows().withColumn("first_rank", col("last_rank") - col(count_col) + 1)


def compute_exact_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` from a histogram with one row per group and non-null value.

    Spark's built-in ``median`` holds a group's distinct values in one task's memory, which works
    for scores but not for high-cardinality values such as monetary amounts.
    """
    ranked = with_rank_ranges(histogram, keys, value_col, count_col)
    mid_rank = (col("group_rows") + 1) / 2
    covers_median = (col("first_rank") <= ceil(mid_rank)) & (
        col("last_rank") >= floor(mid_rank)
    )
    median = F.min(value_col) / 2 + F.max(value_col) / 2
    return ranked.where(covers_median).groupBy(*keys).agg(median.alias("median"))
