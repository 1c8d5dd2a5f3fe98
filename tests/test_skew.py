"""Test that skew-aware operators return the same results as their native Spark equivalents."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from platelot.operators.ordered import (
    SlicedRows,
    compute_exact_medians,
    with_row_number,
)
from platelot.operators.rows import (
    first_per_key,
    deduplicate_by_digest,
    top_k,
    unseen_rows,
)
from platelot.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    skew_aware_join,
    find_hot_keys,
    plan_salt_grid,
)
from tests.support import collect_column, make_df, settings, collect_tuples


def make_skewed_df(spark, num_rows, id_col, seed, hot=(0, None)):
    """Build a DataFrame skewed toward ``hot`` keys, with tied values and a unique ``id_col``."""
    rng = random.Random(seed)
    keys = [
        rng.choice(hot) if rng.random() < 0.6 else rng.randrange(40)
        for _ in range(num_rows)
    ]
    values = [(key, rng.choice([None, *range(6)]), n) for n, key in enumerate(keys)]
    return make_df(spark, f"key int, {id_col}_value int, {id_col} int", values)


def get_largest_partition_fraction(df):
    partition_sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_native_join(spark, how):
    left_df = make_skewed_df(spark, 150, "a", 1, hot=(0, 1, 99, None))
    # Key 3 is hot due to duplicates, which all hash to one salt cell and leave the others empty.
    duplicates_df = make_df(spark, "key int, b_value int, b int", [(3, 0, 0)] * 20)
    right_df = make_skewed_df(spark, 60, "b", 2, hot=(0, 2, 98, None)).union(
        duplicates_df
    )
    joined_df = skew_aware_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert collect_tuples(joined_df) == collect_tuples(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_incorrect_hot_key_estimate_does_not_change_result(spark):
    left_df = make_skewed_df(spark, 80, "a", 3)
    right_df = make_skewed_df(spark, 30, "b", 4, hot=(5,))
    joined_df = skew_aware_join(
        left_df,
        right_df,
        ["key"],
        "left",
        make_skewed_df(spark, 80, "c", 5, hot=(7, 8)),
    )
    assert collect_tuples(joined_df) == collect_tuples(
        left_df.join(right_df, "key", "left")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_split_across_partitions(spark, hot_side):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    dfs = [spark.range(20_000).select("id", key), spark.range(20_000).toDF("key")]
    left_df, right_df = dfs if hot_side == "left" else dfs[::-1]
    assert get_largest_partition_fraction(left_df.join(right_df, "key")) > 0.5
    with settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        assert (
            get_largest_partition_fraction(skew_aware_join(left_df, right_df, ["key"]))
            < 0.2
        )


def test_key_with_large_join_output_is_salted_even_if_neither_side_is_hot(spark):
    df = spark.range(99_000).select(lit(7).alias("key"))
    [(key, grid_rows, grid_cols)] = plan_salt_grid(df, df, ["key"]).collect()
    assert (
        key.key == 7 and grid_rows > 1 and grid_cols > 1 and grid_rows * grid_cols >= 32
    )


def test_finds_all_hot_keys_above_per_partition_threshold(spark):
    repeated_keys_df = spark.range(12_000 * 20).select(
        (col("id") % 12_000).alias("key")
    )
    df = repeated_keys_df.union(spark.range(-100, 0)).coalesce(1)
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "3", "spark.sql.shuffle.partitions": "4000"}
    ):
        assert find_hot_keys(df, ["key"]).count() == 12_000
    with settings(spark, {HOT_KEY_ROWS_SETTING: "3"}):
        assert find_hot_keys(df, ["key"]).isEmpty()


def test_unsupported_join_type_raises(spark):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.usefixtures("any_size")
def test_sliced_windows_match_native_windows(spark):
    df = make_skewed_df(spark, 300, "a", 6)
    order_by = [desc("a_value"), "a"]
    sliced = (
        SlicedRows.sort(df, "key", *order_by)
        .previous(["key"], "before", ["a_value", "a"])
        .running_sums(["key"], so_far=col("a"))
        .running_sums([], overall=lit(1))
        .group_sums(["key", "a_value"], tied=lit(1))
    )
    key_window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = df.select(
        "*",
        lag(struct("a_value", "a")).over(key_window),
        F.sum("a").over(key_window),
        row_number().over(Window.orderBy("key", *order_by)),
        count("*").over(Window.partitionBy("key", "a_value")),
    )
    assert collect_tuples(sliced.rows()) == collect_tuples(expected_df)


@pytest.mark.usefixtures("any_size")
def test_row_numbers_are_consecutive_with_ties_and_duplicates(spark):
    df = make_skewed_df(spark, 200, "a", 7)
    df = df.union(df)
    numbered_df = with_row_number(df, ["key"], [desc("a_value")], "n")
    native_row_number = row_number().over(
        Window.partitionBy("key").orderBy(desc("a_value"))
    )
    assert collect_tuples(numbered_df, "key", "n", "a_value") == collect_tuples(
        df.select("key", native_row_number, "a_value")
    )
    assert collect_tuples(numbered_df.drop("n")) == collect_tuples(df)


@pytest.mark.usefixtures("any_size")
def test_exact_medians(spark):
    rng = random.Random(8)
    groups = {
        key: [rng.randrange(50) / 2 for _ in range(key**3)] for key in range(1, 8)
    }
    df = make_df(
        spark, "key int, x double", [(key, x) for key in groups for x in groups[key]]
    )
    medians_df = compute_exact_medians(
        df.groupBy("key", "x").count(), ["key"], "x", "count"
    )
    assert dict(collect_tuples(medians_df)) == {
        key: statistics.median(xs) for key, xs in groups.items()
    }


def test_first_per_key_and_top_k_preserve_full_rows_and_null_keys(spark):
    df = make_df(
        spark, "k string, v int, w int", [(None, 2, 0), (None, 1, 9), ("a", 3, None)]
    )
    assert collect_tuples(first_per_key(df, ["k"], ["v"])) == [
        ("a", 3, None),
        (None, 1, 9),
    ]
    assert collect_tuples(top_k(df, [desc("v")], 2), "place", "v") == [(1, 3), (2, 2)]


def test_deduplication_uses_null_safe_equality_on_all_columns(spark):
    values = [(a, b) for a in (None, "", "a", "A", "ab") for b in (None, "", "a", "b")]
    df = make_df(spark, "a string, b string", values * 3)
    assert collect_tuples(deduplicate_by_digest(df)) == collect_tuples(df.distinct())
    existing_df = make_df(spark, df.schema, values[::2])
    assert collect_tuples(unseen_rows(df, existing_df)) == collect_tuples(
        make_df(spark, df.schema, values[1::2])
    )
