"""Level-wise (Apriori) frequent itemset mining (Agrawal and Srikant, 1994).

MLlib's FP-growth builds one in-memory tree per item, so a common item's tree grows with the data.
Here each level is a scan with map-side aggregation, and only candidate counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    posexplode,
    size,
    sort_array,
)

from platelot.operators.rows import union_all
from platelot.operators.skew import skew_aware_join
from platelot.sources.scratch import materialize, release


def find_frequent_itemsets(
    basket_items: DataFrame, basket_keys: Sequence[str], item_col: str, min_support: int
) -> DataFrame:
    """Return each sorted ``itemset`` found in at least ``min_support`` baskets, with its ``support``.

    ``basket_items`` must have one row per basket and non-null item. It is scanned twice.
    """
    counts = basket_items.groupBy(item_col).agg(count("*").alias("support"))
    frequent_items = materialize(counts.where(col("support") >= min_support))

    # Drop infrequent items before collecting, to bound basket size by the number of frequent items.
    baskets = materialize(
        skew_aware_join(basket_items, frequent_items, [item_col], "left_semi")
        .groupBy(*basket_keys)
        .agg(sort_array(collect_list(item_col)).alias("rest"))
        .where(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("copies"))
    )
    levels = [frequent_items.select(array(item_col).alias("itemset"), "support")]
    prefixes = _extend_itemsets(baskets.withColumn("itemset", F.slice("rest", 1, 0)))
    while True:
        candidates = _extend_itemsets(prefixes)
        counts = candidates.groupBy("itemset").agg(F.sum("copies").alias("support"))
        frequent_itemsets = materialize(counts.where(col("support") >= min_support))
        if frequent_itemsets.isEmpty():
            release(baskets, prefixes, frequent_itemsets)
            return union_all(levels)
        levels.append(frequent_itemsets)
        prev_prefixes = prefixes
        extendable = candidates.where(size("rest") > 0)
        prefixes = materialize(
            skew_aware_join(extendable, frequent_itemsets, ["itemset"], "left_semi")
        )
        release(prev_prefixes)


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Generate candidates by extending each itemset with each later item in its basket."""
    exploded = prefixes.select("*", posexplode("rest").alias("position", "item"))
    return exploded.select(
        array_append("itemset", col("item")).alias("itemset"),
        F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        "copies",
    )
