"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges every node into a representative chosen from itself and its neighbours. The
graph shrinks by a constant factor per iteration regardless of topology, so even a long chain takes
a logarithmic number of iterations. Fully contracted components drop out of the edge list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from platelot.operators.skew import skew_aware_join, fits_broadcast
from platelot.sources.scratch import materialize, release


def label_components(
    df: DataFrame, node_col: str, raw_edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col``, identifying the connected component of each row's ``node_col``.

    ``raw_edges`` is a two-column undirected edge list and may contain duplicates. Each component
    is labelled with one of its nodes, and an isolated node is its own label.
    """
    edges = _normalize_edges(raw_edges.toDF("a", "b"))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, len(mappings)))
        mappings.append(mapping)
        partly_relabelled = _relabel_nodes(edges, "a", mapping)
        contracted = _normalize_edges(
            _relabel_nodes(partly_relabelled, "b", mapping, same_keys=edges)
        )
        release(edges)
        edges = contracted
    release(edges)
    labelled = _apply_label_mappings(
        df.withColumn(label_col, col(node_col)), label_col, mappings
    )
    return labelled.select(*dict.fromkeys([*df.columns, label_col]))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    no_self_loops = edges.where(col("a") != col("b"))
    ordered = no_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to a ``leader``. Any neighbour is valid, so the choice only affects speed.

    Random ordering only halves a star graph. The first iteration therefore picks the minimum node,
    collapsing the stars that callers build around it. On later even iterations, each leaf picks
    its only neighbour.
    """

    def sort_key(node_col: str) -> Column:
        priority = xxhash64(node_col, lit(iteration)) if iteration else lit(0)
        return struct(priority.alias("draw"), col(node_col).alias("node"))

    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    leader = least(sort_key("node"), F.min(sort_key("neighbour")))["node"]
    if iteration and iteration % 2 == 0:
        leader = when(count("*") == 1, F.min("neighbour")).otherwise(leader)
    return (
        edges.select(inline(array(*directed_edges)))
        .groupBy("node")
        .agg(leader.alias("leader"))
    )


def _apply_label_mappings(
    df: DataFrame, column: str, mappings: Sequence[DataFrame]
) -> DataFrame:
    """Apply ``mappings`` to a column in order. Large ones are composed last (smallest) to first."""
    if not all(map(fits_broadcast, mappings[1:])):
        composed = materialize(
            _apply_label_mappings(mappings[0], "leader", mappings[1:])
        )
        release(*mappings)
        mappings = [composed]
    for mapping in mappings:
        df = _relabel_nodes(df, column, mapping)
    return df


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, same_keys: DataFrame | None = None
) -> DataFrame:
    lookup = mapping.select(col("node").alias(column), col("leader").alias("_new_name"))
    joined = skew_aware_join(df, lookup, [column], "left", same_keys)
    return joined.withColumn(column, coalesce("_new_name", column)).drop("_new_name")
