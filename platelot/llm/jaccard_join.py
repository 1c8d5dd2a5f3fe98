"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Documents are assigned to cells, and each cell is split into slices of bounded load. Each task
processes a tile of one or two slices: it indexes their count vectors in an R-tree and verifies the
resulting candidate pairs against the actual shingles.

Most edges are redundant when clustering near duplicates, so each slice is first self-joined with
the cell's pivot (its most representative document) added. This connects a duplicate cluster of any
size in linear time, and only documents outside that cluster are then compared across slices.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from platelot.llm.batches import sanitize_text
from platelot.llm.cells import SimilarityConfig, assign_cells
from platelot.llm.count_tree import CountTree, meets_jaccard_threshold
from platelot.llm.words import shingle_numbers
from platelot.operators.components import label_components
from platelot.operators.rows import first_per_key
from platelot.operators.sieve import split_by_bloom_filter
from platelot.operators.skew import skew_aware_join
from platelot.schemas import LONG, build_schema
from platelot.sources.scratch import materialize, release

# Approximate number of shingles per slice, including a fixed overhead for each document.
SLICE_LOAD = 500_000
_LOAD_PER_DOCUMENT = 2_000

_EDGE_SCHEMA = build_schema(id_a=LONG, id_b=LONG, n_shared=LONG, n_either=LONG)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_load: int = SLICE_LOAD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component of the similarity graph. A
    text shorter than the shingle width counts as one shingle. A null or blank text has no shingles
    and matches nothing. Rows with the same ``doc_id`` share their edges, and a row with a null id
    has a null component. Other columns are ignored.
    """
    join = _TiledJoin(docs, similarity, slice_load)
    labels_df = _label_linked_documents(join.links_within_slices())
    if not join.cells.where(col("slices") > 1).isEmpty():
        labels_df = _label_linked_documents(
            join.links_across_slices(labels_df).union(labels_df)
        )
    join.release()
    min_ids_df = materialize(
        labels_df.groupBy("label").agg(F.min("id").alias("lowest"))
    )
    components_df = materialize(
        skew_aware_join(labels_df, min_ids_df, ["label"]).drop("label")
    )
    return skew_aware_join(join.sizes, components_df, ["id"], "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("lowest", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each ``cluster_near_duplicates`` cluster.

    Ties on ``doc_id`` go to the text that sorts first. Rows with a null id are always kept.
    """
    clusters_df = cluster_near_duplicates(docs, similarity)
    is_duplicate = col("doc_id") != col("component_id")
    has_id = col("doc_id").isNotNull()
    id_counts_df = clusters_df.where(has_id).groupBy("doc_id", "component_id").count()
    affected_ids_df = materialize(id_counts_df.where(is_duplicate | (col("count") > 1)))
    candidates_df, unaffected_df = split_by_bloom_filter(
        docs.where(has_id), affected_ids_df, ["doc_id"]
    )
    duplicate_ids_df = affected_ids_df.where(is_duplicate).select("doc_id")
    rows_df = candidates_df.select("doc_id", struct("*").alias("row"))
    deduped_df = first_per_key(rows_df, ["doc_id"], ["row.text"]).join(
        duplicate_ids_df, "doc_id", "left_anti"
    )
    return deduped_df.select("row.*").union(unaffected_df).union(docs.where(~has_id))


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_load: int = SLICE_LOAD,
) -> DataFrame:
    """Return each similar pair once, with ``id_a`` less than ``id_b``.

    ``n_shared`` and ``n_either`` are the sizes of the shingle intersection and union. The number of
    pairs is quadratic in cluster size, so run ``drop_exact_duplicates`` first, and prefer
    ``cluster_near_duplicates`` when only the clusters are needed.
    """
    join = _TiledJoin(docs, similarity, slice_load)
    all_pairs_columns = {
        "outside": lit(True),
        "outer_slices": col("slices"),
        "inner_slices": lit(0),
    }
    members_df = join.seats.withColumns({"label": col("id"), **all_pairs_columns})
    return join.verified_links(_assign_tiles(members_df), spanning=False).distinct()


class _TiledJoin:
    """Materialized join stages: set sizes, cells, and cell members with their texts (``seats``)."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, slice_load: int):
        self.similarity = similarity
        self.slice_load = slice_load
        texts_df = docs.select(col("doc_id").cast(LONG), sanitize_text("text")).toDF(
            "id", "text"
        )
        self.sizes, assignments_df = assign_cells(texts_df, similarity)
        pivot_rank = struct(col("shareable") / col("size"), "size", "id")
        self.cells = materialize(
            assignments_df.groupBy("cell")
            .agg(
                count("*").alias("members"),
                F.min("size").alias("smallest"),
                F.max(pivot_rank)["id"].alias("pivot"),
                ceil(_estimate_load() / slice_load).alias("slices"),
            )
            .where(col("members") > 1)
        )
        is_candidate = meets_jaccard_threshold(
            col("shareable"), col("size"), col("smallest"), similarity.percent
        )
        members_df = materialize(
            skew_aware_join(assignments_df, self.cells, ["cell"]).where(is_candidate)
        )
        candidate_texts_df, _ = split_by_bloom_filter(texts_df, members_df, ["id"])
        self.seats = materialize(members_df.join(candidate_texts_df, "id").distinct())
        release(assignments_df, members_df)

    def release(self) -> None:
        """Release all materialized stages except ``sizes``."""
        release(self.cells, self.seats)

    def links_within_slices(self) -> DataFrame:
        """Return spanning edges for each slice, with the cell's pivot replicated to every slice."""
        all_slices = sequence(lit(0), col("slices") - 1)
        own_slice = array(_assign_slice("slices"))
        tiles = when(col("id") == col("pivot"), all_slices).otherwise(own_slice)
        tiled_df = self.seats.withColumns({"label": col("id"), "tiles": tiles})
        return self.verified_links(tiled_df, spanning=True).select("id_a", "id_b")

    def links_across_slices(self, labels_df: DataFrame) -> DataFrame:
        """Return edges between component labels in cells with multiple slices.

        Every edge has at least one endpoint outside the cell's largest cluster.
        """
        multi_slice_df = self.seats.where(col("slices") > 1).join(
            labels_df, "id", "left"
        )
        members_df = materialize(
            multi_slice_df.withColumn("label", coalesce("label", "id"))
        )
        largest = F.max(struct("load", "label"))
        multi_cluster_cells_df = materialize(
            members_df.groupBy("cell", "label")
            .agg(_estimate_load().alias("load"))
            .groupBy("cell")
            .agg(
                largest["label"].alias("largest"),
                ceil(largest["load"] / self.slice_load).alias("inner_slices"),
                ceil((F.sum("load") - largest["load"]) / self.slice_load).alias(
                    "outer_slices"
                ),
            )
            .where(col("outer_slices") > 0)
        )
        unresolved_df = skew_aware_join(
            members_df, multi_cluster_cells_df, ["cell"], deal_by=["id"]
        )
        is_outside = col("label") != col("largest")
        tiled_df = _assign_tiles(unresolved_df.withColumn("outside", is_outside))
        return self.verified_links(tiled_df, spanning=True).select("id_a", "id_b")

    def verified_links(self, tiled_df: DataFrame, spanning: bool) -> DataFrame:
        """Replicate each text to its ``tiles`` and return verified edges between labels per tile."""
        similarity = self.similarity
        schema = to_arrow_schema(_EDGE_SCHEMA)

        def join_tile(tile: pa.Table) -> pa.Table:
            edges = np.array(
                list(_find_tile_edges(tile, similarity, spanning)), np.int64
            )
            return pa.table(list(edges.reshape(-1, len(schema)).T), schema=schema)

        return (
            tiled_df.select("cell", explode("tiles").alias("tile"), "label", "text")
            .groupBy("cell", "tile")
            .applyInArrow(join_tile, _EDGE_SCHEMA)
        )


def _label_linked_documents(edges: DataFrame) -> DataFrame:
    """Return the ``id`` and connected component ``label`` of each document that has an edge."""
    materialized_df = materialize(edges)
    vertices_df = materialized_df.select(
        explode(array("id_a", "id_b")).alias("id")
    ).distinct()
    labels_df = materialize(
        label_components(vertices_df, "id", materialized_df, "label")
    )
    release(materialized_df)
    return labels_df


def _estimate_load() -> Column:
    return F.sum(col("size") + _LOAD_PER_DOCUMENT)


def _assign_slice(num_slices_col: str) -> Column:
    return pmod(xxhash64("id", "cell"), col(num_slices_col))


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Add ``tiles`` that pair each outer slice with every slice, but never two inner slices."""
    num_outer = col("outer_slices")
    is_outside = col("outside")
    num_slices = num_outer + col("inner_slices")
    inner_slice = num_outer + _assign_slice("inner_slices")
    own_slice = when(is_outside, _assign_slice("outer_slices")).otherwise(inner_slice)
    paired_slices = sequence(
        lit(0), when(is_outside, num_slices).otherwise(num_outer) - 1
    )
    tiles = transform(
        paired_slices,
        lambda other: least(own_slice, other) * num_slices + greatest(own_slice, other),
    )
    return members_df.withColumn("tiles", tiles)


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> Iterator[tuple]:
    """Yield edges between distinct labels in a tile, or only a spanning forest if ``spanning``."""
    labels = tile["label"].to_numpy()
    if (labels == labels[0]).all():
        return
    lowercased = pc.ascii_lower(tile["text"].combine_chunks())
    shingle_sets = shingle_numbers(lowercased, similarity.width).distinct()
    # Shingles unique to one document cannot overlap, so dropping them tightens the bounds.
    shared = shingle_sets.where(
        np.bincount(shingle_sets.values)[shingle_sets.values] > 1
    )
    components = labels.copy()
    for left, right in CountTree(shared, shingle_sets.sizes).candidates(
        similarity.percent
    ):
        is_cross_component = components[left] != components[right]
        for a, b in zip(
            left[is_cross_component].tolist(), right[is_cross_component].tolist()
        ):
            if components[a] == components[b]:
                continue
            overlap = len(np.intersect1d(shared[a], shared[b], assume_unique=True))
            if meets_jaccard_threshold(
                overlap,
                shingle_sets.sizes[a],
                shingle_sets.sizes[b],
                similarity.percent,
            ):
                low, high = sorted(components[[a, b]])
                if spanning:
                    components[components == high] = low
                else:
                    yield low, high, overlap, shingle_sets.sizes[
                        a
                    ] + shingle_sets.sizes[b] - overlap
    if spanning:
        yield from (
            (root, label, 0, 0)
            for root, label in set(zip(components, labels))
            if root != label
        )
