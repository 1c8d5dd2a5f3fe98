"""Blocking for near-duplicate detection: any two similar documents share at least one cell.

Under a global shingle ordering, two similar sets must overlap within roughly the first quarter of
each (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Three optimisations reduce the number
and size of the cells (blocks) without introducing false negatives:

* Shingles are ordered by ascending corpus-wide document frequency. A document with enough unique
  text is assigned no cell, however many of its other phrases recur as the corpus grows.
* A shingle's cell is the lowest id of the documents containing it. The hundreds of shingles shared
  by near duplicates therefore map to a few cells, and pairs are never enumerated.
* Prefixes are slightly extended so that similar sets overlap in several shingles. A document can
  then skip cells that it matches only through one or two coincidental phrases.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, lit, xxhash64

from platelot.llm.batches import iter_slices
from platelot.llm.words import SHINGLE_WORDS, Ragged, shingle_hashes
from platelot.operators.skew import get_shuffle_partitions
from platelot.sources.scratch import materialize
from platelot.sources.shipping import ship_package

# A document may skip one shingle per this many shingles in its set.
_SHINGLES_PER_SKIP = 64
# Approximate number of shingles that one task counts in memory.
_SHINGLES_PER_BUCKET = 1_500_000
# Constants for hashing ids without overflowing a long.
_PRIME, _MULTIPLIER = 2**31 - 1, 950_706_376


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the sampling limits used to order shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. They are similar if their sets of
    ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Up to ``common_shingles`` frequent shingles are taken from a sample of about
    ``sample_documents`` documents and ordered last without a full count. This only affects
    performance: every ordering finds the same pairs.
    """

    width: int = SHINGLE_WORDS
    percent: int = 75
    sample_documents: int = 10_000
    common_shingles: int = 300_000

    def __post_init__(self):
        if self.width < 1 or not 5 <= self.percent <= 100:
            raise ValueError("width must be positive, and percent from 5 to 100")

    def hashed_sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        """Yield the ``id`` values and hashed shingle sets of ``text`` for each batch slice."""
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                lowercased = pc.ascii_lower(batch["text"][row_slice])
                yield batch["id"][row_slice], shingle_hashes(
                    lowercased, self.width
                ).distinct()

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix lengths: the maximum unmatched shingles, plus both skip budgets, plus 1."""
        max_unmatched = sizes * (100 - self.percent) // 100
        max_match_size = sizes * 100 // self.percent
        max_skipped = sizes // _SHINGLES_PER_SKIP + max_match_size // _SHINGLES_PER_SKIP
        return np.minimum(max_unmatched + max_skipped + 1, sizes)


def assign_cells(
    texts_df: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle set sizes and cell assignments for rows of ``id`` and ``text``.

    The first DataFrame has each row's ``id`` and ``size``. The second has ``id``, ``size``,
    ``cell`` and ``shareable``, an upper bound on the shingles shared with any similar document.
    """
    ship_package(texts_df.sparkSession)
    common_shingles = texts_df.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts_df, config)["cell"]
    )
    summaries_df = materialize(
        _build_prefix_summaries(texts_df, config, common_shingles)
    )
    with_id_df = summaries_df.where(col("id").isNotNull())
    total_uncommon = with_id_df.agg(F.sum("uncommon")).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts_df.sparkSession),
        total_uncommon // _SHINGLES_PER_BUCKET + 1,
    )
    postings_df = _build_bucketed_postings(
        texts_df.where(col("id").isNotNull()), config, common_shingles, num_buckets
    )
    hits_df = _count_uncommon_hits(postings_df, with_id_df, num_buckets).unionByName(
        with_id_df.select("id", "size", inline("common_prefix"), lit(1).alias("hits"))
    )

    doc_window = Window.partitionBy("id", "size")
    cumulative_hits = F.sum("hits").over(doc_window.orderBy("hits", "cell"))
    max_overlap = col("size") - F.min("position").over(doc_window)
    assignments_df = (
        hits_df.groupBy("id", "size", "cell")
        .agg(F.sum("hits").alias("hits"), F.min("position").alias("position"))
        .withColumns({"skipped": cumulative_hits, "shareable": max_overlap})
        .where(col("skipped") * _SHINGLES_PER_SKIP > col("size"))
        .select("id", "size", "cell", "shareable")
    )
    return summaries_df.select("id", "size"), materialize(assignments_df)


def _find_common_shingles(
    texts_df: DataFrame, config: SimilarityConfig
) -> pd.DataFrame:
    """Return the ``cell`` of a sample's common shingles, indexed by shingle, most frequent last."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in config.hashed_sets(batches):
            yield pa.record_batch(
                {
                    "id": ids.take(shingle_sets.owners),
                    "shingle": shingle_sets.values.view("i8"),
                }
            )

    sample_key = (xxhash64("id") / 2.0**64 + 0.5) * texts_df.count()
    common_df = (
        texts_df.where(col("id").isNotNull() & (sample_key < config.sample_documents))
        .mapInArrow(explode_shingles, "id long, shingle long")
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("id").alias("cell"))
        .where(col("holders") > 2)
        .orderBy(desc("holders"), "shingle")
        .limit(config.common_shingles)
    )
    return (
        common_df.toArrow()
        .to_pandas()
        .sort_values(["holders", "shingle"])
        .set_index("shingle")
    )


def _build_prefix_summaries(
    texts_df: DataFrame, config: SimilarityConfig, common_shingles: Broadcast
) -> DataFrame:
    """Compute each row's set ``size``, ``uncommon`` shingle count and ``prefix`` length.

    ``common_prefix`` holds the ``cell`` and ``position`` of each common shingle in the prefix.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = common_shingles.value.to_numpy(np.int64)
        for ids, shingle_sets in config.hashed_sets(batches):
            ranks = common_shingles.value.index.get_indexer(
                shingle_sets.values.view("i8")
            )
            common_ranks = (
                Ragged(ranks, shingle_sets.sizes).where(ranks >= 0).distinct()
            )
            num_uncommon = shingle_sets.sizes - common_ranks.sizes
            prefix_lengths = config.prefix_lengths(shingle_sets.sizes)
            positions = (
                np.arange(len(common_ranks.values))
                + (num_uncommon - common_ranks.starts)[common_ranks.owners]
            )
            in_prefix = positions < prefix_lengths[common_ranks.owners]
            prefix_ranks = common_ranks.where(in_prefix)
            hits = pa.StructArray.from_arrays(
                [cells[prefix_ranks.values], positions[in_prefix]], ["cell", "position"]
            )
            yield pa.record_batch(
                [
                    ids,
                    shingle_sets.sizes,
                    num_uncommon,
                    prefix_lengths,
                    _as_lists(hits, prefix_ranks.sizes),
                ],
                ["id", "size", "uncommon", "prefix", "common_prefix"],
            )

    base_schema = "id long, size long, uncommon long, prefix long"
    return texts_df.mapInArrow(
        summarize,
        f"{base_schema}, common_prefix array<struct<cell: long, position: long>>",
    )


def _build_bucketed_postings(
    texts_df: DataFrame,
    config: SimilarityConfig,
    common_shingles: Broadcast,
    num_buckets: int,
) -> DataFrame:
    """Pack uncommon shingles by ``bucket`` into lists of ``keys`` and id deltas (``steps``).

    Lists take far fewer shuffle bytes than individual rows. The key is the low 32 bits of a
    shingle's hash, and the high 32 bits select the bucket. A collision on both key and bucket only
    overestimates a shingle's frequency.
    """

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in config.hashed_sets(batches):
            shingle_sets = shingle_sets.where(
                common_shingles.value.index.get_indexer(shingle_sets.values.view("i8"))
                < 0
            )
            bucket = (shingle_sets.values >> 32) % num_buckets
            doc_ids = ids.to_numpy()[shingle_sets.owners]
            yield _pack_by_bucket(
                bucket, doc_ids, keys=shingle_sets.values.astype(np.int32)
            )

    return texts_df.mapInArrow(
        pack_postings, "bucket int, keys array<int>, steps array<long>"
    )


def _count_uncommon_hits(
    postings_df: DataFrame, summaries_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Count each prefix's uncommon shingle ``hits`` by cell, with their starting ``position``.

    A document's shingles spread over more buckets as the corpus grows, so hits are not counted per
    shingle bucket. Instead, shared postings are repartitioned once by document id, and only those
    within the prefix are emitted as rows.
    """

    def count_frequencies(bucket: pa.Table) -> pa.Table:
        return _count_document_frequencies(bucket, num_buckets)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_buckets, "bucket").groupBy("bucket")

    shared_df = group_by_bucket(postings_df).applyInArrow(
        count_frequencies,
        "bucket int, holders array<int>, cells array<long>, steps array<long>",
    )
    doc_bucket = _bucket_for_ids(col("id"), num_buckets).cast("int")
    return (
        group_by_bucket(shared_df)
        .cogroup(
            group_by_bucket(
                summaries_df.drop("common_prefix").withColumn("bucket", doc_bucket)
            )
        )
        .applyInArrow(
            _apply_prefix_filter,
            "id long, size long, cell long, position long, hits long",
        )
    )


def _count_document_frequencies(bucket: pa.Table, num_buckets: int) -> pa.Table:
    """Return shared postings' document frequencies (``holders``) and ``cells``, bucketed by id."""
    ids = _delta_decode_ids(bucket)
    keys = pc.list_flatten(bucket["keys"]).to_numpy()
    # Sorting keys packed with their indexes is several times faster than argsort.
    packed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    starts = np.flatnonzero(np.append(True, np.diff(packed_keys >> 32) != 0))
    counts = np.diff(starts, append=len(keys))
    shared = Ragged(
        packed_keys[np.repeat(counts > 1, counts)] & 0xFFFFFFFF, counts[counts > 1]
    )
    min_ids = np.minimum.reduceat(ids[shared.values], shared.starts)
    # Restore the original order, where a document's postings are adjacent and compress well.
    restored = np.sort(shared.values << 32 | shared.owners)
    ids = ids[restored >> 32]
    shingle_indexes = restored & 0xFFFFFFFF
    columns = {
        "holders": shared.sizes.astype(np.int32)[shingle_indexes],
        "cells": min_ids[shingle_indexes],
    }
    return pa.table(_pack_by_bucket(_bucket_for_ids(ids, num_buckets), ids, **columns))


def _apply_prefix_filter(shared: pa.Table, lengths: pa.Table) -> pa.Table:
    """Count all of each document's shared shingles by cell, keeping those within its prefix.

    Shingles are ordered by document frequency, then by cell. Unique shingles sort first and are
    absent from the input, so positions are computed from the end. Rows with the same id combine
    their hits, which can only lengthen their prefixes.
    """
    group_cols = ["id", "holders", "cell"]
    doc_freqs = pc.list_flatten(shared["holders"])
    cells = pc.list_flatten(shared["cells"])
    postings = pa.table([_delta_decode_ids(shared), doc_freqs, cells], group_cols)
    counts = postings.group_by(group_cols, use_threads=False).aggregate(
        [([], "count_all")]
    )
    hits_pdf = counts.to_pandas(use_threads=False).sort_values(
        ["holders", "cell"], ascending=False
    )
    hits_pdf["from_end"] = hits_pdf.groupby("id")["count_all"].cumsum()
    hits_pdf = hits_pdf.merge(
        lengths.to_pandas(use_threads=False).drop_duplicates(), on="id"
    )
    position = hits_pdf["uncommon"] - hits_pdf["from_end"]
    hits_pdf["position"] = np.maximum(position, 0)
    hits_pdf["hits"] = np.minimum(hits_pdf["count_all"], hits_pdf["prefix"] - position)
    prefix_pdf = hits_pdf[hits_pdf["hits"] > 0]
    return pa.table(
        {name: prefix_pdf[name] for name in ("id", "size", "cell", "position", "hits")}
    )


def _bucket_for_ids(ids: np.ndarray | Column, num_buckets: int) -> np.ndarray | Column:
    """Hash document ids to buckets, with identical results for NumPy arrays and Spark columns."""
    return (ids % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % num_buckets


def _pack_by_bucket(
    bucket: np.ndarray, ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one row per ``bucket``, with lists of ``columns`` and delta-encoded ids (``steps``)."""
    bucket = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    order = np.argsort(bucket, kind="stable")
    unique_buckets, sizes = np.unique(bucket[order], return_counts=True)
    doc_ids = Ragged(ids[order], sizes)
    deltas = np.diff(doc_ids.values, prepend=0)
    deltas[doc_ids.starts] = doc_ids.values[doc_ids.starts]
    list_columns = {
        name: _as_lists(values[order], sizes) for name, values in columns.items()
    }
    list_columns["steps"] = _as_lists(deltas, sizes)
    return pa.record_batch({"bucket": unique_buckets.astype(np.int32), **list_columns})


def _delta_decode_ids(table: pa.Table) -> np.ndarray:
    """Decode the delta-encoded ``steps`` lists into a flat array of ids."""
    deltas = pc.list_flatten(table["steps"]).to_numpy()
    sums = Ragged(np.cumsum(deltas), pc.list_value_length(table["steps"]).to_numpy())
    return sums.values - np.repeat(
        sums.values[sums.starts] - deltas[sums.starts], sums.sizes
    )


def _as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
