"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Items are therefore partitioned by size (Zhu, Nargesian, Pu and Miller, 2016), and for
each partition a document is split into windows no larger than that partition's items. For each hash
function, the probability that an item's minimum-hash shingle occurs in the document equals its
containment. If it does occur, it is also the minimum of its window with probability at least 1/2.
Every candidate is verified against the actual words.

Documents are never shuffled: the index is split into size-bounded blocks and broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from platelot.llm.batches import sliced_udf, sanitize_text
from platelot.llm.words import SHINGLE_WORDS, Ragged, concat_ranges, shingle_hashes
from platelot.schemas import DOUBLE, LONG, build_schema
from platelot.sources.scratch import materialize, release

LEAKS_TYPE = ArrayType(build_schema(item_id=LONG, containment=DOUBLE))

# Partition n holds items with at least 2**n shingles, its window size. The last has no upper bound.
_NUM_SIZE_PARTITIONS = 7
_INDEX_BYTES_PER_ITEM = 2_000


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment threshold and search limits for leak detection.

    A document leaks an item if it contains at least ``percent`` percent of the item's distinct
    ``width``-word shingles. Words are case-insensitive runs of letters and digits, so punctuation
    and formatting cannot hide a leak. The false negative rate is below ``miss_rate``, and there are
    no false positives. Each index block uses about ``block_bytes``.
    """

    width: int = SHINGLE_WORDS
    percent: int = 75
    miss_rate: float = 1e-6
    block_bytes: int = 128 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError("width, percent or miss_rate is out of range")

    def hash_multipliers(self) -> np.ndarray:
        """Return one odd multiplier for each hash function needed to meet ``miss_rate``."""
        num_hashes = math.ceil(
            math.log(self.miss_rate) / math.log(1 - self.percent / 200)
        )
        return np.random.default_rng(0).integers(
            2**64, size=num_hashes, dtype=np.uint64
        ) | np.uint64(1)


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and ``containment`` of each item in ``text``, sorted by id.

    ``items`` must have ``item_id`` and ``text`` columns. An item with no words never matches. An
    item shorter than one shingle only matches a document of exactly those words, since such a short
    phrase is not evidence of a leak. Duplicate items are reported once, and items without an id are
    reported with a null ``item_id``.
    """
    spark = docs.sparkSession
    items = items.select(col("item_id").cast(LONG), sanitize_text("text").alias("text"))
    index_bytes = items.agg(
        F.sum(octet_length("text") + _INDEX_BYTES_PER_ITEM)
    ).first()[0]
    num_blocks = math.ceil((index_bytes or 0) / rule.block_bytes)
    result_df = materialized_df = docs.withColumn("leaks", array().cast(LEAKS_TYPE))
    for block_id in range(num_blocks):
        if block_id:
            # Materialize each pass so that a worker holds only one index block at a time.
            result_df = materialize(result_df)
            release(materialized_df)
            materialized_df = result_df
        block_items_df = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = spark.sparkContext.broadcast(
            MinHashIndex(block_items_df.distinct().toArrow(), rule)
        )

        def search_items(texts: pa.Array, index=index) -> list:
            return index.value.search(texts)

        block_leaks = sliced_udf(spark, search_items, LEAKS_TYPE, limit=1 << 19)(
            sanitize_text("text")
        )
        result_df = result_df.withColumn(
            "leaks", sort_array(concat("leaks", block_leaks))
        )
    return result_df


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all input columns."""
    leaks_df = find_leaks(docs.select("text", struct("*").alias("row")), items, rule)
    return leaks_df.where(size("leaks") == 0).select("row.*")


class MinHashIndex:
    """MinHash signatures for a block of items, with one lookup table per size partition."""

    def __init__(self, items: pa.Table, rule: ContainmentConfig):
        self.rule = rule
        self.multipliers = rule.hash_multipliers()
        self.ids = items["item_id"].to_pylist()
        self.texts = _normalize_words(items["text"].combine_chunks())
        shingle_sets = shingle_hashes(self.texts, rule.width).distinct()
        non_empty = np.flatnonzero(shingle_sets.sizes)
        starts = shingle_sets.starts[non_empty]
        min_hashes = np.array(
            [
                np.minimum.reduceat(shingle_sets.values * m, starts)
                for m in self.multipliers
            ]
        )
        partition_ids = np.minimum(
            np.log2(shingle_sets.sizes[non_empty]).astype(int), _NUM_SIZE_PARTITIONS - 1
        )
        self.partitions: dict[int, tuple[pd.Index, Ragged]] = {}
        for partition in np.unique(partition_ids).tolist():
            signatures = min_hashes[:, partition_ids == partition].ravel()
            item_indices = np.resize(
                non_empty[partition_ids == partition], len(signatures)
            )
            unique_hashes, counts = np.unique(signatures, return_counts=True)
            postings = Ragged(item_indices[signatures.argsort()], counts)
            self.partitions[partition] = pd.Index(unique_hashes), postings

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the id and containment of every leaked item for each text."""
        texts, width = _normalize_words(texts), self.rule.width
        item_shingles = cache(
            lambda item_idx: _shingle_set(self.texts[item_idx].as_py(), width)
        )
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        candidates = sorted(set(self._collisions(shingle_hashes(texts, width))))
        for text_idx, pairs in groupby(candidates, itemgetter(0)):
            text_shingles = _shingle_set(texts[text_idx].as_py(), width)
            for _, item_idx in pairs:
                overlap = len(item_shingles(item_idx) & text_shingles)
                item_size = len(item_shingles(item_idx))
                if 100 * overlap >= self.rule.percent * item_size:
                    leaks[text_idx].append((self.ids[item_idx], overlap / item_size))
        return leaks

    def _collisions(self, shingles: Ragged) -> Iterator[tuple[int, int]]:
        """Yield (text, item) index pairs where a window's minimum hash matches the item's."""
        max_window_size = 1 << max(self.partitions, default=0)
        window_counts = -(-shingles.sizes // max_window_size)
        text_by_window = np.repeat(np.arange(len(window_counts)), window_counts)
        # One column per window. Each text's last window is padded with its last shingle.
        positions = (
            concat_ranges(shingles.starts, window_counts * max_window_size)
            .reshape(-1, max_window_size)
            .T
        )
        ends = (shingles.starts + shingles.sizes - 1)[text_by_window]
        windows = np.ascontiguousarray(shingles.values[np.minimum(positions, ends)])
        for multiplier in self.multipliers:
            min_hashes = windows * multiplier
            for partition, (signatures, postings) in self.partitions.items():
                while len(min_hashes) << partition > max_window_size:
                    min_hashes = np.minimum(min_hashes[0::2], min_hashes[1::2])
                hash_indices = signatures.get_indexer(min_hashes.ravel())
                hits = np.flatnonzero(hash_indices >= 0)
                starts = postings.starts[hash_indices[hits]]
                sizes = postings.sizes[hash_indices[hits]]
                text_indices = np.repeat(
                    text_by_window[hits % max(len(text_by_window), 1)], sizes
                )
                yield from zip(
                    text_indices.tolist(),
                    postings.values[concat_ranges(starts, sizes)].tolist(),
                )


def _normalize_words(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")


def _shingle_set(text: str, width: int) -> set[tuple[str, ...]]:
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
