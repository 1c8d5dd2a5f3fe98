"""Exact grouping of word sets by Jaccard similarity, without comparing all pairs.

Sets are indexed into buckets so that any two similar sets share a bucket:

* With words sorted rarest first, their prefixes must overlap (prefix filtering; Xiao, Wang, Lin
  and Yu, 2008).
* Where that leaves a bucket oversized, the vocabulary is split into more partitions than similar
  sets can have differing words, so they must also match exactly on one partition (Arasu, Ganti
  and Kaushik, 2006).

Buckets that remain oversized mostly hold clusters of near-duplicates. Only the connected components
are needed, not every link, so a cluster is merged through a few pivots, and sets in the same group
are never compared. Clusters that fall just short of being linked still share buckets after that.
Those are split repeatedly by their sets' remaining words, for as long as that saves work.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    col,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from platelot.operators.components import label_components
from platelot.operators.rows import top_k_per_key, union_all
from platelot.operators.skew import skew_aware_join
from platelot.sources.scratch import materialize

# A bucket is oversized if a set in it would have to be compared with this many others.
CROWDED_SETS = 200
PIVOTS_PER_BUCKET = 3

# Repeat a pivot or split round only if it leaves at most this fraction of the candidate pairs.
_PROGRESS = 0.75

# Similarly sized sets must partition the vocabulary identically, so counts grow by this factor.
_PART_COUNT_STEP = 1.25


def group_similar_sets(
    word_sets: DataFrame, threshold: Fraction, crowded_sets: int = CROWDED_SETS
) -> DataFrame:
    """Return ``words`` and ``group`` for each distinct, non-empty, sorted ``words`` array.

    Two sets are linked if their Jaccard similarity is at least ``threshold``, compared using
    integer arithmetic. Sets share a group ID if and only if they are in one connected component.
    """
    distinct_sets = word_sets.select("words").where(F.size("words") > 0).distinct()
    sets = materialize(distinct_sets.withColumn("id", monotonically_increasing_id()))
    groups = sets.select("id", col("id").alias("group"))
    unmerged = sets.withColumns({"bucket": lit(0), "group": col("id")})
    index = materialize(_build_prefix_index(unmerged, threshold, merged=False))

    is_oversized = col("partners") >= crowded_sets
    buckets = _find_unresolved_buckets(index)
    if not buckets.where(is_oversized).isEmpty():
        index = materialize(
            _split_buckets_by_vocab_partition(
                index, buckets.where(is_oversized), sets, threshold
            )
        )
        previous_pairs = float("inf")
        for seed in count():
            buckets = _find_unresolved_buckets(index)
            oversized_pairs, _ = _count_candidate_pairs(buckets, is_oversized)
            if not oversized_pairs or oversized_pairs > _PROGRESS * previous_pairs:
                break
            pivot_order = [desc("leads"), xxhash64("id", lit(seed))]
            pivot_candidates = _exclude_largest_group(
                index, buckets.where(is_oversized)
            )
            pivots = top_k_per_key(
                pivot_candidates, ["bucket"], pivot_order, PIVOTS_PER_BUCKET
            )
            links = _links(pivots, index, sets, threshold)
            groups = materialize(label_components(groups, "group", links, "group"))
            index = materialize(index.drop("group").join(groups, "id"))
            previous_pairs = oversized_pairs
        if oversized_pairs:
            index = materialize(
                _split_buckets_by_prefix(index, buckets, is_oversized, sets, threshold)
            )
            buckets = _find_unresolved_buckets(index)

    links = _links(_exclude_largest_group(index, buckets), index, sets, threshold)
    groups = label_components(groups, "group", links, "group")
    return sets.join(groups, "id").select("words", "group")


def _build_prefix_index(
    members: DataFrame, threshold: Fraction, merged: bool
) -> DataFrame:
    """Index each set by the words that could be its first overlap with a match in its ``bucket``.

    ``remaining`` counts that word and the more frequent ones, an upper bound on the overlap.
    ``leads`` is true if that bound is enough to match a set of equal size. It must be true for
    at least one set of any similar pair.

    A word's frequency is measured by the cross-group pairs that contain it. So once sets are
    ``merged``, the words that distinguish a cluster count as rare, however large the cluster is.
    """
    size = col("size")
    remaining = col("remaining")
    set_count = F.sum("holders")
    sketch = aggregate("words", lit(0).cast("long"), _toggle_sketch_bit)
    sketched = members.withColumns({"size": F.size("words"), "sketch": sketch})
    postings = sketched.withColumn("word", explode("words")).drop("words")
    group_counts = postings.withColumn("holders", lit(1))
    if merged:
        aggregations = set_count.alias("holders"), F.min(size).alias("size")
        group_counts = group_counts.groupBy("bucket", "word", "group").agg(
            *aggregations
        )
    pair_count = (set_count - F.max("holders")).cast("double") * set_count
    shared_words = materialize(
        group_counts.groupBy("bucket", "word")
        .agg(pair_count.alias("pairs"), F.min(size).alias("smallest"))
        .where(col("pairs") > 0)
    )
    frequency_window = Window.partitionBy("bucket", "id").orderBy(desc("pairs"), "word")
    min_union_size = size + greatest("smallest", remaining) - remaining
    return (
        skew_aware_join(postings, shared_words, ["bucket", "word"])
        .withColumn("remaining", row_number().over(frequency_window))
        .where(_meets_threshold(remaining, min_union_size, threshold))
        .withColumn(
            "leads", _meets_threshold(remaining, 2 * size - remaining, threshold)
        )
        .withColumn("bucket", xxhash64("bucket", "word"))
        .drop("word", "pairs", "smallest")
    )


def _split_buckets_by_prefix(
    filed: DataFrame,
    buckets: DataFrame,
    is_oversized: Column,
    sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Repeatedly split the oversized buckets of the index ``filed`` by their sets' rare words.

    Every level preserves all links. Return the index with the fewest candidate pairs.
    """

    def filter_by_bucket(rows: DataFrame, selected_buckets: DataFrame) -> DataFrame:
        return skew_aware_join(rows, selected_buckets, ["bucket"], "left_semi")

    best_index = filed
    min_pairs = sum(_count_candidate_pairs(buckets, is_oversized))
    previous_pairs = float("inf")
    # A set appears in many oversized buckets, so the first level pools them into one. That also
    # covers every other bucket whose sets are all in the pool.
    pending = filter_by_bucket(filed, buckets.where(is_oversized)).withColumn(
        "bucket", lit(1)
    )
    uncovered = materialize(
        filter_by_bucket(buckets, filed.join(pending, "id", "left_anti"))
    )
    finalized = [filter_by_bucket(filed, uncovered)]
    finalized_pairs = sum(_count_candidate_pairs(uncovered, is_oversized))
    while True:
        members = pending.select("bucket", "id", "group").distinct().join(sets, "id")
        level_index = materialize(_build_prefix_index(members, threshold, merged=True))
        buckets = _find_unresolved_buckets(level_index)
        oversized_pairs, other_pairs = _count_candidate_pairs(buckets, is_oversized)
        finalized_pairs += other_pairs
        if finalized_pairs + oversized_pairs < min_pairs:
            best_index = union_all([*finalized, level_index])
            min_pairs = finalized_pairs + oversized_pairs
        if not oversized_pairs or oversized_pairs > _PROGRESS * previous_pairs:
            return best_index
        finalized.append(filter_by_bucket(level_index, buckets.where(~is_oversized)))
        pending = filter_by_bucket(level_index, buckets.where(is_oversized))
        previous_pairs = oversized_pairs


def _toggle_sketch_bit(sketch: Column, word: Column) -> Column:
    """Flip the word's bit. Sketch Hamming distance is a lower bound on the differing words."""
    position = pmod(F.hash(word), lit(64))
    return sketch.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), position))


def _split_buckets_by_vocab_partition(
    filed: DataFrame, oversized_buckets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Reindex the sets in ``oversized_buckets``, once per vocabulary partition.

    A pair's partition count is determined by its larger set. So each set gets signatures for
    every partition count required by its own size or by that of a larger match.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = F.size("words")
    min_partitions, max_partitions = (
        floor(2 * larger_size * (denominator - numerator) / (denominator + numerator))
        + 1
        for larger_size in (size, floor(size * denominator / numerator))
    )

    def build_signatures(step: Column) -> Column:
        num_partitions = ceil(F.pow(lit(_PART_COUNT_STEP), step))

        def hash_partition(partition: Column) -> Column:
            partition_hashes = F.filter(
                "hashes", lambda word: pmod(word, num_partitions) == partition
            )
            return xxhash64(num_partitions, partition, partition_hashes)

        return transform(
            sequence(lit(0), least(num_partitions, max_partitions) - 1), hash_partition
        )

    steps = sequence(
        *(
            ceil(log(_PART_COUNT_STEP, bound))
            for bound in (min_partitions, max_partitions)
        )
    )
    oversized_entries = skew_aware_join(
        filed, oversized_buckets, ["bucket"], "left_semi"
    )
    signatures = (
        sets.join(oversized_entries, "id", "left_semi")
        .withColumn("hashes", explode(array(transform("words", lambda w: xxhash64(w)))))
        .select(
            "id",
            explode(array_distinct(flatten(transform(steps, build_signatures)))).alias(
                "part"
            ),
        )
    )
    reindexed = oversized_entries.join(signatures, "id").withColumn(
        "bucket", xxhash64("bucket", "part")
    )
    return skew_aware_join(
        filed, oversized_buckets, ["bucket"], "left_anti"
    ).unionByName(reindexed.drop("part"))


def _find_unresolved_buckets(filed: DataFrame) -> DataFrame:
    """Return buckets that may hold new links, with their ``largest`` group and pair estimates."""
    member_count = F.sum("members")
    comparisons_per_set = least(member_count - F.max("members"), F.sum("leaders"))
    return materialize(
        filed.groupBy("bucket", "group")
        .agg(F.count("*").alias("members"), count_if("leads").alias("leaders"))
        .groupBy("bucket")
        .agg(
            max_by("group", "members").alias("largest"),
            comparisons_per_set.alias("partners"),
            (comparisons_per_set.cast("double") * member_count).alias("open_pairs"),
        )
        .where(col("partners") > 0)
    )


def _count_candidate_pairs(
    buckets: DataFrame, is_oversized: Column
) -> tuple[float, float]:
    """Return the candidate pair counts of the oversized buckets and of the other buckets."""
    sums = (
        F.sum(when(condition, col("open_pairs")))
        for condition in (is_oversized, ~is_oversized)
    )
    return tuple(pair_count or 0.0 for pair_count in buckets.agg(*sums).first())


def _exclude_largest_group(filed: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the sets outside their bucket's largest group. Every new link involves one."""
    return skew_aware_join(filed, buckets, ["bucket"]).where(
        col("group") != col("largest")
    )


def _links(
    probes: DataFrame, filed: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the group pairs linked by a probe and a similar set in the same bucket."""
    entry = struct("id", "group", "size", "remaining", "sketch")
    a, b = col("a"), col("b")
    # A probe flagged ``leads`` joins to every set; any other probe joins only to flagged sets.
    leads_join_key = explode(
        when(col("leads"), lit([True, False])).otherwise(lit([True]))
    )
    joined = skew_aware_join(
        probes.select("bucket", "leads", entry.alias("a")),
        filed.select("bucket", leads_join_key.alias("leads"), entry.alias("b")),
        ["bucket", "leads"],
    )
    total_size = a["size"] + b["size"]
    hamming_distance = bit_count(a["sketch"].bitwiseXOR(b["sketch"]))
    max_overlap = least(
        a["remaining"], b["remaining"], floor((total_size - hamming_distance) / 2)
    )
    is_candidate = (a["group"] != b["group"]) & _meets_threshold(
        max_overlap, total_size - max_overlap, threshold
    )
    endpoints = [
        struct(side["id"].alias("id"), side["group"].alias("group")) for side in (a, b)
    ]
    canonical_pairs = joined.where(is_candidate).select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    candidates = materialize(canonical_pairs.distinct()).withColumns(
        {"a_id": a["id"], "b_id": b["id"]}
    )

    with_words = candidates
    for side in "ab":
        words = sets.select(
            col("id").alias(f"{side}_id"), col("words").alias(f"{side}_words")
        )
        with_words = skew_aware_join(
            with_words, words, [f"{side}_id"], left_keys=candidates
        )
    overlap = F.size(array_intersect("a_words", "b_words"))
    union_size = F.size("a_words") + F.size("b_words") - overlap
    return with_words.where(_meets_threshold(overlap, union_size, threshold)).select(
        a["group"], b["group"]
    )


def _meets_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap.cast("long") * threshold.denominator
        >= union_size.cast("long") * threshold.numerator
    )
