"""Bloom filtering to separate out rows that cannot match a join before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_KEYS_PER_WORD = 4
_MAX_BITMAP_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``build_df`` on ``keys``.

    ``build_df`` should be materialized. Its keys are hashed into a bounded-size bitmap, which is
    broadcast to avoid shuffling ``df``. False positives are possible, so an exact join must follow.
    """
    num_words = min(build_df.count() // _KEYS_PER_WORD + 1, _MAX_BITMAP_WORDS)
    key_hash = xxhash64(*(col(key).cast(build_df.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        build_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bitmap, is_bit_set, "left_semi"), df.join(
        bitmap, is_bit_set, "left_anti"
    )
