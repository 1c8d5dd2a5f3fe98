"""Streaming deduplication."""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

_DEDUP_KEY = "_identity"


def deduplicate_stream(
    df: DataFrame, dedup_key: Column, *columns: Column | str
) -> DataFrame:
    """Return ``columns`` of the first row per ``dedup_key``, however late its duplicates arrive.

    There is no watermark, so no row is dropped as late and the state store keeps every distinct
    key. Streaming ``dropDuplicates`` does no map-side deduplication and would shuffle all
    duplicates of a row to one task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            keys = batch[_DEDUP_KEY]
            yield batch.take(pc.index_in(pc.unique(keys), keys))

    keyed_df = df.select(dedup_key.alias(_DEDUP_KEY), *columns)
    pre_deduplicated_df = keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema)
    return pre_deduplicated_df.dropDuplicates([_DEDUP_KEY]).drop(_DEDUP_KEY)
