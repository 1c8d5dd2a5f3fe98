"""Producers that publish fetched pages or table rows to a topic."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    monotonically_increasing_id,
)

from platelot.schemas import MESSAGE_SCHEMA, RESPONSE_SCHEMA, Feed
from platelot.sources.messages import encode
from platelot.sources.pages import page_messages, split_pages
from platelot.sources.topics import Topic, stream_parquet_repartitioned
from platelot.streaming.runtime import run_stream


def publish_pages(
    spark: SparkSession,
    pages_path: str,
    feed: Feed,
    topic: Topic,
    checkpoint_path: str,
    drain: bool = True,
) -> Counter:
    """Publish the records from the responses in ``pages_path``, resuming from the checkpoint.

    Returns this run's metrics: messages ``sent``, ``unreadable_pages`` and ``skipped_elements``
    (array elements that are not objects).
    """
    pages_df = split_pages(
        stream_parquet_repartitioned(spark, pages_path, RESPONSE_SCHEMA, drain)
    ).observe(
        "pages",
        F.sum("num_records").alias("sent"),
        count_if(col("elements").isNull()).alias("unreadable_pages"),
        F.sum(col("num_elements") - col("num_records")).alias("skipped_elements"),
    )
    return run_stream(
        spark, topic.writer(page_messages(pages_df, feed)), checkpoint_path, drain
    )


def publish_rows(df: DataFrame, feed: Feed, topic: Topic) -> None:
    """Backfill a new topic from a typed table so that consumers also receive historical rows."""
    metadata_cols = {
        "msg_offset": monotonically_increasing_id(),
        "msg_time": current_timestamp(),
    }
    topic.deliver(
        encode(df, feed).withColumns(metadata_cols).select(*MESSAGE_SCHEMA.names)
    )
