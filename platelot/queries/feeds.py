"""Queries that read paginated feeds, publish them, and consume topics."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, octet_length, when

from platelot.operators.rows import union_with_source
from platelot.operators.skew import repartition_if_small
from platelot.plans.end_to_end import Workspace
from platelot.plans.load import FeedLoader
from platelot.queries.snapshot import Snapshot
from platelot.schemas import FEEDS, INSPECTION_FEED, LOT_FEED, Feed
from platelot.session import map_concurrently
from platelot.sources import pages
from platelot.sources.messages import profile_message_fields
from platelot.sources.scratch import create_scratch_folder
from platelot.sources.topics import FolderTopic
from platelot.streaming import live_tables
from platelot.streaming.consumer import BATCH_SIZE, LandedTable, consume
from platelot.streaming.producer import publish_pages, publish_rows

# Message timestamp cutoff for the first consumer run in ``ingest_restart``.
FIRST_STOP = datetime(2025, 11, 15, tzinfo=UTC)


def read_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each pull of the inspection feed, paginating by offset until an empty page."""
    page_source = pages.StoredPages(Snapshot(spark, data_dir).pages(INSPECTION_FEED))
    camis = pages.record_field("camis").alias("camis")
    records = pages.read_paged_feed(page_source, pause_seconds=0)
    return records.select("pull_id", "record_offset", "fetch_id", camis, "record_json")


def feed_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each pull of both feeds for completeness and report where to resume it."""
    snapshot = Snapshot(spark, data_dir)
    audits = map_concurrently(
        spark, lambda feed: pages.audit_pulls(snapshot.pages(feed)), FEEDS
    )
    return union_with_source(
        "feed", {feed.name: audit for feed, audit in zip(FEEDS, audits)}
    )


def publish_inspection_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fetched inspection pages as messages keyed by restaurant, and read them back."""
    return _publish(Snapshot(spark, data_dir), INSPECTION_FEED)


def publish_lot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fetched lot pages as messages without keys, and read them back."""
    return _publish(Snapshot(spark, data_dir), LOT_FEED)


def relay_feeds_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate every pull of both feeds, publish each page reached once, and read the topics back."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark, create_scratch_folder(spark, "relay"))
    page_sources = {feed: pages.StoredPages(snapshot.pages(feed)) for feed in FEEDS}
    workspace.relay(page_sources, pause_seconds=0)

    def read_published_messages(loader: FeedLoader) -> DataFrame:
        published_df = loader.topic.read(spark).join(loader.relayed_pages(), "fetch_id")
        record_offset = (col("page_offset") + col("element_no")).alias("record_offset")
        return published_df.select(
            "pull_id", record_offset, "page_no", *_key_value_as_strings()
        )

    return union_with_source(
        "feed",
        {feed.name: read_published_messages(workspace.loader(feed)) for feed in FEEDS},
    )


def ingest_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the inspection topic into a typed table."""
    return _ingest(Snapshot(spark, data_dir), INSPECTION_FEED).rows()


def ingest_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the lot topic into a typed table."""
    return _ingest(Snapshot(spark, data_dir), LOT_FEED).rows()


def ingest_in_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Ingest both topics in batches (default 10,000) and return each message's batch and running total."""
    snapshot = Snapshot(spark, data_dir)
    ledgers = map_concurrently(
        spark, lambda feed: _ingest(snapshot, feed, batch_size).ledger(), FEEDS
    )
    bbl = when(col("landed"), col("bbl")).alias("bbl")
    columns = ["msg_offset", "landed", bbl, "batch_no", "landed_so_far"]
    projected_dfs = (ledger.select(*columns) for ledger in ledgers)
    return union_with_source(
        "topic", {feed.name: df for feed, df in zip(FEEDS, projected_dfs)}
    )


def load_inspections_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inspections from fetched pages through a topic into a typed table."""
    return _load(Snapshot(spark, data_dir), INSPECTION_FEED)


def load_lots_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lots from fetched pages through a topic into a typed table."""
    return _load(Snapshot(spark, data_dir), LOT_FEED)


def backfill_lot_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new topic from the landed lots and return the rows a new consumer ingests."""
    loader = FeedLoader(spark, LOT_FEED, create_scratch_folder(spark, "backfill"))
    publish_rows(Snapshot(spark, data_dir).lots(), LOT_FEED, loader.topic)
    loader.ingest()
    return loader.table.rows()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined messages from both topics with their rejection reasons."""
    snapshot = Snapshot(spark, data_dir)
    tables = map_concurrently(spark, lambda feed: _ingest(snapshot, feed), FEEDS)
    quarantined_df = union_with_source(
        "topic", {table.feed.name: table.quarantine() for table in tables}
    )
    value_bytes = octet_length("msg_value").cast("long").alias("value_bytes")
    return quarantined_df.select(
        "topic", "msg_offset", "reason", "bad_field", value_bytes
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out values that fail to cast in quarantined messages, and ingest those messages once."""
    snapshot = Snapshot(spark, data_dir)

    def replay(feed: Feed) -> DataFrame:
        table = _ingest(snapshot, feed)
        table.replay_quarantine()
        replayed_df = table.replayed_rows().withColumn("outcome", lit("replayed"))
        quarantined_df = table.quarantine().withColumn(
            "outcome", lit("still_quarantined")
        )
        combined_df = replayed_df.unionByName(quarantined_df, allowMissingColumns=True)
        return combined_df.withColumn("topic", lit(feed.name))

    inspections, lots = map_concurrently(spark, replay, FEEDS)
    value_columns = ["camis", "inspection_date", "score", "assesstot", "bbl"]
    outcomes = inspections.unionByName(lots, allowMissingColumns=True)
    return outcomes.select(
        "topic", "msg_offset", "outcome", "blanked_fields", *value_columns
    )


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily and running totals of the messages received, accepted and rejected."""
    snapshot = Snapshot(spark, data_dir)
    streams = {feed: snapshot.topic(feed).stream(spark, drain=True) for feed in FEEDS}
    return live_tables.track_progress(streams, create_scratch_folder(spark, "progress"))


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the inspection topic in three runs, and show which run wrote each row."""
    messages = Snapshot(spark, data_dir).messages(INSPECTION_FEED)
    folder = create_scratch_folder(spark, "restart")
    topic = FolderTopic(f"{folder}/topic")
    table = LandedTable(spark, f"{folder}/table", INSPECTION_FEED)
    is_before_cutoff = col("msg_time") < FIRST_STOP
    for run_no, time_filter in enumerate(
        (is_before_cutoff, ~is_before_cutoff), start=1
    ):
        topic.deliver(messages.where(time_filter))
        consume(topic, table, run_no=run_no)
    consume(topic, table, run_no=3)
    return table.consumed_rows()


def ingest_reset_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct lots in the lot table after a load, a reset and a topic replay."""
    snapshot = Snapshot(spark, data_dir)
    table = LandedTable(spark, create_scratch_folder(spark, "replay"), LOT_FEED)

    def count_rows_and_lots() -> DataFrame:
        num_rows = count("*").alias("num_rows")
        num_lots = count_distinct("bbl").alias("num_lots")
        return table.rows().agg(num_rows, num_lots)

    table.reset(snapshot.lots())
    consume(snapshot.topic(LOT_FEED), table)
    counts_after_load = count_rows_and_lots()
    table.reset()
    counts_after_reset = count_rows_and_lots()
    consume(snapshot.topic(LOT_FEED), table)
    return union_with_source(
        "stage",
        {
            "loaded": counts_after_load,
            "reset": counts_after_reset,
            "replayed": count_rows_and_lots(),
        },
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message fields, reporting their JSON types and which ones the tables ignore."""
    snapshot = Snapshot(spark, data_dir)
    messages = {
        feed: repartition_if_small(snapshot.messages(feed), "msg_offset")
        for feed in FEEDS
    }
    return union_with_source(
        "topic",
        {feed.name: profile_message_fields(messages[feed], feed) for feed in FEEDS},
    )


def _publish(snapshot: Snapshot, feed: Feed) -> DataFrame:
    folder = create_scratch_folder(snapshot.spark, "publish")
    topic = FolderTopic(f"{folder}/topic")
    publish_pages(
        snapshot.spark, snapshot.pages_path(feed), feed, topic, f"{folder}/producer"
    )
    return topic.read(snapshot.spark).select(
        "fetch_id", "element_no", *_key_value_as_strings()
    )


def _key_value_as_strings() -> list[Column]:
    return [col(name).cast("string") for name in ("msg_key", "msg_value")]


def _ingest(
    snapshot: Snapshot, feed: Feed, batch_size: int | None = None
) -> LandedTable:
    table = LandedTable(
        snapshot.spark, create_scratch_folder(snapshot.spark, "ingest"), feed
    )
    consume(snapshot.topic(feed), table, batch_size)
    return table


def _load(snapshot: Snapshot, feed: Feed) -> DataFrame:
    loader = FeedLoader(
        snapshot.spark, feed, create_scratch_folder(snapshot.spark, "load")
    )
    loader.load(snapshot.pages_path(feed))
    return loader.table.rows()
