"""Feed loading: publish fetched pages to a topic and ingest them into a typed table."""

import logging
import time
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelot.operators.ordered import with_row_number
from platelot.plans.stages import stage
from platelot.schemas import Feed
from platelot.sources.page_client import GetPage
from platelot.sources.pages import (
    PAUSE_SECONDS,
    PageSupplier,
    append_responses,
    follow_pulls,
    read_responses,
)
from platelot.sources.remote_feed import PAGE_SIZE, RemoteFeed
from platelot.sources.topics import FolderTopic, Topic
from platelot.streaming.consumer import LandedTable, consume
from platelot.streaming.producer import publish_pages

log = logging.getLogger(__name__)

_PAGE_KEYS = ["pull_id", "page_offset"]


class FeedLoader:
    """The producer and the consumer of one feed. ``topic`` defaults to a folder-backed topic.

    Each keeps its own checkpoint in ``folder``, so they can run concurrently or sequentially, and
    a run interrupted at any point can safely be retried. Without a ``batch_size``, a batch takes
    all pending messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        folder: str,
        topic: Topic | None = None,
        batch_size: int | None = None,
    ):
        self.spark = spark
        self.feed = feed
        self.batch_size = batch_size
        self.topic = topic or FolderTopic.create(spark, f"{folder}/topic")
        self.table = LandedTable(spark, f"{folder}/table", feed)
        self._producer_checkpoint = f"{folder}/producer"
        self._relayed_pages = f"{folder}/pages"

    def publish(self, pages_path: str, drain: bool = True) -> Counter:
        """Publish the records from pages added since the last run."""
        with stage(f"publish {self.feed.name}"):
            return publish_pages(
                self.spark,
                pages_path,
                self.feed,
                self.topic,
                self._producer_checkpoint,
                drain,
            )

    def relay(
        self,
        source: GetPage | PageSupplier,
        page_size: int = PAGE_SIZE,
        max_records: int | None = None,
        pause_seconds: float = PAUSE_SECONDS,
    ) -> Counter:
        """Paginate through a remote feed, publishing each page before requesting the next.

        Pages are persisted, so an interrupted relay resumes at its next offset without
        republishing. A supplier's pages are already fetched, so its pulls are processed in
        parallel. A pull ends with the page that reaches ``max_records``.
        """
        totals: Counter = Counter()

        def publish_pending() -> None:
            totals.update(self.publish(self._relayed_pages))
            log.info("relayed %d records of %s", totals["sent"], self.feed.name)

        def publish_and_pause() -> None:
            publish_pending()
            time.sleep(pause_seconds)

        if callable(source):
            sequential_options = {
                "readers": 1,
                "max_pages_per_reader": 1,
                "after_wave": publish_and_pause,
            }
            remote_feed = RemoteFeed(
                self.spark,
                source,
                self._relayed_pages,
                1,
                page_size,
                **sequential_options,
            )
            remote_feed.responses(max_records, pause_seconds)
        else:
            reachable_pages = follow_pulls(source.responses(max_records, pause_seconds))
            stored_responses = read_responses(self.spark, self._relayed_pages)
            append_responses(
                reachable_pages.join(stored_responses, _PAGE_KEYS, "left_anti"),
                self._relayed_pages,
            )
        # An earlier run may have stopped between storing its last page and publishing it.
        publish_pending()
        return totals

    def relayed_pages(self) -> DataFrame:
        """List relayed pages: ``pull_id``, ``page_offset``, ``fetch_id``, 1-based ``page_no``."""
        stored_responses = read_responses(self.spark, self._relayed_pages)
        # Take the latest fetch at each offset; any earlier ones are failed attempts.
        pages = stored_responses.groupBy(*_PAGE_KEYS).agg(
            F.max("fetch_id").alias("fetch_id")
        )
        return with_row_number(
            pages, ["pull_id"], ["page_offset"], "page_no", row_keys=stored_responses
        )

    def ingest(self, drain: bool = True) -> Counter:
        """Ingest the messages added since the last run into the landed table."""
        with stage(f"ingest {self.feed.name}"):
            return consume(self.topic, self.table, self.batch_size, drain=drain)

    def load(self, pages: str | GetPage) -> Counter:
        """Publish a folder of pages or relay a remote feed, then ingest.

        Return the counts of records ``sent``, ``accepted`` and ``quarantined``.
        """
        counts = self.relay(pages) if callable(pages) else self.publish(pages)
        counts.update(self.ingest())
        log.info("loaded %s: %s", self.feed.name, dict(counts))
        return counts
