"""The end-to-end pipeline, from the fetched pages of both feeds to the findings."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from platelot.analytics.preparation import Grain
from platelot.plans.analysis import AnalysisRun, get_exports_folder, run_analysis
from platelot.plans.insights import Insights, run_insights
from platelot.plans.load import FeedLoader
from platelot.plans.prepare import PreparationResult, get_deduplicated_tables, prepare
from platelot.schemas import FEEDS, Feed
from platelot.session import map_concurrently
from platelot.sources.page_client import GetPage, HttpPages
from platelot.sources.pages import PAUSE_SECONDS, PageSupplier
from platelot.sources.remote_feed import PAGE_SIZE
from platelot.sources.topics import Topic
from platelot.streaming.consumer import BATCH_SIZE

STAGES = ("load", "prepare", "analyse", "insights")


@dataclass(frozen=True)
class Workspace:
    """The output folder for all stages. Each stage reads only the previous stage's output."""

    spark: SparkSession
    folder: str

    def loader(
        self, feed: Feed, topic: Topic | None = None, batch_size: int | None = None
    ) -> FeedLoader:
        """Create the loader that lands a feed in this workspace."""
        return FeedLoader(
            self.spark, feed, f"{self.folder}/landed/{feed.name}", topic, batch_size
        )

    def relay(
        self,
        sources: Mapping[Feed, str | GetPage | PageSupplier],
        topics: Mapping[Feed, Topic] | None = None,
        page_size: int = PAGE_SIZE,
        max_records: int | None = None,
        pause_seconds: float = PAUSE_SECONDS,
    ) -> dict[str, Counter]:
        """Run the producers concurrently, each from a URL or a supplier, and return their counts.

        A feed with no entry in ``topics`` uses a folder-backed topic in the workspace.
        """

        def relay_feed(feed: Feed) -> tuple[str, Counter]:
            source = (
                HttpPages(sources[feed])
                if isinstance(sources[feed], str)
                else sources[feed]
            )
            loader = self.loader(feed, (topics or {}).get(feed))
            return feed.name, loader.relay(
                source, page_size, max_records, pause_seconds
            )

        return dict(map_concurrently(self.spark, relay_feed, sources))

    def prepare(self) -> PreparationResult:
        """Deduplicate the landed tables, then write them and their join."""
        inspections, lots = (self.loader(feed).table.rows() for feed in FEEDS)
        return prepare(inspections, lots, f"{self.folder}/prepared")

    def analyse(
        self, as_of_year: int | None = None, grain: Grain = Grain.VIOLATION
    ) -> AnalysisRun:
        """Write the cleaned tables and the analysis table, and export the reports."""
        tables = get_deduplicated_tables(self.spark, f"{self.folder}/prepared")
        prepared = [table.read() for table in tables]
        folder = f"{self.folder}/analysis"
        return run_analysis(*prepared, folder, as_of_year, grain, deduplicated=True)

    def insights(self) -> Insights:
        """Write the chart data and the findings."""
        exports_folder = get_exports_folder(f"{self.folder}/analysis")
        return run_insights(self.spark, exports_folder, f"{self.folder}/insights")

    def feeds_to_findings(
        self,
        inspection_pages: str | GetPage,
        lot_pages: str | GetPage,
        as_of_year: int | None = None,
        grain: Grain = Grain.VIOLATION,
        start_at: str = STAGES[0],
        topics: Mapping[Feed, Topic] | None = None,
        batch_size: int | None = BATCH_SIZE,
    ) -> Insights:
        """Run the pipeline from ``start_at``, given folders of fetched pages or remote feeds.

        A feed with no entry in ``topics`` uses a folder-backed topic in the workspace.
        """
        if start_at not in STAGES:
            raise ValueError(f"start_at must be one of {', '.join(STAGES)}")
        stages_to_run = STAGES[STAGES.index(start_at) :]
        if "load" in stages_to_run:
            pages_by_feed = dict(zip(FEEDS, (inspection_pages, lot_pages)))
            loaders = [
                self.loader(feed, (topics or {}).get(feed), batch_size)
                for feed in FEEDS
            ]
            map_concurrently(
                self.spark,
                lambda loader: loader.load(pages_by_feed[loader.feed]),
                loaders,
            )
        if "prepare" in stages_to_run:
            self.prepare()
        if "analyse" in stages_to_run:
            self.analyse(as_of_year, grain)
        return self.insights()
