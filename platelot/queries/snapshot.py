"""Readers for the source tables used by the predefined queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platelot.analytics import preparation
from platelot.analytics.preparation import Grain
from platelot.operators.rows import deduplicate_by_digest
from platelot.schemas import (
    INSPECTION_FEED,
    INSPECTION_SCHEMA,
    LOT_FEED,
    LOT_SCHEMA,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    Feed,
)
from platelot.sources.messages import select_accepted_rows, decode
from platelot.sources.topics import FolderTopic

# Evaluate construction years against a fixed year so results do not depend on the current date.
AS_OF_YEAR = 2025

_FILE_PREFIXES = {INSPECTION_FEED: "inspection", LOT_FEED: "lot"}


@dataclass(frozen=True)
class Snapshot:
    """A snapshot of both feeds as fetched pages, topic messages and landed tables.

    Each dataset is stored as ``<name>.parquet`` in ``folder``, as a single file or a directory.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path to a source table."""
        return f"{self.folder}/{table_name}.parquet"

    def inspections(self) -> DataFrame:
        """Read the landed inspections, including duplicates."""
        return self.spark.read.schema(INSPECTION_SCHEMA).parquet(
            self.path("inspections")
        )

    def lots(self) -> DataFrame:
        """Read the landed tax lots, including duplicates."""
        return self.spark.read.schema(LOT_SCHEMA).parquet(self.path("tax_lots"))

    def landed(self) -> tuple[DataFrame, DataFrame]:
        """Read the landed inspections and lots."""
        return self.inspections(), self.lots()

    def pages_path(self, feed: Feed) -> str:
        """Return the path to a feed's fetched responses."""
        return self.path(f"{_FILE_PREFIXES[feed]}_pages")

    def pages(self, feed: Feed) -> DataFrame:
        """Read a feed's fetched responses."""
        return self.spark.read.schema(RESPONSE_SCHEMA).parquet(self.pages_path(feed))

    def topic(self, feed: Feed) -> FolderTopic:
        """Return a topic backed by a feed's messages."""
        return FolderTopic(self.path(f"{_FILE_PREFIXES[feed]}_messages"))

    def messages(self, feed: Feed) -> DataFrame:
        """Read a feed's messages as a batch DataFrame."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.topic(feed).path)

    def arriving_rows(self, feed: Feed) -> DataFrame:
        """Read a feed's accepted messages as a streaming DataFrame of typed rows."""
        return select_accepted_rows(
            decode(self.topic(feed).stream(self.spark, drain=True), feed), feed
        )

    def cleaned_inspections(self) -> DataFrame:
        """Return the deduplicated and cleaned inspections."""
        return preparation.clean_inspections(deduplicate_by_digest(self.inspections()))

    def cleaned_lots(self) -> DataFrame:
        """Return the deduplicated and cleaned lots."""
        return preparation.clean_lots(self.lots().distinct(), AS_OF_YEAR)

    def visits(self) -> DataFrame:
        """Return the scored visits in the analysis period."""
        return preparation.scored_visits(self.inspections())

    def analysis(
        self, grain: Grain = Grain.VIOLATION, whole_rows: bool = False
    ) -> DataFrame:
        """Build the analysis table. ``whole_rows`` is faster when reading nearly all columns."""
        return preparation.analysis_data(
            *self.landed(), grain, AS_OF_YEAR, whole_rows=whole_rows
        )
