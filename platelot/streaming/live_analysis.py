"""Incremental updates to the analysis table from a single stream of the inspection topic."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from platelot.analytics.preparation import (
    join_buildings,
    clean_inspections,
    clean_lots,
    get_referenced_lots,
)
from platelot.schemas import ANALYSIS_SCHEMA, INSPECTION_FEED, QUARANTINE_SCHEMA
from platelot.sources.folders import VersionedFolder, list_child_names
from platelot.sources.messages import (
    select_accepted_rows,
    decode,
    drop_accepted_payloads,
    select_rejected_messages,
)
from platelot.sources.scratch import materialize, release, create_local_df
from platelot.sources.topics import Topic
from platelot.streaming.consumer import deduplicate_messages
from platelot.streaming.runtime import run_stream


class LiveAnalysis:
    """Decodes, deduplicates and cleans inspection messages, then joins them to building data.

    ``lots`` is a static landed table. Each micro-batch cleans and joins only the lots it
    references. Its analysis rows and rejected messages are committed atomically when it
    completes, and replaying a micro-batch after a restart is idempotent.
    """

    def __init__(self, lots: DataFrame, folder: str, as_of_year: int | None = None):
        self.spark = lots.sparkSession
        self.lots = lots
        self.folder = folder
        self.as_of_year = as_of_year

    def rows(self) -> DataFrame:
        """Return the analysis table as of the last committed micro-batch."""
        return self._read("analysis", ANALYSIS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their raw payloads and rejection reasons."""
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def follow(self, topic: Topic, drain: bool = True) -> Counter:
        """Consume new messages from ``topic``, resuming from the checkpoint."""
        decoded_df = drop_accepted_payloads(
            decode(topic.stream(self.spark, drain), INSPECTION_FEED)
        )
        writer = deduplicate_messages(
            decoded_df, INSPECTION_FEED
        ).writeStream.foreachBatch(self._append)
        return run_stream(self.spark, writer, f"{self.folder}/checkpoint", drain)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even an already written batch, because evaluating it commits its state.
        messages_df = materialize(batch_df)
        output = self._output_of(str(batch_id))
        if not output.live():
            cleaned_df = clean_inspections(
                select_accepted_rows(messages_df, INSPECTION_FEED)
            )
            referenced_lots_df = get_referenced_lots(self.lots, cleaned_df)
            buildings_df = clean_lots(referenced_lots_df.distinct(), self.as_of_year)
            with output.next_version() as version:
                join_buildings(cleaned_df, buildings_df).write.parquet(
                    f"{version}/analysis"
                )
                select_rejected_messages(messages_df).write.parquet(
                    f"{version}/quarantine"
                )
            release(referenced_lots_df)
        release(messages_df)

    def _output_of(self, batch_id: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/batches/{batch_id}")

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        outputs = map(
            self._output_of, list_child_names(self.spark, f"{self.folder}/batches")
        )
        paths = [
            f"{version}/{table_name}" for output in outputs for version in output.live()
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)
