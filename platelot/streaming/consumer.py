"""Topic consumer that writes valid messages to a typed table and quarantines the rest."""

import time
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    current_timestamp,
    explode,
    lit,
    row_number,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from platelot.functions.text import fingerprint
from platelot.operators.rows import union_all
from platelot.operators.skew import skew_aware_join
from platelot.schemas import (
    INT,
    LONG,
    QUARANTINE_SCHEMA,
    TEXT,
    TIMESTAMP,
    Feed,
    build_schema,
)
from platelot.sources.folders import VersionedFolder, exists
from platelot.sources.messages import (
    decode,
    drop_accepted_payloads,
    is_accepted,
    repair_quarantined_messages,
)
from platelot.sources.scratch import materialize, create_local_df
from platelot.sources.tables import Table
from platelot.sources.topics import Topic
from platelot.streaming.copies import deduplicate_stream
from platelot.streaming.runtime import run_stream

BATCH_SIZE = 10_000

_POLL_SECONDS = 1
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


class LandedTable:
    """A feed's typed table, quarantine and consumer checkpoint, stored in one versioned folder.

    The table and quarantine are two partitions of one Parquet sink, so each message is parsed once
    and each batch is committed to both atomically, exactly once. A reset creates a new version of
    the whole folder, so the table and checkpoint are always reset together.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.spark = spark
        self.feed = feed
        self.versions = VersionedFolder(spark, path)
        self._sink_schema = build_schema(
            QUARANTINE_SCHEMA,
            feed.schema,
            run_no=INT,
            batch_time=TIMESTAMP,
            outcome=TEXT,
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self.versions.live())

    def reset(self, initial_df: DataFrame | None = None) -> None:
        """Reset to the earliest offset, leaving the table empty or seeded with ``initial_df``."""
        if initial_df is None:
            initial_df = create_local_df(self.spark, [], self.feed.schema)
        with self.versions.next_version() as folder:
            initial_df.select(*self.feed.schema.names).write.parquet(
                f"{folder}/initial"
            )

    def folder(self, subfolder: str) -> str:
        """Return the path of ``subfolder`` in the current version.

        The subfolders are ``initial``, ``consumed``, ``replayed``, ``batches`` and ``checkpoint``.
        """
        return f"{self.versions.required()[-1]}/{subfolder}"

    def rows(self) -> DataFrame:
        """Return the typed table: the union of the initial, consumed and replayed rows."""
        initial_df = self.spark.read.schema(self.feed.schema).parquet(
            self.folder("initial")
        )
        dfs = initial_df, self.consumed_rows(), self.replayed_rows()
        return union_all(df.select(*self.feed.schema.names) for df in dfs)

    def consumed_rows(self) -> DataFrame:
        """Return the accepted rows, with ``msg_offset`` and the consumer's ``run_no`` first."""
        accepted = self._sink().where(col("outcome") == _ACCEPTED)
        return accepted.select("msg_offset", "run_no", *self.feed.schema.names)

    def replayed_rows(self) -> DataFrame:
        """Return rows replayed from quarantine, with ``msg_offset`` and ``blanked_fields`` first."""
        replayed_table = self._replayed()
        if not replayed_table.exists():
            return create_local_df(self.spark, [], replayed_table.schema)
        return replayed_table.read()

    def quarantine(self) -> DataFrame:
        """Return rejected messages not yet replayed, with their raw bytes and rejection reason."""
        quarantined = (
            self._sink()
            .where(col("outcome") == _QUARANTINED)
            .select(*QUARANTINE_SCHEMA.names)
        )
        return quarantined.join(self.replayed_rows(), "msg_offset", "left_anti")

    def replay_quarantine(self) -> int:
        """Append the messages that ``repair_quarantined_messages`` can fix and return their count.

        The write that stores a repaired row also removes its message from the quarantine. Even if
        a replay is interrupted, each message is in either the table or the quarantine, never both.
        """
        repaired = repair_quarantined_messages(self.quarantine(), self.feed)
        return 0 if repaired.isEmpty() else self._replayed().append(repaired).count()

    def ledger(self) -> DataFrame:
        """Return every consumed message with a ``landed`` flag and the batch that committed it.

        ``batch_no`` is 1-based; ``landed_so_far`` is the cumulative count of accepted rows through
        the end of that batch.
        """
        consumed = self._sink().withColumn("landed", col("outcome") == _ACCEPTED)
        batch_window = Window.orderBy("batch_time")
        batch_stats = consumed.groupBy("batch_time").agg(
            row_number().over(batch_window).cast("long").alias("batch_no"),
            F.sum(count_if("landed")).over(batch_window).alias("landed_so_far"),
        )
        return skew_aware_join(
            consumed, materialize(batch_stats), ["batch_time"], deal_by=["msg_offset"]
        )

    def _replayed(self) -> Table:
        schema = build_schema(
            build_schema(msg_offset=LONG, blanked_fields=TEXT), self.feed.schema
        )
        return Table(self.spark, self.folder("replayed"), schema)

    def _sink(self) -> DataFrame:
        folder = self.folder("consumed")
        if not exists(self.spark, folder):
            return create_local_df(self.spark, [], self._sink_schema)
        return self.spark.read.schema(self._sink_schema).parquet(folder)


def consume(
    topic: Topic,
    table: LandedTable,
    batch_size: int | None = None,
    distinct: bool = False,
    run_no: int | None = None,
    drain: bool = True,
) -> Counter:
    """Append unconsumed messages to the table, creating it on the first run.

    Each micro-batch is committed independently and contains at most ``batch_size`` messages, or
    all available messages if unset. Invalid messages are quarantined without blocking the stream.
    With ``distinct``, duplicates of previously consumed rows are dropped. Enabling or disabling
    either option requires a table reset. ``run_no`` is stored with each row. Returns this run's
    counts of ``accepted`` and ``quarantined`` messages.
    """
    spark = table.spark
    if not table.exists():
        table.reset()
    checkpoints = table.folder("checkpoint"), f"{table.folder('batches')}/position"
    checkpoint, other_mode_checkpoint = (
        reversed(checkpoints) if batch_size else checkpoints
    )
    if exists(spark, other_mode_checkpoint):
        raise ValueError("reset the table before turning its batch size on or off")

    def ingest(messages: DataFrame, until_drained: bool) -> Counter:
        return run_stream(
            spark,
            _build_stream_writer(messages, table, distinct, run_no),
            checkpoint,
            until_drained,
        )

    if not batch_size:
        return ingest(topic.stream(spark, drain), drain)
    while True:
        counts = ingest(topic.batches(spark, batch_size, table.folder("batches")), True)
        if drain:
            return counts
        time.sleep(_POLL_SECONDS)


def deduplicate_messages(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate the accepted rows of a decoded stream, keeping all rejected messages."""
    rejected_offset = when(~is_accepted(), col("msg_offset")).alias("rejected_at")
    return deduplicate_stream(
        decoded, fingerprint(*feed.schema.names, rejected_offset), *decoded.columns
    )


def _build_stream_writer(
    messages: DataFrame, table: LandedTable, distinct: bool, run_no: int | None
) -> DataStreamWriter:
    decoded = drop_accepted_payloads(decode(messages, table.feed)).observe(
        "messages",
        count_if(is_accepted()).alias(_ACCEPTED),
        count_if(~is_accepted()).alias(_QUARANTINED),
    )
    if distinct:
        decoded = deduplicate_messages(decoded, table.feed)
    metadata_cols = {
        "run_no": lit(run_no).cast(INT),
        # Spark inlines a plain timestamp into its generated code, forcing a recompile for every
        # micro-batch. The arguments of ``transform`` bypass code generation.
        "batch_time": explode(transform(array(current_timestamp()), lambda ts: ts)),
        "outcome": when(is_accepted(), _ACCEPTED).otherwise(_QUARANTINED),
    }
    return (
        decoded.withColumns(metadata_cols)
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", table.folder("consumed"))
    )
