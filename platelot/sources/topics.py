"""Message topics backed by Kafka, or by a folder of Parquet files when no broker is available."""

import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import compress
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, shiftleft
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from platelot.operators.ordered import SlicedRows
from platelot.operators.skew import estimate_size_bytes, repartition_if_small
from platelot.schemas import INT, LONG, MESSAGE_SCHEMA, build_schema
from platelot.sources.folders import exists, resolve_hadoop_path
from platelot.sources.scratch import release
from platelot.streaming.runtime import run_stream

# A message produced from a fetched page, with the fetch id and the record's position in the page.
PUBLISHED_MESSAGE_SCHEMA = build_schema(MESSAGE_SCHEMA, fetch_id=LONG, element_no=INT)

MESSAGES_PER_FILE = 100_000

_KAFKA_PARTITION_BITS = 16


class Topic(Protocol):
    """Interface for producing messages to and consuming messages from a topic."""

    def stream(self, spark: SparkSession, drain: bool = False) -> DataFrame:
        """Stream from the earliest offset, reading all available messages in each micro-batch.

        With ``drain``, the stream will end after the current backlog and may be tuned to its size.
        """

    def batches(self, spark: SparkSession, batch_size: int, work_dir: str) -> DataFrame:
        """Stream the current backlog in micro-batches of at most ``batch_size`` messages.

        ``work_dir`` is owned by the consumer and holds any state needed to split the backlog.
        """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages to the topic."""

    def deliver(self, messages: DataFrame) -> None:
        """Append a batch of already encoded messages, such as archived or repaired ones."""


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a growing folder of Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.isFile(hadoop_path):
        # Spark can stream a single file only if its path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default Spark skips a file that is over a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_parquet_repartitioned(
    spark: SparkSession, path: str, schema: StructType, drain: bool
) -> DataFrame:
    """Stream Parquet files, repartitioning a small backlog by its first column to use all cores.

    Repartitioning applies only with ``drain``, since batch sizes are otherwise unbounded.
    """
    df = stream_parquet(spark, path, schema)
    if not drain:
        return df
    backlog_bytes = estimate_size_bytes(spark.read.schema(schema).parquet(path))
    return repartition_if_small(df, schema.names[0], backlog_bytes)


def _write_fixed_size_files(
    messages: DataFrame, rows_per_file: int, folder: str
) -> None:
    """Write files of ``rows_per_file`` consecutive messages, then one file with any remainder."""
    sorted_messages = SlicedRows.sort(messages, "msg_offset")
    file_no = expr(f"(place - 1) div {rows_per_file}")
    numbered = sorted_messages.running_sums([], place=lit(1)).rows()
    num_full_files, remainder = divmod(sorted_messages.rows().count(), rows_per_file)
    for predicate in compress(
        [file_no < num_full_files, file_no == num_full_files],
        [num_full_files, remainder],
    ):
        partitioned = (
            numbered.where(predicate).repartition(file_no).sortWithinPartitions("place")
        )
        partitioned.drop("place").write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(folder, "append")
    release(sorted_messages.sliced)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of arbitrary size."""

    path: str

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "FolderTopic":
        """Return the topic at ``path``, creating its folder if it does not exist."""
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.mkdirs(hadoop_path)
        return cls(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(PUBLISHED_MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession, drain: bool = False) -> DataFrame:
        return stream_parquet_repartitioned(spark, self.path, MESSAGE_SCHEMA, drain)

    def batches(self, spark: SparkSession, batch_size: int, work_dir: str) -> DataFrame:
        """Copy new messages to fixed-size files and stream those, as Spark batches whole files."""
        files_per_batch = math.ceil(batch_size / MESSAGES_PER_FILE)
        file_system, ready_path = resolve_hadoop_path(spark, f"{work_dir}/ready")
        file_system.mkdirs(ready_path)

        def split_backlog(backlog: DataFrame, batch_id: int) -> None:
            staging_dir = f"{work_dir}/draft-{uuid.uuid4().hex}"
            output_dir = f"{work_dir}/ready/{batch_id}"
            source, target = (
                resolve_hadoop_path(spark, path)[1]
                for path in (staging_dir, output_dir)
            )
            if not file_system.exists(target):
                file_system.mkdirs(source)
                _write_fixed_size_files(
                    backlog, batch_size // files_per_batch, staging_dir
                )
                if not file_system.rename(source, target):
                    raise OSError(f"could not publish {staging_dir} as {output_dir}")

        split_writer = self.stream(spark).writeStream.foreachBatch(split_backlog)
        run_stream(spark, split_writer, f"{work_dir}/checkpoint")
        return stream_parquet(
            spark, f"{work_dir}/ready/*", MESSAGE_SCHEMA, files_per_batch
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        writer = messages.writeStream.format("parquet")
        return writer.options(path=self.path, maxRecordsPerFile=MESSAGES_PER_FILE)

    def deliver(self, messages: DataFrame) -> None:
        if exists(messages.sparkSession, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"a stream writes {self.path}; its readers would not see other files"
            )
        writer = messages.write.option("maxRecordsPerFile", MESSAGES_PER_FILE)
        writer.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which has at-least-once write semantics."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, batch_size: int | None = None) -> dict[str, str]:
        """Return the Kafka source options."""
        rate_limit = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **rate_limit,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession, drain: bool = False) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka_records(reader.load())

    def batches(self, spark: SparkSession, batch_size: int, work_dir: str) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.read_options(batch_size)
        )
        return from_kafka_records(reader.load())

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        records = to_kafka_records(messages)
        return records.writeStream.format("kafka").options(**self.write_options())

    def deliver(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka key/value records. The broker assigns offsets and timestamps."""
    return messages.select("msg_key", "msg_value").toDF("key", "value")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with unique offsets that increase within a partition."""
    offset = shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")
    return records.select(offset, "timestamp", "key", "value").toDF(
        *MESSAGE_SCHEMA.names
    )
