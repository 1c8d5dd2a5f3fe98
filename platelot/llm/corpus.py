"""Readers for the corpus tables used by the built-in queries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


@dataclass(frozen=True)
class Corpus:
    """Four corpus tables, each stored in ``folder`` as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read documents: ``doc_id``, ``text``, ``lang`` (where known) and any other columns."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read labels for a subset of documents: ``doc_id`` and ``quality`` (1 good, 0 junk)."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items to exclude from training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read crawled pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 25% holdout excluded from training. False for null."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
