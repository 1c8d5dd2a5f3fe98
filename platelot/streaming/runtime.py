"""Helpers to start streaming queries and monitor them until termination."""

import logging
import threading
from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

# Inspections can arrive years late, so state is never evicted and must be stored on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_PROGRESS_INTERVAL_SECONDS = 2
_start_lock = threading.Lock()


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    drain: bool = True,
) -> Counter:
    """Run a streaming query from its checkpoint and return the totals of its observed metrics.

    With ``drain`` the query processes all available data and stops. Otherwise it runs until
    interrupted, and the next run replays any in-flight micro-batch.
    """
    query = _start_query(
        spark, writer.trigger(availableNow=True) if drain else writer, checkpoint_path
    )
    totals: Counter = Counter()
    last_batch_id, terminated = -1, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.batchId > last_batch_id and progress.observedMetrics:
                    last_batch_id = progress.batchId
                    for metrics in progress.observedMetrics.values():
                        totals.update(
                            {name: n or 0 for name, n in metrics.asDict().items()}
                        )
                    log.info(
                        "%s after batch %d: %s",
                        checkpoint_path,
                        last_batch_id,
                        dict(totals),
                    )
    finally:
        query.stop()
    return totals


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start the query with temporary defaults for unset configs, which it copies at startup."""
    with _start_lock:
        unset_keys = [
            key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
            return writer.option("checkpointLocation", checkpoint_path).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
