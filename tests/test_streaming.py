"""Test streaming jobs across micro-batches, restarts and crashes, using synthetic messages."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import assert_true, col

from platelot.queries import feeds, sql
from platelot.queries.snapshot import AS_OF_YEAR, Snapshot
from platelot.schemas import (
    FEEDS,
    INSPECTION_FEED,
    INSPECTION_SCHEMA,
    LOT_FEED,
    LOT_SCHEMA,
    RESPONSE_SCHEMA,
)
from platelot.sources.messages import decode, select_rejected_messages
from platelot.sources.topics import FolderTopic, stream_parquet
from platelot.streaming import consumer, live_tables
from platelot.streaming.consumer import LandedTable, consume
from platelot.streaming.live_analysis import LiveAnalysis
from platelot.streaming.producer import publish_pages
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    SENT_AT,
    SOURCE_TABLES,
    assert_matches_sql,
    collect_column,
    make_df,
    make_inspection,
    make_lot,
    messages,
    sample_folder,
    settings,
    collect_tuples,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic.create(spark, f"{tmp_path}/topic")


@pytest.fixture
def table(spark, tmp_path):
    return LandedTable(spark, f"{tmp_path}/table", LOT_FEED)


def simulate_crash_before_last_commit(folder):
    """Delete each checkpoint's last commit under ``folder`` to mimic a crash after a batch write."""
    for commits_dir in Path(folder).rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in commits_dir.iterdir():
            if file.name.strip(".").split(".")[0] == str(last_batch_id):
                file.unlink()


def test_first_run_creates_empty_table_with_schema(topic, table):
    assert consume(topic, table) == {}
    assert (table.rows().schema, table.rows().count(), table.quarantine().count()) == (
        LOT_SCHEMA,
        0,
        0,
    )


def test_missing_topic_raises(tmp_path, table):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        consume(FolderTopic(f"{tmp_path}/misspelt"), table)


def test_consume_respects_batch_size_and_reports_totals(spark, topic, table, caplog):
    topic.deliver(
        messages(
            spark, [make_lot(bbl=1), b"\xff", make_lot(bbl=2), "{}", make_lot(bbl=3)]
        ).coalesce(1)
    )
    with caplog.at_level("INFO", "platelot"):
        assert consume(topic, table, batch_size=2) == {"accepted": 4, "quarantined": 1}
    assert sum("after batch" in line for line in caplog.messages) == 3
    assert collect_tuples(table.rows(), "bbl") == [(1,), (2,), (3,), (None,)]
    rejected = collect_tuples(
        table.quarantine(), "msg_offset", "msg_key", "msg_value", "reason"
    )
    assert rejected == [(1, b"key", b"\xff", "invalid_json")]


def test_subsequent_batches_reuse_codegen_cache(spark, topic, table):
    metrics = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics

    def count_compilations(num_batches, first_offset):
        topic.deliver(messages(spark, [make_lot()] * num_batches, first_offset))
        initial_count = metrics.METRIC_COMPILATION_TIME().getCount()
        consume(topic, table, batch_size=1)
        return metrics.METRIC_COMPILATION_TIME().getCount() - initial_count

    assert count_compilations(4, 0) >= count_compilations(14, 4)
    assert sorted(collect_column(table.ledger(), "batch_no")) == list(range(1, 19))


def test_large_file_ingestion_uses_full_batches_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    source = Snapshot(spark, sample_folder("sf0.01"))
    topic = source.topic(INSPECTION_FEED)
    table = LandedTable(spark, str(tmp_path), INSPECTION_FEED)
    offsets = sorted(collect_column(source.messages(INSPECTION_FEED), "msg_offset"))

    def decode_with_failure(messages_df, feed):
        offset_check = assert_true(
            col("msg_offset") != offsets[1200], "stopped"
        ).isNull()
        return decode(messages_df.where(offset_check), feed)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(consumer, "decode", decode_with_failure)
        consume(topic, table, batch_size=500)
    assert table.ledger().count() == 1000
    consume(topic, table, batch_size=500)
    *full_sizes, last_size = (
        size for _, size in collect_tuples(table.ledger().groupBy("batch_no").count())
    )
    assert (
        len(full_sizes) >= 5
        and set(full_sizes) == {500}
        and sum(full_sizes) + last_size == len(offsets)
    )
    assert_matches_sql(table.rows(), sql.statement("ingest_inspections"), source.folder)
    with pytest.raises(ValueError, match="reset the table"):
        consume(topic, table)


@pytest.mark.usefixtures("as_if_large")
def test_small_files_are_combined_into_full_batches(spark, tmp_path):
    payloads = [
        make_lot(bbl=n) if n != 3 else '{"bbl": 3, "yearbuilt": "x"}' for n in range(7)
    ]
    for name, topic_payloads in (
        ("lot_messages", payloads),
        ("inspection_messages", []),
    ):
        messages(spark, topic_payloads).repartition(5).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    rows = sorted(feeds.ingest_in_batches(spark, str(tmp_path), batch_size=3).collect())
    assert [row.bbl for row in rows] == [0, 1, 2, None, 4, 5, 6]
    assert sorted(row.batch_no for row in rows) == [1, 1, 1, 2, 2, 2, 3]
    for row in rows:
        assert row.landed_so_far == sum(
            r.landed for r in rows if r.batch_no <= row.batch_no
        )


def test_stream_join_distributes_key_that_becomes_hot_after_empty_start(
    spark, tmp_path
):
    source = Snapshot(spark, f"{tmp_path}/source")
    topics = [FolderTopic.create(spark, source.topic(feed).path) for feed in FEEDS]

    def run_join(**options):
        streams = map(source.arriving_rows, FEEDS)
        return live_tables.join_topics(*streams, f"{tmp_path}/job", **options)

    assert run_join().isEmpty()
    for topic, payloads in zip(topics, ([make_inspection()] * 400, [make_lot()])):
        topic.deliver(messages(spark, payloads))
    rows_per_task = collect_column(
        run_join().groupBy("_metadata.file_name").count(), "count"
    )
    assert sum(rows_per_task) == 400 and len(rows_per_task) >= 4
    with pytest.raises(ValueError, match="fan_out"):
        run_join(fan_out=3)


def test_ingestion_is_exactly_once_across_restarts(spark, topic, table):
    topic.deliver(messages(spark, [make_lot(), "[]"]))
    consume(topic, table, run_no=1)
    simulate_crash_before_last_commit(table.versions.path)
    topic.deliver(messages(spark, [make_lot(), "[]"], first_offset=2))
    consume(topic, table, run_no=2)
    assert consume(topic, table, run_no=3) == {}
    assert collect_tuples(table.consumed_rows(), "msg_offset", "run_no") == [
        (0, 1),
        (2, 2),
    ]
    assert collect_tuples(table.quarantine(), "msg_offset") == [(1,), (3,)]


def test_deduplication_preserves_all_rejected_messages(spark, topic, table):
    payloads = [
        '{"bbl": 1}',
        '{ "x": 0, "bbl": "1.0" }',
        "{}",
        "[]",
        "[]",
        '{"bbl": "x"}',
    ]
    topic.deliver(messages(spark, payloads))
    consume(topic, table, distinct=True)
    assert collect_tuples(table.rows(), "bbl") == [(1,), (None,)]
    assert collect_tuples(table.quarantine(), "msg_offset") == [(3,), (4,), (5,)]


def test_running_consumer_ingests_messages_published_after_start(
    spark, tmp_path, topic, table
):
    table.reset()
    bodies = ['[{"bbl": 1}, 5, {"bbl": 2}]', "<html>", None, "[]"]
    responses_df = make_df(
        spark, RESPONSE_SCHEMA, [(n, 1, 0, SENT_AT, b) for n, b in enumerate(bodies)]
    )
    responses_df.write.parquet(f"{tmp_path}/pages")

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition() and not consumer_future.done():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        consumer_future = pool.submit(consume, topic, table, drain=False)
        try:
            wait_until(lambda: spark.streams.active)
            counts = publish_pages(
                spark, f"{tmp_path}/pages", LOT_FEED, topic, f"{tmp_path}/sent"
            )
            wait_until(lambda: table.rows().count() == 2)
        finally:
            for query in spark.streams.active:
                query.stop()
    consumer_future.result()
    assert counts == {"sent": 2, "unreadable_pages": 2, "skipped_elements": 1}
    assert collect_tuples(table.rows(), "bbl") == [(1,), (2,)]
    with pytest.raises(ValueError, match="a stream writes"):
        topic.deliver(messages(spark, ["{}"]))


def test_starting_stream_preserves_session_config(spark, topic, table):
    original_conf = spark.conf.getAll
    consume(topic, table)
    assert spark.conf.getAll == original_conf


def test_restaurant_is_removed_from_anomalies_when_back_to_normal(spark, tmp_path):
    def ingest_and_get_anomalies(flag, year):
        dates = [date(year, month, 1) for month in range(1, 6)]
        rows = [
            make_inspection(critical_flag=flag, inspection_date=day) for day in dates
        ]
        make_df(spark, INSPECTION_SCHEMA, rows).write.mode("append").parquet(
            f"{tmp_path}/rows"
        )
        stream_df = stream_parquet(spark, f"{tmp_path}/rows", INSPECTION_SCHEMA)
        anomalies_df = live_tables.track_anomalies(stream_df, f"{tmp_path}/list")
        return collect_tuples(anomalies_df, "num_inspections", "anomaly_type")

    assert ingest_and_get_anomalies("Critical", 2020) == [
        (5, "Frequent Critical Violations")
    ]
    assert ingest_and_get_anomalies("Not Critical", 2016) == []


def analysis_table(source, folder):
    table = LiveAnalysis(source.lots(), folder, AS_OF_YEAR)
    with settings(source.spark, LARGE_DATA_SETTINGS):
        table.follow(source.topic(INSPECTION_FEED))
    rejected_df = select_rejected_messages(
        decode(source.messages(INSPECTION_FEED), INSPECTION_FEED)
    )
    assert collect_tuples(table.quarantine(), "msg_offset") == collect_tuples(
        rejected_df, "msg_offset"
    )
    return table.rows()


def joined_topics(source, folder):
    with settings(source.spark, LARGE_DATA_SETTINGS):
        return live_tables.join_topics(*map(source.arriving_rows, FEEDS), folder)


def with_inspection_stream(job):
    return lambda source, folder: job(source.arriving_rows(INSPECTION_FEED), folder)


STREAMING_JOBS = {
    "stream_analysis_data": analysis_table,
    "stream_monthly_trends": with_inspection_stream(live_tables.track_monthly_trends),
    "stream_rolling_borough_scores": with_inspection_stream(
        live_tables.track_rolling_borough_scores
    ),
    "stream_current_grades": with_inspection_stream(live_tables.track_current_grades),
    "stream_restaurant_anomalies": lambda source, folder: live_tables.track_anomalies(
        stream_parquet(source.spark, source.path("inspections"), INSPECTION_SCHEMA),
        folder,
    ),
    "stream_join_topics": joined_topics,
    "ingest_progress": lambda source, folder: live_tables.track_progress(
        {feed: source.topic(feed).stream(source.spark) for feed in FEEDS}, folder
    ),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_live_table_matches_sql_despite_reordering_batching_and_crash(
    spark, tmp_path, name
):
    source = Snapshot(spark, f"{tmp_path}/source")
    folder = f"{tmp_path}/job"
    rng = random.Random(name)
    shuffled_tables = {
        table: rng.sample(rows, len(rows))
        for table, rows in make_edge_case_tables().items()
    }
    make_df(spark, LOT_SCHEMA, shuffled_tables.pop("tax_lots")).write.parquet(
        source.path("tax_lots")
    )

    def append_batch(batch_index):
        for table, rows in shuffled_tables.items():
            batch_df = make_df(spark, SOURCE_TABLES[table], rows[batch_index::2])
            batch_df.coalesce(1).write.mode("append").parquet(source.path(table))

    append_batch(0)
    assert_matches_sql(
        STREAMING_JOBS[name](source, folder), sql.statement(name), source.folder
    )
    simulate_crash_before_last_commit(folder)
    append_batch(1)
    assert_matches_sql(
        STREAMING_JOBS[name](source, folder), sql.statement(name), source.folder
    )
