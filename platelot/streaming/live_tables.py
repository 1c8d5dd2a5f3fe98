"""Streaming jobs that update tables as messages arrive.

Each job takes a stream and a folder that stores its ``table`` and ``checkpoint``. It resumes from
the checkpoint and returns a snapshot of the table when it stops. With ``drain`` it stops once all
available data is written; otherwise it runs until interrupted.

No job uses a watermark, because records can arrive years late and must still be included. Results
are therefore independent of arrival order, batch boundaries and restarts.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    month,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from platelot.analytics.preparation import clean_inspections, has_valid_bbl, in_period
from platelot.analytics.reports import NORMAL, build_restaurant_profiles
from platelot.functions.dates import sliding_window_starts, utc_day
from platelot.functions.measures import critical_rate
from platelot.functions.text import fingerprint, trim_and_upper
from platelot.operators.rows import union_all
from platelot.schemas import DATE, INSPECTION_SCHEMA, LONG, TEXT, Feed, build_schema
from platelot.sources.messages import decode, is_accepted
from platelot.sources.scratch import create_local_df
from platelot.sources.tables import KeyedTable, Table
from platelot.streaming.copies import deduplicate_stream
from platelot.streaming.runtime import run_stream

ROLLING_WEEKS = 4
JOIN_FAN_OUT = 8

PROGRESS_SCHEMA = build_schema(
    topic=TEXT,
    msg_date=DATE,
    received=LONG,
    accepted=LONG,
    rejected=LONG,
    accepted_so_far=LONG,
)


def track_progress(
    topics: Mapping[Feed, DataFrame], folder: str, drain: bool = True
) -> DataFrame:
    """Maintain daily and cumulative message counts per topic, by UTC send date."""
    outcomes_df = union_all(
        decode(messages_df, feed).select(
            lit(feed.name).alias("topic"), "msg_time", "reason"
        )
        for feed, messages_df in topics.items()
    )
    daily_df = outcomes_df.groupBy("topic", utc_day("msg_time").alias("msg_date")).agg(
        count("*").alias("received"),
        count_if(is_accepted()).alias("accepted"),
        count_if(~is_accepted()).alias("rejected"),
    )
    running_total = F.sum("accepted").over(
        Window.partitionBy("topic").orderBy("msg_date")
    )
    table = Table(daily_df.sparkSession, f"{folder}/table", PROGRESS_SCHEMA)

    def overwrite_totals(batch_df: DataFrame) -> None:
        table.replace(batch_df.withColumn("accepted_so_far", running_total))

    return _run_foreach_batch(
        daily_df, "complete", overwrite_totals, table, folder, drain
    )


def track_monthly_trends(
    inspections: DataFrame, folder: str, drain: bool = True
) -> DataFrame:
    """Maintain the monthly report from a stream of inspection rows, without joining lots.

    Streaming aggregations do not support exact distinct counts. Each row is therefore exploded
    into two facts, one keyed by the row itself and one by restaurant and month. The facts are
    deduplicated and each kind is counted separately.
    """
    month_cols = ["inspection_year", "inspection_month"]
    date_col = col("inspection_date")
    is_row = col("is_row")
    facts_df = (
        _clean_with_dedup_key(inspections)
        .withColumns(
            dict(
                zip(month_cols, (year(date_col).cast(LONG), month(date_col).cast(LONG)))
            )
        )
        .withColumn("is_row", explode(lit([True, False])))
    )
    dedup_key = when(is_row, col("identity")).otherwise(
        fingerprint("camis", *month_cols)
    )
    critical_count = count_if(is_row & (col("is_critical") == 1))
    monthly_df = (
        deduplicate_stream(
            facts_df, dedup_key, *month_cols, is_row, "score", "is_critical"
        )
        .groupBy(*month_cols)
        .agg(
            count_if(is_row).alias("num_inspections"),
            avg(when(is_row, col("score"))).alias("avg_score"),
            try_divide(critical_count, count_if(is_row)).alias("critical_rate"),
            count_if(~is_row).alias("num_restaurants_inspected"),
        )
    )
    return _replace_report(monthly_df, folder, drain)


def track_rolling_borough_scores(
    inspections: DataFrame, folder: str, weeks: int = ROLLING_WEEKS, drain: bool = True
) -> DataFrame:
    """Maintain borough metrics over sliding windows of ``weeks`` weeks starting every Monday."""
    cleaned_df = _clean_with_dedup_key(inspections.where(col("boro").isNotNull()))
    windowed_df = (
        deduplicate_stream(
            cleaned_df,
            col("identity"),
            "boro",
            "inspection_date",
            "score",
            "is_critical",
        )
        .withColumn(
            "window_start", explode(sliding_window_starts("inspection_date", weeks))
        )
        .groupBy("boro", "window_start")
        .agg(
            count("*").alias("num_inspections"),
            avg("score").alias("avg_score"),
            critical_rate().alias("critical_rate"),
        )
    )
    return _replace_report(windowed_df, folder, drain)


def track_anomalies(
    inspections: DataFrame, folder: str, drain: bool = True
) -> DataFrame:
    """Maintain a table of anomalous restaurant profiles, deleting any that return to normal."""
    deduplicated_df = deduplicate_stream(
        _clean_with_dedup_key(inspections),
        col("identity"),
        "camis",
        col("dba").alias("restaurant_name"),
        col("boro").alias("borough"),
        "cuisine_description",
        "inspection_date",
        "score",
        "is_critical",
    )
    profiles_df = build_restaurant_profiles(deduplicated_df)
    table = KeyedTable(
        deduplicated_df.sparkSession,
        f"{folder}/table",
        profiles_df.schema,
        deduplicated_df.columns[:4],
    )

    def upsert_anomalies(updates_df: DataFrame) -> None:
        table.upsert(updates_df, remove_if=col("anomaly_type") == NORMAL)

    return _run_foreach_batch(
        profiles_df, "update", upsert_anomalies, table, folder, drain
    )


def track_current_grades(
    inspections: DataFrame, folder: str, drain: bool = True
) -> DataFrame:
    """Maintain the latest grade per restaurant from inspection rows with ``msg_offset``.

    Records are ordered by inspection date, then grade date, then offset, so an older record that
    arrives late never overwrites a newer one.
    """
    order_cols = ["inspection_date", "grade_date", "msg_offset"]
    record = struct(*order_cols, "dba", trim_and_upper("grade").alias("grade"), "score")
    grades_df = (
        inspections.dropna(subset=["camis", "inspection_date", "grade"])
        .groupBy("camis")
        .agg(F.max(record).alias("newest"))
        .select("camis", "newest.*")
        .select(
            "camis",
            "dba",
            "inspection_date",
            "grade",
            "grade_date",
            "score",
            "msg_offset",
        )
    )
    table = KeyedTable(
        grades_df.sparkSession, f"{folder}/table", grades_df.schema, ["camis"]
    )
    return _run_foreach_batch(grades_df, "update", table.upsert, table, folder, drain)


def join_topics(
    inspections: DataFrame,
    lots: DataFrame,
    folder: str,
    fan_out: int = JOIN_FAN_OUT,
    drain: bool = True,
) -> DataFrame:
    """Join inspection messages to assessed lot messages on ``bbl``, regardless of arrival order.

    Both inputs are decoded rows with ``msg_offset``. Any lot can become a hot key, and join state
    cannot be repartitioned later, so every key is salted: inspections are spread over ``fan_out``
    buckets and lot messages are replicated to each. ``fan_out`` is persisted in ``folder`` and
    cannot change on restart.
    """
    fan_out_table = Table(
        inspections.sparkSession, f"{folder}/fan_out", build_schema(shares=LONG)
    )
    if not fan_out_table.exists():
        fan_out_table.replace(
            create_local_df(fan_out_table.spark, [(fan_out,)], fan_out_table.schema)
        )
    elif fan_out_table.read().first().shares != fan_out:
        raise ValueError(f"{folder} was started with another fan_out")
    valid_inspections_df = inspections.where(has_valid_bbl()).select(
        col("msg_offset").alias("inspection_offset"),
        "bbl",
        "camis",
        "inspection_date",
        "score",
    )
    buildings_df = lots.where(has_valid_bbl() & col("assesstot").isNotNull()).select(
        col("msg_offset").alias("lot_offset"), "bbl", "assesstot", "yearbuilt"
    )
    salted_df = valid_inspections_df.withColumn(
        "share", pmod(F.hash("inspection_offset"), lit(fan_out))
    )
    replicated_df = buildings_df.withColumn(
        "share", explode(sequence(lit(0), lit(fan_out - 1)))
    )
    joined_df = salted_df.join(replicated_df, ["bbl", "share"]).drop("share")
    offset_cols = ["inspection_offset", "lot_offset"]
    return _append(
        joined_df.select(*offset_cols, *joined_df.drop(*offset_cols).columns),
        folder,
        drain,
    )


def _clean_with_dedup_key(inspections: DataFrame) -> DataFrame:
    """Clean the rows in the analysis period, adding each raw row's fingerprint as ``identity``."""
    in_period_df = inspections.where(in_period())
    return clean_inspections(
        in_period_df.withColumn("identity", fingerprint(*INSPECTION_SCHEMA.names))
    )


def _append(df: DataFrame, folder: str, drain: bool) -> DataFrame:
    spark = df.sparkSession
    table_path = f"{folder}/table"
    writer = df.writeStream.format("parquet").option("path", table_path)
    run_stream(spark, writer, f"{folder}/checkpoint", drain)
    return spark.read.schema(df.schema).parquet(table_path)


def _replace_report(report_df: DataFrame, folder: str, drain: bool) -> DataFrame:
    table = Table(report_df.sparkSession, f"{folder}/table", report_df.schema)
    return _run_foreach_batch(
        report_df, "complete", table.replace, table, folder, drain
    )


def _run_foreach_batch(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame], object],
    table: Table | KeyedTable,
    folder: str,
    drain: bool,
) -> DataFrame:
    """Call ``write_batch`` on each micro-batch. Batches can replay, so it must be idempotent."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda df, _: write_batch(df)
    )
    run_stream(table.spark, writer, f"{folder}/checkpoint", drain)
    if not table.exists():
        table.replace(create_local_df(table.spark, [], table.schema))
    return table.read()
