"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import takewhile
from json import dumps

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platelot import schemas
from platelot.operators.skew import HOT_KEY_ROWS_SETTING
from platelot.sources.scratch import create_local_df

SOURCE_TABLES = {
    "inspections": schemas.INSPECTION_SCHEMA,
    "tax_lots": schemas.LOT_SCHEMA,
    "inspection_messages": schemas.MESSAGE_SCHEMA,
    "lot_messages": schemas.MESSAGE_SCHEMA,
    "inspection_pages": schemas.RESPONSE_SCHEMA,
    "lot_pages": schemas.RESPONSE_SCHEMA,
}

# Force small inputs through the large-data code paths: disable automatic broadcast joins, lower
# the hot key threshold, and disable AQE coalescing so sorted data stays in multiple partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "3",
}

SENT_AT = datetime(2025, 10, 1, 12, tzinfo=UTC)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_latest_stages() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stage_iter = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iter.hasNext():
            yield stage_iter.next()

    stages = []
    last_stage_id = next((stage.stageId() for stage in iter_latest_stages()), -1)
    yield stages
    stages += takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_latest_stages()
    )


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [
        [row.get(n) for n in schema.names] if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_df(spark, tuples, schema)


def make_inspection(**overrides) -> dict:
    """Build a valid synthetic inspection row with optional field overrides."""
    row = {
        "camis": "1",
        "dba": "CAFE",
        "boro": "North",
        "zipcode": "00100",
        "score": 10,
        "bbl": 1,
    }
    return (
        row
        | {"inspection_date": date(2020, 1, 1), "cuisine_description": "Soup"}
        | overrides
    )


def make_lot(**overrides) -> dict:
    """Build a synthetic assessed tax lot row with optional field overrides."""
    return {
        "bbl": 1,
        "assesstot": 250_000.0,
        "yearbuilt": 1920,
        "borough": "NO",
    } | overrides


def make_message(
    offset: int, payload: dict | str | bytes | None, sent_at: datetime = SENT_AT
) -> dict:
    """Build a message row. Dicts are serialized as JSON; text and bytes are used verbatim."""
    if isinstance(payload, dict):
        payload = dumps(payload, default=str)
    value = payload.encode() if isinstance(payload, str) else payload
    return {
        "msg_offset": offset,
        "msg_time": sent_at,
        "msg_key": b"key",
        "msg_value": value,
    }


def messages(
    spark: SparkSession, payloads: Iterable, first_offset: int = 0
) -> DataFrame:
    """Create a DataFrame of messages with consecutive offsets."""
    rows = [
        make_message(offset, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return make_df(spark, schemas.MESSAGE_SCHEMA, rows)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, optionally selecting columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column, preserving the DataFrame's row order."""
    return [row[0] for row in df.select(column).collect()]


def open_source_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SOURCE_TABLES:
        path = f"{data_dir}/{name}.parquet"
        conn.read_parquet(f"{path}/*.parquet" if os.path.isdir(path) else path).to_view(
            name
        )
    return conn


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: str, ordered: bool = False
):
    """Assert that a DataFrame's columns, types and rows match the result of a DuckDB query."""
    with open_source_database(data_dir) as conn:
        expected = conn.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df.collect(), expected.fetchall(), ordered)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered=False
):
    """Assert that rows match, including duplicates, within floating-point tolerance."""
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = sorted(actual, key=_row_sort_key), sorted(
            expected, key=_row_sort_key
        )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _row_sort_key(row: Sequence) -> list:
    """Sort by non-float columns first, since floats may have rounding errors. Nulls sort last."""
    exact_keys = [
        (True, 0) if v is None or isinstance(v, float) else (False, v) for v in row
    ]
    float_keys = [
        (v != v, 0 if v != v else v) if isinstance(v, float) else (2, 0) for v in row
    ]
    return exact_keys + float_keys
