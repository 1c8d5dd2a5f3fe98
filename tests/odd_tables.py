"""Small synthetic source tables covering edge cases: ties, duplicates, nulls and boundary values."""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import SENT_AT, SOURCE_TABLES, make_message

LONG_TEXT = "one two three four five six seven eight nine ten, eleven °C " * 2
INSPECTION_VALUES = {
    "camis": [None, "", *["hot"] * 25, *map(str, range(60))],
    "dba": [None, "", " ", "CAFÉ", " café ", 'say "hi"', *["CHAIN"] * 20],
    "boro": [None, "", "0", "north", *["North"] * 15, "South-East"],
    "zipcode": [None, "", "00100", "00200", "N/A"],
    "cuisine_description": [
        None,
        " ",
        " ",
        *["Tex-Mex"] * 6,
        " COFFEE/TEA",
        "coffee/tea",
        "\tx",
    ],
    "inspection_date": [None, date(1900, 1, 1), date(2014, 12, 31), date(2015, 1, 1)]
    + [date(year, month, 28) for year in (2016, 2023, 2024) for month in (2, 12)],
    "critical_flag": [None, "critical", "Critical", "Critical", "Not Critical"],
    "score": [None, -1, 0, 10, 10, 13, 13, 14, 27, 28, 90],
    "grade": [None, "", "A", " a", "B", "C", "Z"],
    "grade_date": [None, None, date(2025, 1, 1), date(2025, 1, 2)],
    "violation_code": [None, "", "K1", "K1", "K2", "k2", "M3"],
    "violation_description": [None, "", "?!", "a\nb", "B  A", "c\\"]
    + [LONG_TEXT + suffix for suffix in ("", "x", "x y", "p q r")],
    "inspection_type": [None, " First Call "],
    "bbl": [None, -1, 0, *[1] * 6, *range(2, 14), 99],
}
LOT_VALUES = {
    "address": [None, " 1 MAIN ST ", "1 main st"],
    "zipcode": [None, "00100"],
    "borough": [None, "NO", " no", "SO"],
    "assesstot": [
        None,
        -1.0,
        0.0,
        99_999.5,
        5e4,
        1e5,
        5e5,
        1e6,
        5e6,
        9e6,
        math.nan,
        math.inf,
    ],
    "yearbuilt": [None, 0, 1800, 1801, 1950, 2020, 2025, 2026],
    "sanitboro": [None, 1],
    "policeprct": [None, 1, 2, 3],
    "comarea": [None, -0.0, 0.0, 100.0, math.nan],
    "retailarea": [None, -5.0, 0.0, 50.0, 800.0, math.inf],
    "unitstotal": [None, -1, 1, 40],
    "bbl": [None, -1, 0, *range(1, 17)],
}
MALFORMED_RECORDS = [{}, 7, None, "{}", [{}], {"bbl": "n/a"}, {"bbl": 2.5}]
MALFORMED_PAYLOADS = [None, b"", b"\xff", '{"bbl": 1,}', '{"bbl": NaN}', "{} {}"]


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write the six source tables as Parquet. Omitted tables are written empty."""
    for name, schema in SOURCE_TABLES.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_rows(
    column_values: dict[str, list], count: int, rng: random.Random
) -> list[dict]:
    """Sample rows from the given column values, then duplicate 10% of them."""
    rows = [
        {name: rng.choice(values) for name, values in column_values.items()}
        for _ in range(count)
    ]
    rows += rows[: count // 10]
    return rng.sample(rows, len(rows))


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all six source tables, keyed by table name."""
    rng = random.Random(seed)
    inspections = make_edge_case_rows(INSPECTION_VALUES, 900, rng)
    lots = make_edge_case_rows(LOT_VALUES, 30, rng)
    tables = {"inspections": inspections, "tax_lots": lots}
    rows_by_feed = {
        "inspection": make_edge_case_rows(INSPECTION_VALUES, 400, rng)
        + inspections[:50],
        "lot": make_edge_case_rows(
            LOT_VALUES | {"bbl": [None, 0, *range(8, 20)]}, 70, rng
        ),
    }
    for feed, rows in rows_by_feed.items():
        records = [_make_record(row, rng) for row in rows] + MALFORMED_RECORDS
        payloads = [json.dumps(record) for record in records] + MALFORMED_PAYLOADS * 2
        tables[f"{feed}_messages"] = [
            make_message(3 * n, payload, SENT_AT + timedelta(hours=rng.randrange(1500)))
            for n, payload in enumerate(rng.sample(payloads, len(payloads)))
        ]
        tables[f"{feed}_pages"] = _make_responses(
            rng.sample(records, len(records)), rng
        )
    return tables


def _make_record(row: dict, rng: random.Random) -> dict:
    coordinate_values = [0, None, "north", *(30 + rng.random() / 300 for _ in range(9))]
    coordinates = {
        name: rng.choice(coordinate_values) for name in ("latitude", "longitude")
    }
    return {
        name: str(value) for name, value in row.items() if value is not None
    } | coordinates


def _make_responses(records: list, rng: random.Random) -> list[dict]:
    responses = []
    for pull_id in range(4):
        pull_records = records[pull_id::4]
        for offset in [*range(0, len(pull_records), 9), len(pull_records)]:
            page = json.dumps(pull_records[offset : offset + 9])
            for body in rng.choice(
                [[page]] * 12 + [[], [None, page], [page[:-1], page, page]]
            ):
                request_metadata = {
                    "pull_id": pull_id,
                    "page_offset": offset,
                    "fetched_at": SENT_AT,
                }
                responses.append(
                    {"fetch_id": len(responses), "body": body} | request_metadata
                )
    return responses
