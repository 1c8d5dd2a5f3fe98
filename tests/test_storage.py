import csv
import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, desc
from pyspark.sql.types import StructType

from platelot.schemas import INT, TEXT, build_schema
from platelot.sources.csv_files import read_csv, read_report, write_csv
from platelot.sources.scratch import materialize, create_scratch_folder
from platelot.sources.tables import KeyedTable, Table
from tests.support import assert_same_rows, make_df, collect_tuples

KEY_VALUE_SCHEMA = build_schema(k=TEXT, v=INT)

# Synthetic strings that exercise CSV writer and reader edge cases.
EDGE_CASE_STRINGS = [
    " padded ",
    " ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '",',
    "back\\slash\\",
    '\\"',
    "\ttab\t",
    "two\nlines",
    "return\r\nand feed\r",
    "\ntext,n\n",
    "#comment",
    "\x00nul",
    "\ufeffmark",
    "41 °F 食堂",
    "00123",
    "N/A",
    "null",
    "text",
]


def test_table_supports_self_overwrite_and_append(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 1)]))
    table.replace(table.read().distinct())
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert collect_tuples(Table(spark, str(tmp_path)).read()) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_preserves_existing_table(spark, tmp_path, write):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(0, 8, 1, 4).where(
        assert_true(col("id") < 7, "stop").isNull()
    )
    with pytest.raises(Exception, match="stop"):
        write(table, failing_df)
    assert collect_tuples(Table(spark, str(tmp_path)).read()) == [(0,), (1,), (2,)]
    assert table.replace(spark.range(1)).count() == table.read().count() == 1


def test_table_deletes_only_superseded_versions_it_wrote(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1))
    (tmp_path / "notes.txt").write_text("not the table's")
    table = Table(spark, str(tmp_path))
    for size in range(2, 6):
        table.replace(spark.range(size))
    names = sorted(path.name for path in tmp_path.iterdir())
    assert names == ["notes.txt", "v00000001", "v00000004", "v00000005"]
    assert [Path(folder).name for folder in table.versions.superseded()] == names[1:3]


def test_upsert_inserts_updates_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_deltas=3)
    expected = {}
    for changes in [
        {"a": 1, None: 2, "z": 0},
        {"a": 3},
        {None: 0, "b": 4},
        {"a": 0},
        {None: 5},
    ]:
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, changes.items()), remove_if=col("v") == 0
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read().collect(), expected.items())
        assert len(table.versions.live()) <= 3


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_csv_round_trip_preserves_text_for_spark_and_python_readers(spark, tmp_path):
    df = make_df(
        spark,
        "text string, n int",
        [(text, n) for n, text in enumerate(EDGE_CASE_STRINGS)],
    )
    write_csv(df, f"{tmp_path}/out")
    assert collect_tuples(
        read_csv(spark, f"{tmp_path}/out", df.schema)
    ) == collect_tuples(df)
    records = []
    for path in tmp_path.glob("out/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += [
                (record["text"], int(record["n"]))
                for record in csv.DictReader(csv_file)
            ]
    assert sorted(records) == collect_tuples(df)


def test_csv_round_trip_preserves_numbers_dates_and_nulls(spark, tmp_path):
    values = [
        (0.1 + 0.2, date(1, 1, 1)),
        (math.nan, date(9999, 12, 31)),
        (-math.inf, None),
    ]
    values += [(math.inf, date(1582, 10, 10)), (None, None)]
    df = make_df(spark, "x double, day date", values)
    write_csv(df, f"{tmp_path}/out")
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/out", df.schema).collect(), df.collect()
    )


@pytest.mark.usefixtures("any_size")
def test_read_report_preserves_row_order_and_empty_strings(spark, tmp_path):
    rows = [("", 30), (None, 29)] + [(f"label {n}", n) for n in range(28, 0, -1)]
    write_csv(
        make_df(spark, KEY_VALUE_SCHEMA, rows[::-1]).orderBy(desc("v")),
        f"{tmp_path}/out",
    )
    expected = [(row_number, *row) for row_number, row in enumerate(rows, start=1)]
    assert (
        collect_tuples(read_report(spark, f"{tmp_path}/out", KEY_VALUE_SCHEMA))
        == expected
    )
    assert (None, 30) in collect_tuples(
        read_csv(spark, f"{tmp_path}/out", KEY_VALUE_SCHEMA)
    )


def test_csv_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "other.csv").write_text("k,v\na,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark, f"{tmp_path}/other.csv", StructType.fromDDL("k string, w int")
        ).collect()
