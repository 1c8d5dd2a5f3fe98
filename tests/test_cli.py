import json

import pytest

from platelot import cli
from platelot.queries import sql
from platelot.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    make_inspection,
    sample_folder,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_fetch_command_writes_page_responses(spark, tmp_path, monkeypatch):
    def get_page(offset, limit):
        return json.dumps([{"bbl": n} for n in range(offset, min(offset + limit, 3))])

    monkeypatch.setattr(cli, "HttpPages", lambda url: get_page)
    pages_path = f"{tmp_path}/pages"
    cli.main(
        [
            "fetch",
            "https://feed.example",
            pages_path,
            "--pull=7",
            "--page-size=2",
            "--pause=0",
        ]
    )
    non_empty_df = spark.read.parquet(pages_path).where("body <> '[]'")
    assert collect_tuples(non_empty_df, "pull_id", "page_offset") == [(7, 0), (7, 2)]


def test_run_command_executes_pipeline_end_to_end(tmp_path, monkeypatch, capsys):
    visits = [
        make_inspection(camis=str(n), violation_description="mice") for n in range(3)
    ]
    bodies = {
        "https://a.example": json.dumps(visits, default=str),
        "https://b.example": "[{}]",
    }
    monkeypatch.setattr(
        cli, "HttpPages", lambda url: lambda offset, _: "[]" if offset else bodies[url]
    )
    cli.main(["run", str(tmp_path), *bodies, "--batch-size=2"])
    assert "mice" in capsys.readouterr().out.lower()


def test_lists_queries_and_writes_query_results(spark, tmp_path, capsys):
    cli.main(["queries"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(cli.get_builtin_queries())
    data_dir = sample_folder("sf0.001")
    output_path = f"{tmp_path}/result"
    cli.main(["query", "monthly_trends", data_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), sql.statement("monthly_trends"), data_dir
    )
