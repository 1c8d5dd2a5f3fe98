"""Tests for the predefined queries and the pipeline on sample, edge-case and empty tables."""

import hashlib
import html
import random
import re
import zlib

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from platelot.llm import queries, sql
from platelot.llm.corpus import Corpus
from platelot.session import map_concurrently
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate_pairs,
    random_text,
)
from tests.llm.test_tokens import library_encoder
from tests.support import (
    assert_same_rows,
    make_df,
    sample_folder,
    settings,
    open_source_database,
    stages_run,
    collect_tuples,
)
from tests.test_query_plans import explain_plan

DOCUMENT_QUERIES = [
    queries.document_languages,
    queries.document_token_counts,
    queries.exact_copy_groups,
    queries.personal_data_spans,
    queries.near_duplicate_classes,
    queries.benchmark_leaks,
    queries.token_round_trip,
    queries.quality_scores,
]
PAGE_QUERIES = [queries.url_verdicts, queries.page_texts]
CONFLICTING_COLUMNS = "score held_out n_tokens kept spans leaks token_ids row id size host verdict".split()


def write_corpus(spark, folder, documents=(), labels=(), benchmark=(), pages=()) -> str:
    tables = {
        "documents": make_df(spark, "doc_id long, text string, lang string", documents),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(spark, "item_id long, text string", benchmark),
        "pages": make_df(spark, "page_id long, url string, html string", pages),
    }
    for name, df in tables.items():
        extended_df = df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        extended_df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_queries(spark, folder, query_fns) -> dict[str, list]:
    results = map_concurrently(
        spark, lambda query: query(spark, folder).collect(), query_fns
    )
    return {query.__name__: rows for query, rows in zip(query_fns, results)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.exact_copy_groups, queries.near_duplicate_classes]
)
def test_query_matches_reference_sql(spark, query):
    folder = sample_folder("sf0.01")
    with open_source_database(folder) as database:
        database.read_parquet(f"{folder}/documents.parquet").to_view("documents")
        expected = database.sql(getattr(sql, query.__name__.upper()))
        result_df = query(spark, folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_page_texts_extracts_article_blocks_from_sample_pages(spark):
    folder = sample_folder("sf0.01")
    pages_df = queries.page_texts(spark, folder).join(
        Corpus(spark, folder).pages(), "page_id"
    )
    for page in pages_df.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


@pytest.mark.parametrize(
    "query", [queries.document_token_counts, queries.benchmark_leaks, *PAGE_QUERIES]
)
def test_row_wise_queries_have_one_python_eval_and_no_shuffle(spark, query):
    plan = explain_plan(query(spark, sample_folder("sf0.001")))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 and "Exchange" not in plan


def test_empty_tables_return_no_rows(spark, tmp_path):
    query_fns = [*DOCUMENT_QUERIES, *PAGE_QUERIES, corpus_pipeline.run]
    assert not any(
        run_queries(spark, write_corpus(spark, tmp_path), query_fns).values()
    )


def test_queries_preserve_row_count_on_edge_case_tables(spark, tmp_path):
    # The email address is synthetic.
    text = "Grüße to jo@example.org"
    rows = [
        (n, edge_case, "en" if n % 2 else None)
        for n, edge_case in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (99, text, "de"),
        (99, text, "de"),
        (None, None, None),
        (None, "no id", "en"),
    ]
    labels = [(n, n % 2) for n in range(9)] + [(None, None), (3, None)]
    folder = write_corpus(
        spark, tmp_path, rows, labels, [(None, None), (1, text)], rows
    )
    results = run_queries(spark, folder, [*DOCUMENT_QUERIES, *PAGE_QUERIES])
    assert {len(result) for result in results.values()} == {len(rows)}

    actual = {
        name: next(row for row in result if row[0] == 99)
        for name, result in results.items()
    }
    token_ids = library_encoder(queries.ENCODING_VOCABULARY)(text)
    joined_ids = ",".join(map(str, token_ids))
    assert actual["token_round_trip"][1:] == (
        len(token_ids),
        sha256(joined_ids),
        sha256(text),
    )
    assert actual["personal_data_spans"][1:] == (
        1,
        0,
        0,
        0,
        sha256("email:9:23"),
        "email:9:23",
    )
    assert actual["document_token_counts"].n_bytes == len(text) + 2
    assert actual["benchmark_leaks"][1:] == (True, 1, 1.0, "1")
    assert actual["quality_scores"].held_out == (zlib.crc32(b"99") % 4 == 2)


def test_pipeline_drops_duplicate_contaminated_and_low_quality_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    clean = [random_text(rng, 80) for _ in range(40)]
    low_quality = [random_text(rng, 80, "AB#$!") for _ in range(40)]
    benchmark_item = random_text(rng, 20)
    texts = [
        *clean,
        *low_quality,
        clean[0],
        f"{clean[1]} too",
        f"{random_text(rng, 60)} {benchmark_item}",
    ]
    rows = [(n, text, None) for n, text in enumerate(texts)]
    labels = [(n, int(n < 40)) for n in range(80)]
    folder = write_corpus(
        spark, tmp_path, rows + rows[:3], labels, [(0, benchmark_item)]
    )
    encode = library_encoder(queries.ENCODING_VOCABULARY)
    encoded = ((n, encode(texts[n])) for n in [*range(1, 40), 80])
    assert collect_tuples(corpus_pipeline.run(spark, folder)) == [
        (n, len(ids), ids) for n, ids in encoded
    ]


def test_near_dedup_shuffle_records_do_not_scale_with_partition_count(spark, tmp_path):
    texts = make_near_duplicate_pairs(random.Random(1), 1000)

    def count_shuffle_records(num_partitions: int) -> int:
        conf = {"spark.sql.shuffle.partitions": str(num_partitions)}
        with settings(spark, conf), stages_run(spark) as stages:
            deduplicated_df = corpus_pipeline.remove_near_copies(
                spark, documents(spark, texts), str(tmp_path)
            )
        assert collect_tuples(deduplicated_df) == list(enumerate(texts))[::2]
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert count_shuffle_records(num_partitions=10) - count_shuffle_records(
        num_partitions=2
    ) < len(texts)
