"""The corpus queries agree with their SQL, take empty tables, and run no Python where they promise so."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from riskloom.llm import queries, queries_sql
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_document_rows,
    run_duckdb_query,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows

REFERENCE_SQL = {
    queries.jaccard_join: queries_sql.SIMILAR_DOCUMENTS_SQL,
    queries.decontamination: queries_sql.BENCHMARK_HITS_SQL,
    queries.url_filter: queries_sql.URL_VERDICTS_SQL,
}
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://example.com",
    "http://example.com?to=http://a.net/es/",
    "HTTP://WWW.Example.COM/en/#x",
    "http://a.www.example.com/en/x",
    "http://awww.example.com/en/x",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "://net/fr/",
    "http://É.net/es/\n/x",
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    rows = [row for row in dict(EDGE_CASE_ROWS).items() if row[0] is not None] + [
        (1, generate_text(906).upper()),
        (2, "a"),
        (3, "A"),
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=make_document_rows(
            (doc_id, text and text[:3000]) for doc_id, text in rows
        ),
        benchmark=[
            (1, LONG_TEXT[200:500]),
            (10, generate_text(906, 12)),
            (9, generate_text(906, 4)),
            (None, "a"),
            (5, None),
        ],
        pages=[(number, url, None) for number, url in enumerate(EDGE_CASE_URLS)],
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["data", "odd_corpus"])
def test_query_matches_its_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    actual = query(spark, data_dir).toArrow()
    expected = run_duckdb_query(REFERENCE_SQL[query], data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (each.name, each.type) for each in expected.schema
    ]
    assert_same_rows(actual, expected)


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path)
    functions = [each for _, each in inspect.getmembers(queries, inspect.isfunction)]
    own = [query for query in functions if query.__module__ == queries.__name__]
    with ThreadPoolExecutor(5) as pool:
        assert (
            list(pool.map(lambda query: query(spark, data_dir).collect(), own))
            == [[]] * 10
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.decontamination,
        queries.url_filter,
        queries.license_scan,
    ],
    ids=lambda query: query.__name__,
)
def test_no_python_and_no_cross_join_runs_on_the_executors(
    spark, small_data, tmp_path, query
):
    plans, write = [], DataFrameWriter.parquet

    def note_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", note_plan_and_write):
        query(spark, small_data).write.parquet(str(tmp_path / "result"))
    for operator in (
        "EvalPython",
        "InArrow",
        "InPandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert operator not in "".join(plans)
