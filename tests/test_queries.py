"""Tests that each query matches its reference SQL, where available."""

import inspect
import re
from pathlib import Path

import pytest

import shoptrail
from shoptrail.catalog import get_all_queries, load_reference_sql
from tests.compare import assert_matches_sql, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]
DASHBOARD_QUERIES = list(
    filter(
        re.compile("feed_|^load_|dashboard|live$|lookups|hosts").search,
        QUERIES_WITH_SQL,
    )
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), QUERIES[name], awkward_dir)


@pytest.mark.parametrize("name", DASHBOARD_QUERIES)
def test_dashboard_matches_reference_sql_on_sample_traffic(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), QUERIES[name], sample_dir)


def test_every_reference_query_returns_rows_on_edge_cases(awkward_dir):
    assert not [
        name
        for name in QUERIES_WITH_SQL
        if not run_sql(load_reference_sql(QUERIES[name]), awkward_dir)
    ]


def test_every_sql_file_belongs_to_a_query():
    packages = [
        Path(shoptrail.__file__).with_name(name) for name in ("plans", "streaming")
    ]
    files = {path.stem for package in packages for path in package.rglob("*.sql")}
    assert files == {*QUERIES_WITH_SQL, "shared_views"}


def test_every_query_accepts_spark_and_data_dir_and_has_docstring():
    for query in QUERIES.values():
        inspect.signature(query).bind("spark", "data_dir")
        assert inspect.getdoc(query)
