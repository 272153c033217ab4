"""Helpers for comparing Spark results with reference SQL run in DuckDB, ignoring row order."""

import io
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shoptrail.catalog import Query, load_reference_sql, with_shared_views
from shoptrail.session import session_settings
from shoptrail.sources.tables import SCHEMAS, get_table_path


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(get_table_path(str(data_dir), name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def select(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run SQL with the shared views available and return the rows as tuples."""
    return _to_tuples(run_sql(with_shared_views(sql), data_dir))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def get_row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Execute a DataFrame and return (name, row count) per plan node with row metrics, top-down."""

    def walk_plan(node) -> Iterable[tuple[str, int]]:
        for metric in ("numOutputRows", "shuffleRecordsWritten"):
            if node.metrics().contains(metric):
                yield node.nodeName(), node.metrics().apply(metric).value()
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        non_adaptive_df = df.select("*")
        non_adaptive_df.collect()
    return list(walk_plan(non_adaptive_df._jdf.queryExecution().executedPlan()))


def get_shuffle_partition_counts(*plans: str) -> set[int]:
    """Return the distinct partition counts of the hash-partitioned shuffles in the plans."""
    return set(
        map(
            int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", "".join(plans))
        )
    )


def assert_matches_sql(actual: DataFrame, query: Query, data_dir: str | Path) -> None:
    """Assert that a result matches the output of the query's reference SQL."""
    assert_same_table(actual, run_sql(load_reference_sql(query), data_dir))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual_table = _strip_timezones(actual.toArrow())
    expected_table = _strip_timezones(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert_same_rows(_to_tuples(actual_table), _to_tuples(expected_table))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    actual_rows = sorted(actual, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                map(_approx, expected_row)
            ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    return _to_tuples(_strip_timezones(df.toArrow()))


def _strip_timezones(table: pa.Table) -> pa.Table:
    def to_naive(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, to_naive(field.type)) for field in table.schema])
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _approx(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-7, abs=1e-12) if isinstance(value, float) else value
    )
