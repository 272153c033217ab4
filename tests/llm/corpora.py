"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

import shoptrail.llm
from shoptrail.llm.tables import SCHEMAS
from shoptrail.sources.tables import get_table_path

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row_id row_hash score shard batch bucket labels start n_words document a.b".split()
)


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string", num_partitions)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions=3
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), num_partitions), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        get_table_path(data_dir, table_name), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def run_corpus_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the package's SQL files in DuckDB against the corpus tables in `data_dir`."""
    sql = Path(shoptrail.llm.__file__).with_name(f"{query_name}.sql").read_text("utf-8")
    with duckdb.connect() as conn:
        for view in SCHEMAS:
            if (path := Path(get_table_path(data_dir, view))).exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {view} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()
