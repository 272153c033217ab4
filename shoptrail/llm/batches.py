"""Apply vectorised functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import chunk_by_size

Columns = Mapping[str, Any]

ROW_KEY = ["row_id", "row_hash"]
SLICE_BYTES = 2**20
ROW_BYTES = 256


def text_bytes(name: str = "text") -> Column:
    """Return a column as UTF-8 bytes aliased to `text`, treating null as empty."""
    return coalesce(col(name).cast("binary"), lit(b"")).alias("text")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def row_key_columns() -> list[Column]:
    """Return a non-null composite key that identifies documents even with null or duplicate IDs.

    Rows with the same `doc_id` and `text` share a key and get the same results.
    """
    doc_id = col("doc_id").cast("long")
    row_hash = xxhash64(doc_id.isNull(), doc_id, "text")
    return [coalesce(doc_id, row_hash).alias("row_id"), row_hash.alias("row_hash")]


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most `max_bytes` of `text`. An oversized row gets its own slice."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        for start, end in chunk_by_size(sizes, max_bytes):
            yield batch.slice(start, end - start)


def non_text_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return all columns except `text`, keyed by name."""
    return {name: batch[name] for name in batch.schema.names if name != "text"}


def build_output_schema(df: DataFrame, extra_schema: str) -> StructType:
    """Return the schema of `df` without `text`, extended with the DDL fields in `extra_schema`."""
    return StructType([*df.drop("text").schema, *StructType.fromDDL(extra_schema)])


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each batch slice to any number of output rows. Requires a binary `text` column."""
    arrow_schema = to_output_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_text_features(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    feature_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the binary `text` column with the feature columns that `func` computes from it."""

    def compute_features(batch: pa.RecordBatch) -> Columns:
        return {**non_text_columns(batch), **func(batch["text"])}

    return map_slices(
        df, compute_features, build_output_schema(df, feature_schema), slice_bytes
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for bounding group size."""
    arrow_schema = to_output_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def to_output_arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to the Arrow schema that task output must match."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
