"""Helpers for filtering out the documents that an operator rejects."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StructType

from shoptrail.llm.batches import (
    ROW_KEY,
    SLICE_BYTES,
    Columns,
    to_output_arrow_schema,
    row_key_columns,
    slice_batches,
    text_bytes,
)


def filter_by_text(
    docs: DataFrame,
    feature_fn: Callable[[pa.Array], Columns],
    feature_schema: str,
    condition: Column,
) -> DataFrame:
    """Keep the documents whose text features, computed by `feature_fn`, satisfy `condition`.

    All input columns are preserved. The filter runs in the scan stage, so there is no shuffle, and
    only the text is sent to Python.
    """
    arrow_schema = to_output_arrow_schema(feature_schema)

    @arrow_udf(StructType.fromDDL(feature_schema))
    def compute_features(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
        results = [
            pa.RecordBatch.from_pydict(feature_fn(batch["text"]), arrow_schema)
            for batch in batches
        ]
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    with_features = docs.select(
        struct("*").alias("document"), compute_features(text_bytes()).alias("found")
    )
    return (
        with_features.select("document", "found.*")
        .filter(condition)
        .select("document.*")
    )


def exclude_rejected_rows(
    docs: DataFrame, rejected: DataFrame, once: bool = False
) -> DataFrame:
    """Anti-join `docs` with `rejected` on `ROW_KEY`, preserving all input columns.

    If `once` is set, also deduplicate on `doc_id` and `text`.
    """
    keyed_docs = docs.select(*row_key_columns(), struct("*").alias("document"))
    if once:
        # Spark also applies this limit before the shuffle, and the join reuses the partitioning.
        row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("row_id"))
        keyed_docs = keyed_docs.withColumn("number", row_number).filter("number = 1")
    return keyed_docs.join(rejected.select(ROW_KEY).distinct(), ROW_KEY, "anti").select(
        "document.*"
    )
