"""Grouped sums with a compressed columnar shuffle, for iterative graph algorithms.

Spark's row-based shuffle takes several times the bytes that a few numbers need, and that overhead
recurs in every iteration. Here each task pre-aggregates its rows and sends one compressed packet
to each *block* (hash bucket) of keys.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoptrail.operators.joins import LEAST_ROWS_PER_TASK

ROWS_PER_BLOCK = 500_000


def sum_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    finalize: Callable[[pa.Table], pa.Table] | None = None,
    schema: StructType | None = None,
    spare_bits: int = 0,
) -> DataFrame:
    """Sum all non-key columns by `keys`, for about `size` rows of non-null longs and doubles.

    The first key must be an integer and determines the block. `finalize` converts a block's sums,
    sorted by that key, into rows of `schema`. Partial sums are rounded before the shuffle to drop
    the lowest `spare_bits` of each double's 52 mantissa bits.
    """
    names = df.columns
    value_cols = [name for name in names if name not in keys]
    dtypes = [{"bigint": "int64", "double": "float64"}[dtype] for _, dtype in df.dtypes]
    float_indices = [
        i
        for i, name in enumerate(names)
        if name in value_cols and dtypes[i] == "float64"
    ]
    key_index = names.index(keys[0])
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rows_per_block = ROWS_PER_BLOCK
    num_blocks = (
        max(size // rows_per_block, min(size // LEAST_ROWS_PER_TASK, 2 * parallelism))
        + 1
    )

    def sum_by_key(table: pa.Table) -> pa.Table:
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(v, "sum") for v in value_cols]
        )
        columns = [sums[name if name in keys else f"{name}_sum"] for name in names]
        return pa.table(columns, names).sort_by(keys[0])

    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= rows_per_block:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
        if row_count:
            yield pa.Table.from_batches(buffer)

    def pack(words: np.ndarray) -> bytes:
        words[:, key_index] = np.diff(words[:, key_index], prepend=0)
        # Transpose for better compression: bytes at the same offset are similar and mostly zero.
        return pa.compress(words.view(np.uint8).T.tobytes(), "zstd", asbytes=True)

    def unpack(packet: bytes, row_count: int) -> np.ndarray:
        byte_planes = np.frombuffer(
            pa.decompress(packet, 8 * len(names) * row_count, "zstd"), np.uint8
        )
        words = byte_planes.reshape(-1, row_count).T.copy().view(np.int64)
        words[:, key_index] = words[:, key_index].cumsum()
        return words

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sums in map(sum_by_key, coalesce_batches(batches)):
            words = np.stack(
                [column.to_numpy().view(np.int64) for column in sums.columns], axis=1
            )
            words[:, float_indices] = (
                words[:, float_indices] + 2**spare_bits // 2
            ) & -(2**spare_bits)
            block_ids = words[:, key_index] % num_blocks
            unique_block_ids, counts = np.unique(block_ids, return_counts=True)
            chunks = np.split(
                words[np.argsort(block_ids, kind="stable")], counts.cumsum()[:-1]
            )
            packets = pa.array(list(map(pack, chunks)), pa.binary())
            yield pa.record_batch(
                [unique_block_ids, counts, packets], ["block", "count", "packet"]
            )

    def merge_partial_sums(packets: pa.Table) -> pa.Table:
        chunks = map(
            unpack, packets["packet"].to_pylist(), packets["count"].to_pylist()
        )
        columns = np.concatenate(list(chunks)).T.copy()
        sums = sum_by_key(
            pa.table(
                [column.view(dtype) for column, dtype in zip(columns, dtypes)], names
            )
        )
        return finalize(sums) if finalize else sums

    partial_sums = df.mapInArrow(
        emit_partial_sums, "block long, count long, packet binary"
    )
    return partial_sums.groupBy("block").applyInArrow(
        merge_partial_sums, schema or df.schema.toNullable()
    )
