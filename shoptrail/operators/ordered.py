"""Skew-resistant lag/lead and running aggregates that avoid sorting a whole key in one task.

A window partitioned by key sends all of a key's rows to one task, which a hot key such as a crawler
or a best seller would overload. These operators first split the sort order into ranges, or
*slices*. Windows run per key and slice, and only boundary rows or per-slice aggregates are combined
across slices. Results match those of a plain window. Keys and ordering columns must not be null.
The running aggregates read their input twice, so materialize it if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
)

from shoptrail.functions import ColumnOrName
from shoptrail.functions.numbers import zero_if_null
from shoptrail.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket_index,
    plus_seconds,
)
from shoptrail.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# Four weeks of data yield about 8,000 slices, enough to distribute one key across a large cluster.
SLICE_SECONDS = 5 * MINUTE


def slice_by_time(
    df: DataFrame, time_col: str, seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Assign rows to fixed-length time slices, for a sort order that starts with `time_col`."""
    return df.withColumn(SLICE_COLUMN, time_bucket_index(time_col, seconds))


def slice_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Assign rows to slices of roughly equal size by range partitioning on `order_by`.

    Range boundaries are sampled, so the result is materialized to keep them consistent downstream.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_neighbours(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    **offsets: int,
) -> DataFrame:
    """Add a struct of `columns` from the row at each named offset, or null if there is no such row.

    For example, `before=-1, after=1` adds the previous and next rows with the same key.
    The sort order must have no ties.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    max_lag = max(0, -min(offsets.values()))
    max_lead = max(0, *offsets.values())
    span = max_lag + max_lead

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(struct(*columns), n).over(window) for name, n in offsets.items()
        }

    def is_outside_slice(offset: int) -> Column:
        return (
            lead(lit(True), offset).over(slice_window).isNull()
            if offset
            else lit(False)
        )

    flagged = sliced_df.withColumns(
        {
            "_looks_out": is_outside_slice(-max_lag) | is_outside_slice(max_lead),
            "_at_edge": is_outside_slice(-span) | is_outside_slice(span),
        }
    )
    interior_rows = flagged.withColumns(build_neighbour_columns(slice_window)).filter(
        ~col("_looks_out")
    )
    boundary_rows = (
        flagged.filter("_at_edge")
        .withColumns(build_neighbour_columns(key_window))
        .filter("_looks_out")
    )
    return interior_rows.unionByName(boundary_rows).drop("_looks_out", "_at_edge")


def with_row_numbers(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key. Ties are broken arbitrarily."""
    slice_keys = [*keys, SLICE_COLUMN]
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_counts = sliced_df.groupBy(*slice_keys).count()
    slice_offsets = slice_counts.select(
        *slice_keys,
        zero_if_null(F.sum("count").over(preceding_slices)).alias(output_col),
    )
    local_row_number = row_number().over(
        Window.partitionBy(*slice_keys).orderBy(*order_by)
    )
    return sliced_df.join(slice_offsets, slice_keys).withColumn(
        output_col, col(output_col) + local_row_number
    )


def with_running_sums(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **values: Column,
) -> DataFrame:
    """Add a running sum of each value per key, including the current row and its ties."""
    return _with_running_aggregate(
        sliced_df,
        keys,
        order_by,
        values,
        F.sum,
        lambda a, b: zero_if_null(a) + zero_if_null(b),
    )


def with_running_max(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **values: Column,
) -> DataFrame:
    """Add a running maximum of each value per key, including the current row and its ties."""
    return _with_running_aggregate(sliced_df, keys, order_by, values, F.max, greatest)


def with_trailing_sum(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    seconds: int,
    output_col: str,
) -> DataFrame:
    """Add a rolling sum of `value_col` per key over (t - `seconds`, t], where t is the row's time.

    Rows near the end of a slice are replicated into the next one, then dropped after summing.
    """
    slice_seconds = max(SLICE_SECONDS, seconds)
    original_slice = time_bucket_index(time_col, slice_seconds)
    target_slices = sequence(
        original_slice,
        time_bucket_index(plus_seconds(time_col, seconds), slice_seconds),
    )
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy("_micros")

    def cumulative_sum(seconds_ago: int) -> Column:
        frame = slice_window.rangeBetween(
            Window.unboundedPreceding, -seconds_ago * MICROS_PER_SECOND
        )
        return zero_if_null(F.sum(value_col).over(frame))

    # Two expanding frames take constant time per row; a sliding frame is recomputed for every row.
    return (
        df.withColumn("_micros", unix_micros(time_col))
        .withColumn(SLICE_COLUMN, explode(target_slices))
        .withColumn(output_col, cumulative_sum(0) - cumulative_sum(seconds))
        .filter(col(SLICE_COLUMN) == original_slice)
        .drop(SLICE_COLUMN, "_micros")
    )


def as_of_join(
    probes: DataFrame, history: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add to each probe row the maximum `value_col` in `history` for its key at or before its time.

    To get the version in effect at that time, use a struct whose first field is the version. The
    inputs are unioned and sorted together, so cost scales with the sum of their sizes rather than
    the product.
    """
    combined = probes.withColumn("_is_probe", lit(True)).unionByName(
        history.select(key, time_col, value_col), allowMissingColumns=True
    )
    sliced_df = slice_by_time(materialize(combined), time_col)
    filled = with_running_max(sliced_df, [key], [time_col], _in_force=col(value_col))
    return filled.filter("_is_probe").select(
        *probes.columns, col("_in_force").alias(value_col)
    )


def _with_running_aggregate(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: dict[str, Column],
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    slice_keys = [*keys, SLICE_COLUMN]
    slice_aggs = sliced_df.groupBy(*slice_keys).agg(
        *(aggregate(v).alias(n) for n, v in values.items())
    )
    # This window processes only one row per slice, so it stays small even without partition keys.
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = slice_aggs.select(
        *slice_keys, *(aggregate(n).over(preceding_slices).alias(n) for n in values)
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    running_aggs = {
        n: combine(col(n), aggregate(v).over(slice_window)) for n, v in values.items()
    }
    return sliced_df.join(prefix_aggs, slice_keys).withColumns(running_aggs)
