"""Ranking and quantile operators. Rankings sort all columns descending, including tie-breakers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from shoptrail.operators.ordered import SLICE_COLUMN, slice_by_range, with_running_sums
from shoptrail.operators.reshape import filter_not_null, stack_columns
from shoptrail.sources.scratch import materialize_with_count


def top_k(df: DataFrame, k: int, sort_cols: Sequence[str]) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task emits only its local top `k`."""
    order_by = _descending(sort_cols)
    top_rows = df.orderBy(*order_by).limit(k)
    # The unpartitioned window processes at most `k` rows.
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, sort_cols: Sequence[str]
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark also applies the row number limit before the shuffle, so even the largest group
    receives at most `k` rows from each task.
    """
    window = Window.partitionBy(*group_cols).orderBy(*_descending(sort_cols))
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def rank_all(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add a global `rank`, using range partitioning to avoid a single-task sort.

    Also adds the cumulative sum of the first sort column as `running_total`, and its overall
    sum as `grand_total`.
    """
    order_by = _descending(sort_cols)
    measure = col(sort_cols[0])
    sliced_df = slice_by_range(df, order_by)
    ranked = with_running_sums(
        sliced_df, [], order_by, rank=lit(1), running_total=measure
    )
    return ranked.withColumn(
        "grand_total", sliced_df.agg(F.sum(measure)).scalar()
    ).drop(SLICE_COLUMN)


def with_quantile_scores(df: DataFrame, levels: int, **values: Column) -> DataFrame:
    """Score each integer value from 1 to `levels` by the fraction of rows strictly below it.

    Equal values get equal scores. Only distinct values are sorted, and only each score's lower
    bound is collected, so heavily repeated values add no extra cost.
    """
    df, row_count = materialize_with_count(df)
    stacked = stack_columns(
        "score", "value", **{n: v.cast("long") for n, v in values.items()}
    )
    frequencies = df.select(stacked).groupBy("score", "value").count()
    sliced_df = slice_by_range(frequencies, ["score", "value"])
    cumulative_counts = with_running_sums(
        sliced_df, ["score"], ["value"], up_to=col("count")
    )
    rows_below = col("up_to") - col("count")
    threshold_exprs = [
        F.min(when(rows_below * levels >= n * row_count, col("value")))
        for n in range(1, levels)
    ]
    thresholds = dict(
        cumulative_counts.groupBy("score")
        .agg(array_compact(array(*threshold_exprs)))
        .collect()
    )

    def compute_score(name: str) -> Column:
        thresholds_met = (
            (values[name] >= threshold).cast("int")
            for threshold in thresholds.get(name, [])
        )
        return sum(thresholds_met, lit(1))

    return df.withColumns({name: compute_score(name) for name in values})


def quantiles_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute exact `quantiles` for a small number of large groups.

    Each quantile is the smallest value whose cumulative fraction of rows reaches the probability.
    Only distinct values are sorted, and they are range partitioned so no task holds a whole group.
    Null values are ignored, and the grouping columns must not be null.
    """
    frequencies = (
        filter_not_null(df, value_col)
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_rows"))
    )
    sliced_df = slice_by_range(frequencies, [*group_cols, value_col])
    group_sizes = sliced_df.groupBy(*group_cols).agg(F.sum("_rows").alias("_size"))
    cumulative_counts = with_running_sums(
        sliced_df, group_cols, [value_col], _covered=col("_rows")
    )
    quantile_exprs = (
        F.min(when(col("_covered") >= col("_size") * p, col(value_col)))
        for p in probabilities
    )
    grouped = cumulative_counts.join(broadcast(group_sizes), list(group_cols)).groupBy(
        *group_cols
    )
    return grouped.agg(array(*quantile_exprs).alias("quantiles"))


def _descending(columns: Sequence[str]) -> list[Column]:
    return [desc(name) for name in columns]
