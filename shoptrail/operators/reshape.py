"""Helpers to unpivot columns and union DataFrames, so one pass can compute several metrics."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def stack_columns(label: str, value: str, **columns: Column) -> Column:
    """Return a generator expression that unpivots columns into (`label`, `value`) rows."""
    structs = (
        struct(lit(name).alias(label), c.alias(value)) for name, c in columns.items()
    )
    return inline(array(*structs))


def union_with_label(label: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, storing each one's name in `label` and filling missing columns with null."""
    labelled = (df.select(lit(name).alias(label), "*") for name, df in dfs.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))
