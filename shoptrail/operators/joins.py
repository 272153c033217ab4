"""Skew-tolerant joins, and helpers for the lookup tables (one row per key) most of them use."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from shoptrail.functions.numbers import total
from shoptrail.sources.scratch import materialize_with_count, materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_LISTED_KEYS = 200
ROWS_PER_TILE = 2_000
LEAST_ROWS_PER_TASK = 25_000
TILES_PER_TASK = 4

_RECODED_KEY_COLUMN = "_recoded_key"
_SALT_COLUMN = "_salt"
_TILES_COLUMN = "_tiles"
_BYTES_PER_ROW = 24


def latest_per_key(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Return the latest row per non-null key. Rows with the same key and version must be identical.

    Each column is aggregated separately so that Spark can prune unused columns.
    """
    latest_columns = [
        (F.max(name) if name == version else max_by(name, version)).alias(name)
        for name in rows.columns
        if name != key
    ]
    return (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(*latest_columns)
        .select(rows.columns)
    )


def balanced_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join, splitting hot keys across tasks. The first join key must be a string or integer.

    Spark broadcasts a side that is under the broadcast threshold. Otherwise adaptive execution
    splits skewed partitions, but only if both sides come directly from a shuffle. A side that was
    just aggregated by the join key, as lookups are, keeps its partitioning and silently disables
    this optimisation. Joining on a one-to-one recoding of the key forces a shuffle on both sides.
    """
    first_key, *remaining_keys = [on] if isinstance(on, str) else on
    is_string = dict(other.dtypes)[first_key] == "string"
    recoded = col(first_key).cast("binary") if is_string else bitwise_not(first_key)
    other = other.withColumn(_RECODED_KEY_COLUMN, recoded).drop(first_key)
    return (
        rows.withColumn(_RECODED_KEY_COLUMN, recoded)
        .join(other, [_RECODED_KEY_COLUMN, *remaining_keys], how)
        .drop(_RECODED_KEY_COLUMN)
    )


def tiled_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], size: str, spread_by: str
) -> DataFrame:
    """Perform a salted inner join for keys that can have many rows on both sides.

    The cost per key is the product of its two row counts, which Spark cannot infer from byte sizes.
    Both sides must have a `size` column with the key's row count. `rows` is salted into tiles by
    `spread_by`, `other` is replicated to each tile, and the tiles are distributed over a fixed
    number of partitions.
    """
    num_tiles = ceil(col(size) / ROWS_PER_TILE)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        _SALT_COLUMN, pmod(F.hash(spread_by), num_tiles)
    ).repartition(num_partitions, *on, _SALT_COLUMN)
    replicated = other.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_tiles - 1))
    ).drop(size)
    # Force a sort-merge join: Spark's size estimate ignores replication, so broadcasting is unsafe.
    return replicated.join(salted.hint("merge"), [*on, _SALT_COLUMN]).drop(_SALT_COLUMN)


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str], spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins to materialized `rows` without reshuffling them.

    The rows are partitioned, sorted and cached once; partitions lost with an executor are rebuilt
    from their files. A key with more rows than one tile (a fixed fraction of a partition) is salted
    into several tiles by `spread_by`. There are at most `TILES_PER_TASK` such hot keys per task, so
    they can be broadcast.
    """
    num_rows = rows.count()
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(num_rows // LEAST_ROWS_PER_TASK + 1, max_partitions)
    tiles_needed = ceil(
        F.count("*") / max(num_rows / (num_partitions * TILES_PER_TASK), ROWS_PER_TILE)
    )
    tile_counts = rows.groupBy(*on).agg(tiles_needed.alias(_TILES_COLUMN))
    hot_keys, num_hot_keys = materialize_with_count(
        tile_counts.filter(col(_TILES_COLUMN) > 1)
    )
    num_tiles = coalesce(_TILES_COLUMN, lit(1)) if num_hot_keys else lit(1).cast("long")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_tiles = (
            df.join(broadcast(hot_keys), list(on), "left") if num_hot_keys else df
        )
        return with_tiles.withColumn(_SALT_COLUMN, salt).drop(_TILES_COLUMN)

    def join(other: DataFrame) -> DataFrame:
        replicated = add_salt(other, explode(sequence(lit(0), num_tiles - 1)))
        return (
            salted.hint("merge")
            .join(replicated, [*on, _SALT_COLUMN])
            .drop(_SALT_COLUMN)
        )

    salted = add_salt(rows, pmod(xxhash64(spread_by), num_tiles)).repartition(
        num_partitions, *on, _SALT_COLUMN
    )
    salted = salted.sortWithinPartitions(*on, _SALT_COLUMN).persist()
    try:
        salted.count()
        yield join
    finally:
        salted.unpersist()


@dataclass(frozen=True)
class KeySet:
    """A batch's distinct keys: one materialized string column, with its row count and byte size."""

    keys: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "KeySet":
        """Materialize the distinct non-null values of a column."""
        keys = rows.select(key).filter(col(key).isNotNull()).distinct()
        keys, metrics = materialize_with_metrics(keys, **cls.measures(col(key)))
        return cls(keys, **metrics)

    @staticmethod
    def measures(key: Column) -> dict[str, Column]:
        """Return aggregate expressions for the `count` and byte `size` of the non-null keys."""
        return {
            "count": F.count(key),
            "size": total(octet_length(key) + _BYTES_PER_ROW),
        }

    def narrow(self, lookup: DataFrame, key: str) -> DataFrame:
        """Filter out lookup rows that cannot match these keys, before they are decoded or shuffled.

        Spark pushes the filter below the lookup's aggregation. A short IN list is pushed down to
        the scan, which then skips most of a sorted table. If the keys are too large to broadcast,
        the lookup is returned unfiltered.
        """
        if self.size > MAX_BROADCAST_BYTES:
            return lookup
        # Unlike a semi-join, a filter is pushed down through all projections.
        filter_keys = (
            self._listed if self.count <= MAX_LISTED_KEYS else broadcast(self.keys)
        )
        return lookup.filter(col(key).isin(filter_keys))

    @cached_property
    def _listed(self) -> list[str]:
        return [value for (value,) in self.keys.collect()]
