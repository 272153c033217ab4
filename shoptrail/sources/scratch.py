"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shoptrail.session import is_local, session_settings
from shoptrail.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a result is materialized, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_block", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch files, kept until application exit by default, and read it back.

    Unlike caching, this truncates the lineage and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    if (scratch_paths := _scoped_paths.get()) is None:
        FileSystem(spark, path).remove_on_exit(path)
    else:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, size=count("*"))
    return materialized_df, metrics["size"]


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete intermediate scratch and shuffle files."""
    outer_paths = _scoped_paths.get()
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), short_lived_scratch(spark):
        result_df = build_df()
        _scoped_paths.set(outer_paths)
        return materialize(result_df)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so long-running jobs do not accumulate them."""
    scratch_paths: list[str] = []
    token = _scoped_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).remove(path)
