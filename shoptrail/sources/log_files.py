"""Readers for access log text files, stored in one folder per web host."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.sources.tables import create_file_stream_reader


def read_log_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read every `line` in the folders with its source `log_path`, keeping duplicates."""
    return _select_log_lines(
        spark.read.option("recursiveFileLookup", True).text(_validate_folders(folders))
    )


def stream_log_files(
    spark: SparkSession, folders: Sequence[str], files_per_batch: int | None = None
) -> DataFrame:
    """Stream log lines from all folders, at most `files_per_batch` files per folder per batch.

    Each file is read only once, so a host must finish writing it before moving it into its folder.
    """
    reader = create_file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reduce(
        DataFrame.unionByName,
        (_select_log_lines(reader.text(f)) for f in _validate_folders(folders)),
    )


def _validate_folders(folders: Sequence[str]) -> list[str]:
    if isinstance(folders, str) or not folders:
        raise ValueError("give a list of at least one log folder")
    return list(dict.fromkeys(folders))


def _select_log_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("log_path"), col("value").alias("line")
    )
