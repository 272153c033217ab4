"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._fs.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def move(self, path: str, folder: str) -> None:
        """Atomically move a file into another folder."""
        source = self._path(path)
        if not self._fs.rename(source, self._path(folder, source.getName())):
            raise OSError(f"could not move {path} to {folder}")

    def read_json(self, path: str) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.is_file(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Atomically write a small JSON file, so readers see either the old or the new content."""
        # Bypass the local checksum file, which cannot be replaced atomically with the data file.
        fs = self._fs.getRawFileSystem() if self._fs.getScheme() == "file" else self._fs
        target = self._path(path)
        temp_path = self._path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path)
        stream.write(json.dumps(value, indent=1).encode())
        stream.close()
        if not fs.rename(temp_path, target):
            # HDFS requires the OVERWRITE option to rename onto an existing file.
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(temp_path, target, options)

    def remove(self, path: str) -> None:
        """Recursively delete a folder created by this run."""
        self._fs.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        """Mark a folder created by this run for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(path))


def read_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Read a JSON file, first creating it from `default_factory` if it does not exist."""
    fs = FileSystem(spark, path)
    if not fs.is_file(path):
        fs.write_json(path, default_factory())
    return fs.read_json(path)
