"""Result tables with atomic commits and idempotent loads.

Every write goes to a new subfolder, a *commit*, which becomes visible once Spark writes its
`_SUCCESS` marker. A commit is a full snapshot, an append, or a compaction of recent appends, and
the table consists of the commits that have not been superseded. Nothing is overwritten, so a crash
at any point leaves the previous state readable. A table supports only one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from shoptrail.sources.filesystem import FileSystem

_log = logging.getLogger(__name__)

# A streaming load ID is this prefix followed by the micro-batch ID.
STREAM_LOAD_PREFIX = "batch-"

_LOAD_NAME = r"[A-Za-z0-9_-]"
_SUCCESS_MARKER_PATTERN = re.compile(
    rf"/(commit=([0-9]+)\.(whole|added|since[0-9]+)\.({_LOAD_NAME}*)\.[0-9a-f]+)/_SUCCESS$"
)


class Commit(NamedTuple):
    """A completed write that covers all commits from `since` through `number`."""

    number: int
    since: int
    load: str
    folder: str


@dataclass
class StoredTable:
    """A table that supports full replacement and appends.

    With `max_pending`, once that many appends have accumulated the next one compacts them, so a
    stream does not build up small folders. An older commit is compacted only once the newer ones
    together reach its size, so each row is rewritten a logarithmic number of times. Files are
    sorted by `sort_by`, which enables data skipping for key lookups. `schema` is only required to
    read an empty partitioned table; otherwise it is inferred from the first DataFrame written or
    from the files.

    A write can include a `note`: small JSON metadata committed atomically with its rows.
    """

    spark: SparkSession
    path: str
    partition_by: str | list[str] | None = None
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    max_pending: int | None = None
    schema: StructType | None = None
    _written_here: set[str] = field(default_factory=set, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def history(self) -> list[Commit]:
        """Return the commits from the last `replace` onward, oldest first."""
        commits = self._commits()
        replace_indices = (
            i
            for i, commit in enumerate(commits)
            if not commit.since and not commit.load
        )
        return commits[max(replace_indices, default=0) :]

    def note(self, commit: Commit) -> Any:
        """Return a commit's metadata, or None if it has none."""
        return FileSystem(self.spark, self.path).read_json(
            f"{commit.folder}/_note.json"
        )

    def latest_note(self) -> Any:
        """Return the latest commit's metadata, or None if there is none."""
        return self.note(commits[-1]) if (commits := self._commits()) else None

    def has_load(self, load_id: str | None) -> bool:
        """Return whether a load with this ID has already been committed.

        `replace` resets the load history, so earlier loads can be reapplied. Micro-batches are the
        exception: they are replayed only after a crash and must not be added to a table that has
        since been rebuilt.
        """
        if load_id is None:
            return False
        commits = (
            self._commits()
            if load_id.startswith(STREAM_LOAD_PREFIX)
            else self.history()
        )
        return any(commit.load == load_id for commit in commits)

    def folders(self) -> list[str]:
        """Return the folders of the active commits."""
        return self._folders(self._current())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        return self._read(self._current())

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows of a single commit."""
        return self._read([commit])

    def replace(
        self, df: DataFrame, load_id: str | None = None, note: Any = None
    ) -> None:
        """Replace the table's contents, unless `load_id` has already been committed."""
        if not self.has_load(load_id):
            self._commit(df, load_id, "whole", note)

    def append(
        self, df: DataFrame, load_id: str | None = None, note: Any = None
    ) -> None:
        """Append rows, unless `load_id` has already been committed."""
        if self.has_load(load_id):
            _log.warning(
                "%s already has the load %s; it is not applied again",
                self.path,
                load_id,
            )
            return
        commits = self._current()
        commit_type = "added" if commits else "whole"
        if commits and self.max_pending is not None and len(commits) > self.max_pending:
            to_compact = self._worth_merging(commits)
            df = self._merge(self._read(to_compact), df)
            commit_type = (
                f"since{to_compact[0].since}" if to_compact[0].since else "whole"
            )
        self._commit(df, load_id or "unnamed", commit_type, note)

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append rows whose unique `key` is not yet in the table, scanning only their partitions."""
        self.schema = self.schema or df.schema
        if self.exists():
            existing_df = self.read()
            if self.partition_by:
                partition_col = col(self.partition_by)
                partitions = df.agg(collect_set(partition_col)).first()[0]
                existing_df = existing_df.filter(
                    partition_col.isin(partitions) | partition_col.isNull()
                )
            df = df.join(existing_df, key, "left_anti").select(df.columns)
        self.append(df)

    def new_files(self, df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Return the rows and sizes of input files not listed in any commit's `files` metadata."""
        notes = map(self.note, self.history())
        ingested_sizes = {
            name: size for note in notes for name, size in note["files"].items()
        }
        path = col("_metadata.file_path")
        sizes = dict(df.select(path, "_metadata.file_size").distinct().collect())
        if changed := [
            name
            for name, size in sizes.items()
            if ingested_sizes.get(name, size) != size
        ]:
            raise ValueError(
                f"{changed[0]} has changed since it was read; new rows need new files"
            )
        new_sizes = {
            name: size for name, size in sizes.items() if name not in ingested_sizes
        }
        return df.filter(path.isin(list(new_sizes))), new_sizes

    def prune(self, keep_versions: int = 10) -> None:
        """Delete superseded commits written by this instance, retaining recent versions for readers.

        The load IDs of deleted commits are no longer deduplicated. This is safe for a stream, which
        only ever replays its latest micro-batch.
        """
        commits = self._commits()
        rewrite_indices = [
            i for i, commit in enumerate(commits) if commit.since < commit.number
        ]
        candidates = commits[: min(rewrite_indices[-keep_versions:], default=-1) + 1]
        for commit in set(candidates) - set(_get_active_commits(candidates)):
            if commit.folder in self._written_here:
                FileSystem(self.spark, self.path).remove(commit.folder)
                self._written_here.remove(commit.folder)

    def _merge(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(new_df)

    def _worth_merging(self, commits: list[Commit]) -> list[Commit]:
        fs = FileSystem(self.spark, self.path)
        start = max(len(commits) - 2, 0)
        sizes = [fs.size(commit.folder) for commit in commits]
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return commits[start:]

    def _commits(self) -> list[Commit]:
        markers = FileSystem(self.spark, self.path).matching(
            f"{self.path}/commit=*/_SUCCESS"
        )
        commits = []
        for match in filter(None, map(_SUCCESS_MARKER_PATTERN.search, markers)):
            folder, number, commit_type, load_id = match.groups()
            since = {"whole": 0, "added": number}.get(
                commit_type, commit_type.removeprefix("since")
            )
            commits.append(
                Commit(int(number), int(since), load_id, f"{self.path}/{folder}")
            )
        return sorted(commits)

    def _current(self) -> list[Commit]:
        return _get_active_commits(self._commits())

    def _folders(self, commits: Sequence[Commit]) -> list[str]:
        if not commits:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return [commit.folder for commit in commits]

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.format(self.format).option("basePath", self.path)
        folders = self._folders(commits)
        if self.schema is None:
            return reader.load(folders).drop("commit")
        return reader.schema(self.schema).load(folders).select(self.schema.names)

    def _commit(
        self, df: DataFrame, load_id: str | None, commit_type: str, note: Any
    ) -> None:
        if load_id is not None and not re.fullmatch(f"{_LOAD_NAME}+", load_id):
            raise ValueError(
                f"a load's name takes only letters, digits, '_' and '-': {load_id!r}"
            )
        self.schema = self.schema or df.schema
        number = max((commit.number for commit in self._commits()), default=0) + 1
        # The random suffix isolates a retry from partial output left by a failed attempt.
        folder = f"{self.path}/commit={number:010d}.{commit_type}.{load_id or ''}.{uuid.uuid4().hex[:8]}"
        if note is not None:
            FileSystem(self.spark, folder).write_json(f"{folder}/_note.json", note)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(folder, self.format, "append", partitionBy=self.partition_by)
        self._written_here.add(folder)


@dataclass(kw_only=True)
class KeyedTable(StoredTable):
    """A table with one row per key, updated by upserts.

    `combine` reduces any mix of existing and new rows to one row per key, for example by summing
    counts or keeping the latest version. By default every upsert rewrites the table. With
    `max_pending`, that many upserts write only the changed keys (merge-on-read) before the next
    one compacts them, which keeps frequent small updates to a large table cheap.
    """

    combine: Callable[[DataFrame], DataFrame]
    max_pending: int | None = 0

    def read(self) -> DataFrame:
        commits = self._current()
        df = self._read(commits)
        return df if len(commits) == 1 else self.combine(df)

    def upsert(
        self, df: DataFrame, load_id: str | None = None, note: Any = None
    ) -> None:
        """Upsert changes, given as one row per key, unless `load_id` has already been committed."""
        self.append(df, load_id, note)

    def _merge(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return self.combine(super()._merge(existing_df, new_df))


def sum_by(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `combine` function for counter tables that sums all non-key columns per key."""

    def combine(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in key)
        return df.groupBy(*key).agg(*sums)

    return combine


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df` and read it back."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    active: list[Commit] = []
    for commit in commits:
        active = [*(older for older in active if older.number < commit.since), commit]
    return active
