"""The `warc` format for `spark.read` and `DataFrame.write`, as a Python data source.

Each row is one WARC record. Predicates on the file and on header columns are pushed down to the
reader, which evaluates them right after parsing a record's headers and skips the content blocks of
non-matching records. Payloads are only read if the schema includes `payload`. Paths can be local
or any URI that `pyarrow.fs` supports.

Read options are `partitionBytes`, the target number of bytes per task, and `skipDamaged`, which
stops at the last valid record of a corrupt file instead of failing, and so disables file splitting.
Otherwise large `.gz` files are split across tasks at gzip member boundaries. Write options are
`fileBytes`, the size at which to roll over to a new file, and `compressed`. Only append mode is
supported, and files become visible when the job commits.
"""

import io
import logging
import operator
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.warc_records import (
    CorruptArchiveError,
    decode_entity_body,
    read_records,
    serialize_record,
)

# Standard WARC header fields that have their own column. All other fields go in `headers`.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
HEADER_SCHEMA = (
    f"file string, offset long, {', '.join(f'{name} string' for name in FIELDS)}, "
    "content_length long, headers map<string,string>, http_head string, http_status int"
)
FULL_SCHEMA = f"{HEADER_SCHEMA}, payload binary"
DEFAULT_BYTES = 128 * 2**20

_BATCH_BYTES = 4 * 2**20
_MIN_PARTITION_BYTES = 16 * 2**20
_PUSHDOWN_COLUMNS = {"file", "offset", "content_length", "http_status", *FIELDS}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    **options: Any,
) -> DataFrame:
    """Read records matching `where` from a file or a directory tree of `.warc`/`.warc.gz` files.

    Spark 4.1 keeps one set of pushed predicates per `load`, so two queries that apply different
    filters to the same loaded DataFrame get each other's rows. This function only pushes down
    `where`, so its result is safe to reuse. With `spark.read.format("warc")`, call `load` again for
    each query.
    """
    register_warc(spark)
    reader = spark.read.format("warc").schema(
        FULL_SCHEMA if payloads else HEADER_SCHEMA
    )
    records = reader.option("tasks", spark.sparkContext.defaultParallelism).load(
        path, **options
    )
    # Pushdown barrier: the optimiser won't push later filters past a nondeterministic one.
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: Any) -> None:
    """Append records to a directory. Each block is `http_head` + `payload`; nulls are omitted."""
    register_warc(records.sparkSession)
    records.write.save(path, "warc", "append", **options)


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FULL_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)


class FilePartition(NamedTuple):
    """A byte range of a file, from `start` (inclusive) to `end` (exclusive)."""

    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


class WarcReader(api.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._layout = to_arrow_schema(schema)
        self._path = _to_absolute_path(options["path"])
        self._partition_bytes = int(options.get("partitionBytes", DEFAULT_BYTES))
        self._tasks = int(options.get("tasks", 1))
        self._skip_damaged = options.get("skipDamaged", "false").lower() == "true"
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            predicate for predicate in filters if _supports_pushdown(predicate)
        ]
        return [predicate for predicate in filters if not _supports_pushdown(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        """Split large files and bin-pack small ones into input partitions, largest first."""
        filesystem, root = fs.FileSystem.from_uri(self._path)
        all_files = [filesystem.get_file_info(root)]
        if not all_files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            all_files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        files = [file for file in all_files if self._accepts({"file": file.path})]
        target_bytes = min(
            self._partition_bytes, sum(file.size for file in files) // self._tasks
        )
        split_bytes = max(
            target_bytes, min(self._partition_bytes, _MIN_PARTITION_BYTES)
        )
        splits = [split for file in files for split in self._parts(file, split_bytes)]
        groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if groups[-1] and group_bytes + split.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for split in partition.value:
            for row in self._rows(*split):
                rows.append(row)
                batch_bytes += 1024 + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._layout)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._layout)

    def _parts(self, file: fs.FileInfo, split_bytes: int) -> list[FilePartition]:
        is_splittable = file.path.endswith(".gz") and not self._skip_damaged
        num_splits = max(round(file.size / split_bytes), 1) if is_splittable else 1
        boundaries = (file.size * i // num_splits for i in range(num_splits + 1))
        return [
            FilePartition(file.path, start, end) for start, end in pairwise(boundaries)
        ]

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict[str, Any]]:
        filesystem = fs.FileSystem.from_uri(self._path)[0]
        include_payload = "payload" in self._layout.names
        with filesystem.open_input_file(path) as file:
            try:
                for record in read_records(io.BufferedReader(file, 2**18), start, end):
                    headers = dict(record.headers)
                    row = {
                        name: headers.pop(field.lower(), None)
                        for name, field in FIELDS.items()
                    }
                    del headers["content-length"]
                    row |= {
                        "file": path,
                        "offset": record.offset,
                        "content_length": record.length,
                    }
                    if not self._accepts(row):
                        continue
                    head = record.http_head()
                    status = re.match(r"HTTP/\S+ +([0-9]{3})", head or "")
                    http_fields = {
                        "http_head": head,
                        "http_status": status and int(status[1]),
                    }
                    if not self._accepts(http_fields):
                        continue
                    if include_payload:
                        row["payload"] = decode_entity_body(
                            head, b"".join(record.rest())
                        )
                    yield {**row, **http_fields, "headers": headers}
            except CorruptArchiveError as error:
                if not self._skip_damaged:
                    raise CorruptArchiveError(f"{path}: {error}") from error
                logging.getLogger(__name__).warning(
                    "skipping the rest of %s: %s", path, error
                )

    def _accepts(self, values: Mapping[str, Any]) -> bool:
        predicates = (
            (predicate, _get_predicate_column(predicate)[0])
            for predicate in self._filters
        )
        return all(
            _evaluate_predicate(predicate, values[name])
            for predicate, name in predicates
            if name in values
        )


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes temporary files that readers ignore; commit renames those from successful tasks."""

    def __init__(self, options: Mapping[str, str]):
        self._path = _to_absolute_path(options["path"])
        self._file_bytes = int(options.get("fileBytes", DEFAULT_BYTES))
        self._compressed = options.get("compressed", "true").lower() == "true"

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(root)
        records = (self._render(row) for batch in batches for row in batch.to_pylist())
        paths = []
        for first_record in records:
            paths.append(
                f"{root}/{uuid.uuid4().hex}.warc{'.gz' * self._compressed}.open"
            )
            with filesystem.open_output_stream(
                paths[-1], compression=None, buffer_size=2**20
            ) as file:
                file.write(first_record)
                while file.tell() < self._file_bytes and (
                    record := next(records, None)
                ):
                    file.write(record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(root)
        for path in (path for message in messages for path in message.paths):
            filesystem.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem = fs.FileSystem.from_uri(self._path)[0]
        for path in (path for message in messages if message for path in message.paths):
            filesystem.delete_file(path)

    def _render(self, row: dict[str, Any]) -> bytes:
        standard_fields = [(field, row.get(name)) for name, field in FIELDS.items()]
        fields = [*standard_fields, *(row.get("headers") or [])]
        headers = {name: value for name, value in fields if value is not None}
        block = (row.get("http_head") or "").encode("latin-1") + (
            row.get("payload") or b""
        )
        return serialize_record(headers, block, self._compressed)


def _to_absolute_path(path: str) -> str:
    return path if re.match(r"\w+:/", path) else os.path.abspath(path)


def _get_predicate_column(predicate: api.Filter) -> tuple[str, ...]:
    return (
        _get_predicate_column(predicate.child)
        if isinstance(predicate, api.Not)
        else predicate.attribute
    )


def _supports_pushdown(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _supports_pushdown(predicate.child)
    is_supported = isinstance(
        predicate, (api.IsNull, api.IsNotNull, api.EqualNullSafe, *_COMPARISONS)
    )
    return is_supported and predicate.attribute[0] in _PUSHDOWN_COLUMNS


def _evaluate_predicate(predicate: api.Filter, value: Any) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where comparing with null returns None."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, value)
        return None if child_result is None else not child_result
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
