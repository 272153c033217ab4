"""Find each document's keys, such as shingle hashes, that occur more than once in the corpus.

A `groupBy` and a join back would shuffle one row per key twice, although most keys occur once.
Instead, keys are shuffled in compressed messages, at about eight bytes per key, and only recurring
keys are sent back:

1. Each batch of documents sends its *distinct* keys and their counts to range-partitioned buckets.
   Even a hot key therefore reaches its bucket only once per batch.
2. Each bucket sums the counts and returns the recurring keys to their source batches.
3. Each batch maps the responses to its documents, using a manifest that it sent to itself.

With very many buckets, messages would be nearly empty. Both directions then use an intermediate
relay shuffle that regroups messages from many senders, reducing each sender's fan-out to the square
root of the bucket count.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from shoptrail.functions.numbers import total
from shoptrail.llm.arrays import (
    mix64,
    sizes_to_offsets,
    parent_indices,
    find_run_offsets,
)
from shoptrail.llm.batches import (
    ROW_BYTES,
    ROW_KEY,
    SLICE_BYTES,
    Columns,
    to_output_arrow_schema,
    build_output_schema,
    map_groups,
    non_text_columns,
    slice_batches,
)

KEYS_PER_BUCKET = 500_000
MAX_DIRECT_BUCKETS = 20_000

# Every row counts as at least `ROW_BYTES`, so a row's index within its batch fits in 16 bits.
BATCH_BYTES = ROW_BYTES * 2**14

# `holder` packs the batch id into the high bits and the row index into the low 16 bits.
_ENTRY_DTYPE = np.dtype(
    [("key", "<u8"), ("holder", "<i8"), ("count", "<i8"), ("leader", "<i8")]
)
_MESSAGE_SCHEMA = "target long, sender long, size long, entries binary, manifest binary"

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RecurringKeys:
    """A batch's recurring keys, delimited per document by `offsets` and ordered rarest first.

    `counts` are corpus-wide frequencies. `leaders` identifies the first document containing each
    key. `n_keys` is each document's total number of keys, recurring or not.
    """

    n_keys: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    leaders: np.ndarray


def map_recurring_keys(
    rows: DataFrame,
    extract_keys: KeyExtractor,
    build_columns: Callable[[pa.RecordBatch, RecurringKeys], Columns],
    added: str,
    *,
    bytes_per_key: float,
    once_per_text: bool,
) -> DataFrame:
    """Replace each row's binary `text` with the output of `build_columns` for its recurring keys.

    `rows` must include the `ROW_KEY` columns. `extract_keys` returns uniformly distributed 64-bit
    keys for an array of texts and the key count per text; `bytes_per_key` estimates their density.
    With `once_per_text`, keys are deduplicated within each text before counting.
    """
    total_bytes = rows.agg(total(octet_length("text"))).first()[0]
    min_buckets = int(total_bytes / bytes_per_key / KEYS_PER_BUCKET) + 1
    n_buckets = max(min_buckets, rows.sparkSession.sparkContext.defaultParallelism)
    routing = _ShuffleRouting(
        n_buckets, isqrt(n_buckets) if n_buckets > MAX_DIRECT_BUCKETS else 1
    )
    arrow_schema = to_output_arrow_schema(_MESSAGE_SCHEMA)

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch_id = TaskContext.get().partitionId() << 20
        for batch_id, batch in enumerate(
            slice_batches(batches, BATCH_BYTES), first_batch_id
        ):
            for columns in _emit_key_messages(
                batch, batch_id, extract_keys, routing, once_per_text
            ):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    def build_output(responses: pa.Table) -> Columns:
        documents, recurring_keys = _assemble_recurring_keys(responses)
        return {
            **non_text_columns(documents),
            **build_columns(documents, recurring_keys),
        }

    def relay(
        mail: DataFrame, address: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        if routing.lanes == 1:
            return mail
        salted = mail.withColumn("lane", pmod(xxhash64("sender"), lit(routing.lanes)))
        return map_groups(
            salted,
            ["target", "lane"],
            partial(_forward_messages, address=address),
            _MESSAGE_SCHEMA,
        )

    # Sort so that a retried task produces the same batches as the original attempt.
    requests = relay(
        rows.sortWithinPartitions(*ROW_KEY).mapInArrow(emit_requests, _MESSAGE_SCHEMA),
        routing.bucket,
    )
    reduce_bucket = partial(
        _forward_messages,
        address=routing.way_back,
        process=_aggregate_recurring_entries,
    )
    responses = relay(
        map_groups(requests, ["target"], reduce_bucket, _MESSAGE_SCHEMA), routing.batch
    )
    return map_groups(
        responses, ["target"], build_output, build_output_schema(rows, added)
    )


@dataclass(frozen=True)
class _ShuffleRouting:
    """Map entries to shuffle targets.

    Each group of `lanes` buckets shares `lanes` relays, so a relay carries one bucket's load.
    `way_there` and `way_back` return the first hop for requests and responses, respectively.
    """

    buckets: int
    lanes: int

    def bucket(self, entries: np.ndarray) -> np.ndarray:
        return ((entries["key"] >> 32) * np.uint64(self.buckets) >> 32).view(np.int64)

    def batch(self, entries: np.ndarray) -> np.ndarray:
        return entries["holder"] >> 16

    def way_there(self, entries: np.ndarray) -> np.ndarray:
        return self.bucket(entries) // self.lanes

    def way_back(self, entries: np.ndarray) -> np.ndarray:
        batch_ids = self.batch(entries)
        if self.lanes == 1:
            return batch_ids
        return mix64(batch_ids.view(np.uint64)).view(np.int64) % self.lanes


def _emit_key_messages(
    batch: pa.RecordBatch,
    batch_id: int,
    extract_keys: KeyExtractor,
    routing: _ShuffleRouting,
    once_per_text: bool,
) -> Iterator[Columns]:
    """Send each key's first occurrence to its bucket; store duplicates with the batch manifest."""
    extracted = (
        extract_keys(chunk["text"]) for chunk in slice_batches([batch], SLICE_BYTES)
    )
    keys, sizes = map(np.concatenate, zip(*extracted))
    order = np.argsort(keys, kind="stable")
    keys, rows = (
        keys[order],
        parent_indices(sizes_to_offsets(sizes)).astype(np.uint16)[order],
    )
    if once_per_text:
        distinct_indices = find_run_offsets(keys, rows)[:-1]
        keys, rows = keys[distinct_indices], rows[distinct_indices]

    def build_entries(indices: np.ndarray) -> np.ndarray:
        entries = np.zeros(len(indices), _ENTRY_DTYPE)
        entries["key"], entries["holder"] = (
            keys[indices],
            np.int64(batch_id << 16) | rows[indices],
        )
        return entries

    run_offsets = find_run_offsets(keys)
    distinct_entries = build_entries(run_offsets[:-1])
    distinct_entries["count"] = np.diff(run_offsets)
    yield _build_messages(
        distinct_entries, routing.way_there(distinct_entries), batch_id
    )

    duplicates = build_entries(np.flatnonzero(keys[1:] == keys[:-1]) + 1)
    n_keys = pa.array(np.bincount(rows, minlength=len(batch)))
    documents = batch.drop_columns("text").append_column("n_keys", n_keys)
    manifest = b"".join([documents.schema.serialize(), documents.serialize()])
    header = {"target": [batch_id], "sender": [batch_id]}
    yield {
        **header,
        **_compress_entries(duplicates, [0, len(duplicates)]),
        "manifest": [manifest],
    }


def _forward_messages(
    mail: pa.Table,
    address: Callable[[np.ndarray], np.ndarray],
    process: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Columns:
    """Decompress, process and reroute message entries. Manifests pass through unchanged."""
    is_key_message = mail["manifest"].is_null().to_numpy()
    entries = process(_decompress_entries(mail.filter(is_key_message)))
    targets = address(entries)
    order = np.argsort(targets, kind="stable")
    sender = hash((mail["target"][0].as_py(), int(mail["sender"].to_numpy().min())))
    key_messages = pa.table(
        _build_messages(entries.take(order), targets[order], sender)
    )
    manifests = mail.filter(~is_key_message).select(key_messages.column_names)
    combined = pa.concat_tables([key_messages, manifests], promote_options="permissive")
    return dict(zip(combined.column_names, combined.columns))


def _aggregate_recurring_entries(entries: np.ndarray) -> np.ndarray:
    """Return a bucket's entries for recurring keys, with each key's total count and first document."""
    order = np.argsort(entries["key"], kind="stable")
    offsets = find_run_offsets(entries["key"][order])
    totals = np.repeat(
        np.add.reduceat(entries["count"][order], offsets[:-1]), np.diff(offsets)
    )
    leaders = np.repeat(
        np.minimum.reduceat(entries["holder"][order], offsets[:-1]), np.diff(offsets)
    )
    recurring = entries.take(order[totals > 1])
    recurring["count"], recurring["leader"] = totals[totals > 1], leaders[totals > 1]
    return recurring


def _assemble_recurring_keys(mail: pa.Table) -> tuple[pa.RecordBatch, RecurringKeys]:
    is_response = mail["manifest"].is_null().to_numpy()
    responses = _decompress_entries(mail.filter(is_response))
    manifest_message = mail.filter(~is_response)
    manifest = pa.ipc.open_stream(
        manifest_message["manifest"][0].as_py()
    ).read_next_batch()

    responses = responses.take(np.argsort(responses["key"]))
    duplicates = _decompress_entries(manifest_message)
    duplicate_responses = responses.take(
        np.searchsorted(responses["key"], duplicates["key"])
    )
    entries = np.concatenate([responses, duplicate_responses])
    rows = np.concatenate([responses["holder"], duplicates["holder"]]).astype(np.uint16)
    order = np.lexsort((entries["key"], entries["count"], rows))
    recurring_keys = RecurringKeys(
        manifest["n_keys"].to_numpy(),
        sizes_to_offsets(np.bincount(rows, minlength=len(manifest))),
        *(entries[name][order] for name in ("key", "count", "leader")),
    )
    return manifest.drop_columns("n_keys"), recurring_keys


def _build_messages(entries: np.ndarray, targets: np.ndarray, sender: int) -> Columns:
    """Build one message per run of consecutive entries with the same target."""
    offsets = find_run_offsets(targets)
    headers = {
        "target": targets[offsets[:-1]],
        "sender": np.full(len(offsets) - 1, sender),
    }
    return {
        **headers,
        **_compress_entries(entries, offsets),
        "manifest": pa.nulls(len(offsets) - 1),
    }


def _compress_entries(entries: np.ndarray, offsets: Sequence[int]) -> Columns:
    """Compress each run of entries in byte-plane order, since most planes are nearly constant."""
    codec = pa.Codec("zstd")
    planes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    compressed = [
        codec.compress(planes[:, a:b].tobytes(), asbytes=True)
        for a, b in pairwise(offsets)
    ]
    return {"size": np.diff(offsets), "entries": compressed}


def _decompress_entries(messages: pa.Table) -> np.ndarray:
    codec = pa.Codec("zstd")
    offsets = sizes_to_offsets(messages["size"].to_numpy())
    entries = np.empty(offsets[-1], _ENTRY_DTYPE)
    planes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    for compressed, (a, b) in zip(messages["entries"].to_pylist(), pairwise(offsets)):
        decompressed = codec.decompress(compressed, (b - a) * _ENTRY_DTYPE.itemsize)
        planes[:, a:b] = np.frombuffer(decompressed, np.uint8).reshape(
            _ENTRY_DTYPE.itemsize, b - a
        )
    return entries
