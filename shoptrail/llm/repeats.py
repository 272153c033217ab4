"""Remove all exact duplicate substrings from a corpus using a partitioned suffix array.

A *window* is the first `length` bytes of a suffix. Its *anchor* is its minimizer: the lowest-hash
substring of two fifths of the window length. Equal windows have equal anchors, so the suffix array
splits into one independent *section* per anchor. Adjacent windows usually share an anchor, so they
are shuffled together as one *piece* of text.

1. Count all anchors. An anchor that occurs only once cannot be part of a repeat.
2. Shuffle the remaining pieces to their sections and apply a deep-shallow suffix sort. Windows that
   equal a neighbour in sorted order are repeats.
3. Split any section too large for one task into parts by salting. Each part is sorted independently
   and emits a 128-bit digest per distinct window to detect repeats across parts.
4. Join the repeated spans back to their documents and remove them.

Texts are UTF-8 bytes, and null is treated as empty. Windows never cross documents, may overlap, and
are compared on the original input. All occurrences are removed, including the first. Each row is a
separate document regardless of `doc_id`, so duplicate rows count as repeats. Empty input produces
empty output.
"""

from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from shoptrail.functions.numbers import total
from shoptrail.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    find_in_sorted,
    mix64,
    sizes_to_offsets,
    parent_indices_at,
    parent_indices,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
)
from shoptrail.llm.batches import (
    ROW_KEY,
    Columns,
    build_output_schema,
    map_groups,
    map_slices,
    non_text_columns,
    row_key_columns,
    text_bytes,
)
from shoptrail.llm.recurrence import RecurringKeys, map_recurring_keys
from shoptrail.llm.suffix_sort import sort_suffixes
from shoptrail.llm.tables import read_corpus_table
from shoptrail.operators.joins import balanced_join
from shoptrail.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

_HASH_CHUNK_SIZE = 2**15
_PIECES_SCHEMA = "task long, section int, dealt boolean, row_id long, row_hash long, start int, text binary"
_REPEAT_SPANS_SCHEMA = "row_id long, row_hash long, start int, end int, digest binary"
_REMOVAL_SCHEMA = "n_bytes long, removed array<struct<start:int,end:int>>, kept binary, kept_text string"


@dataclass(frozen=True)
class RepeatConfig:
    """The minimum repeat length in bytes and the approximate number of pieces per sort task."""

    length: int = 200
    pieces_per_sort: int = 8_000

    def __post_init__(self):
        if self.length < 2 or self.pieces_per_sort < 1:
            raise ValueError(f"a window needs two bytes and a sort one piece: {self}")


def remove_repeats(
    docs: DataFrame, windows: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal `removed` byte spans and `kept` bytes.

    Spans are half-open: [`start`, `end`). `kept_text` also drops any partial UTF-8 characters left
    at span boundaries.
    """
    return _remove_repeats_from_rows(
        docs.select(*row_key_columns(), "doc_id", text_bytes()), windows
    )


def drop_repeated_passages(
    docs: DataFrame, windows: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove repeated passages from `text` and update `n_chars`, preserving all other columns.

    Documents emptied by the removal are dropped. Documents without repeats are unchanged.
    """
    metadata = struct(
        *(col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns)
    )
    input_df = docs.select(
        *row_key_columns(),
        metadata.alias("rest"),
        isnull("text").alias("was_null"),
        text_bytes(),
    )
    has_repeats = size("removed") > 0
    deduplicated = _remove_repeats_from_rows(input_df, windows).filter(
        ~has_repeats | (col("kept_text") != "")
    )
    columns = {name: col("rest")[name] for name in docs.columns}
    original_text = when(~col("was_null"), col("kept").cast("string"))
    columns["text"] = when(has_repeats, col("kept_text")).otherwise(original_text)
    if "n_chars" in columns:
        columns["n_chars"] = when(has_repeats, F.length("kept_text")).otherwise(
            columns["n_chars"]
        )
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, with a digest of the remaining bytes."""
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _remove_repeats_from_rows(df: DataFrame, windows: RepeatConfig) -> DataFrame:
    texts = df.select(*ROW_KEY, "text").filter(octet_length("text") >= windows.length)
    repeats = materialize_with_cleanup(
        df.sparkSession, lambda: _find_repeats(texts, windows)
    )
    joined = balanced_join(df, repeats, ROW_KEY, "left").drop(*ROW_KEY)
    return map_slices(
        joined,
        _remove_spans,
        build_output_schema(joined.drop("repeats"), _REMOVAL_SCHEMA),
    )


def _find_repeats(texts: DataFrame, windows: RepeatConfig) -> DataFrame:
    """Return the possibly overlapping `repeats` spans for each document that has any."""
    doc_anchors = map_recurring_keys(
        texts,
        partial(_extract_anchor_keys, length=windows.length),
        partial(_pack_recurring_anchors, windows=windows),
        "anchors binary, parts binary",
        bytes_per_key=0.3 * windows.length,
        once_per_text=False,
    )
    anchors, metrics = materialize_with_metrics(
        doc_anchors.filter(F.length("anchors") > 0), size=total(F.length("anchors"))
    )
    min_tasks = metrics["size"] // 8 // windows.pieces_per_sort + 1
    tasks = max(min_tasks, texts.sparkSession.sparkContext.defaultParallelism)
    candidates = balanced_join(texts, anchors.dropDuplicates(ROW_KEY), ROW_KEY)
    pieces = map_slices(
        candidates,
        partial(_partition_pieces, windows=windows, tasks=tasks),
        _PIECES_SCHEMA,
    )
    find_spans = partial(_find_section_repeats, length=windows.length)
    section_spans = materialize(
        map_groups(pieces, ["task"], find_spans, _REPEAT_SPANS_SCHEMA)
    )

    # Each part emits a digest at most once, so these window partitions stay small.
    digest_count = count("*").over(Window.partitionBy("digest"))
    digests = section_spans.filter(col("digest").isNotNull()).withColumn(
        "holders", digest_count
    )
    cross_part_repeats = digests.filter("holders > 1").drop("holders")
    spans = section_spans.filter(col("digest").isNull()).union(cross_part_repeats)
    return spans.groupBy(ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("repeats")
    )


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and each new anchor's hash."""
    anchor_size = max(1, 2 * length // 5)
    hashes = mix64(sliding_uint64(data)[:-1] & LOW_BYTE_MASKS[min(anchor_size, 8)])
    width = min(anchor_size, 8)
    while width < anchor_size:
        step = min(width, anchor_size - width)
        hashes = hashes[:-step] * (GOLDEN_RATIO_64 + 2 * width) + hashes[step:]
        width = width + step
    # Pack the position into the low bits so the minimum also gives the argmin, leftmost on ties.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = anchor_size
    while width < length:
        step = min(width - anchor_size + 1, length - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    minima = minima[: len(data) - length + 1]
    position_changes = find_run_offsets(minima)[:-1]
    return position_changes, hashes[minima[position_changes].astype(np.uint32)]


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Split the texts into runs of consecutive windows that share an anchor.

    Returns each run's start offset, window count and anchor key, and whether the anchor occurs at
    multiple positions in the run, as it does in periodic text.
    """
    chunk_results = [(np.zeros(1, np.int64), np.zeros(1, np.uint64))]
    for chunk_start in range(0, len(data) - length + 1, _HASH_CHUNK_SIZE):
        position_changes, hashes = _find_anchor_changes(
            data[chunk_start:][: _HASH_CHUNK_SIZE + length - 1], length
        )
        chunk_results.append((chunk_start + position_changes, hashes))
    position_changes, hashes = map(np.concatenate, zip(*chunk_results))
    run_starts = find_run_offsets(hashes)[:-1]
    key_changes = position_changes[run_starts]
    keys = mix64(hashes[run_starts])

    bounds = np.union1d(key_changes, offsets)
    starts = bounds[:-1]
    ends = np.minimum(
        bounds[1:], offsets[parent_indices_at(offsets, starts) + 1] - length + 1
    )
    # Runs can be arbitrarily long in periodic text, so split long runs into multiple pieces.
    n_pieces = np.maximum(-((starts - ends) // length), 0)
    starts = np.repeat(starts, n_pieces) + length * concat_ranges(0, n_pieces)
    sizes = np.minimum(np.repeat(ends, n_pieces) - starts, length)
    is_periodic = parent_indices_at(
        position_changes, starts + sizes - 1
    ) > parent_indices_at(position_changes, starts)
    return starts, sizes, keys[parent_indices_at(key_changes, starts)], is_periodic


def _extract_anchor_keys(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binary(texts)
    starts, _, keys, is_periodic = _split_by_anchor(data, offsets, length)
    starts = np.repeat(starts, 1 + is_periodic)
    keys = np.repeat(keys, 1 + is_periodic)
    return keys, np.diff(np.searchsorted(starts, offsets))


def _pack_recurring_anchors(
    _: pa.RecordBatch, found: RecurringKeys, windows: RepeatConfig
) -> Columns:
    n_parts = np.maximum(found.counts // windows.pieces_per_sort, 1).astype(np.uint32)
    return {
        "anchors": pack_binary(found.keys, found.offsets),
        "parts": pack_binary(n_parts, found.offsets),
    }


def _partition_pieces(
    batch: pa.RecordBatch, windows: RepeatConfig, tasks: int
) -> Columns:
    """Assign each piece with a recurring anchor to the task that sorts its section or salted part."""
    data, offsets = unpack_binary(batch["text"])
    starts, sizes, keys, _ = _split_by_anchor(data, offsets, windows.length)
    recurring_keys, first_indices = np.unique(
        unpack_binary(batch["anchors"], np.uint64)[0], return_index=True
    )
    matched, key_indices = find_in_sorted(recurring_keys, keys)
    starts = starts[matched]
    sizes = sizes[matched] + windows.length - 1
    keys = keys[matched]
    n_parts = unpack_binary(batch["parts"], np.uint32)[0][first_indices[key_indices]]

    row_indices = parent_indices_at(offsets, starts)
    relative_starts = starts - offsets[row_indices]
    salt = (
        mix64(
            (batch["row_hash"].to_numpy()[row_indices] + relative_starts).view(
                np.uint64
            )
        )
        % n_parts
    )
    return {
        "task": ((keys + salt) % np.uint64(tasks)).view(np.int64),
        "section": (keys >> 33).astype(np.int32),
        "dealt": n_parts > 1,
        **{name: batch[name].take(row_indices) for name in ROW_KEY},
        "start": relative_starts,
        "text": pack_binary(
            data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ),
    }


def _find_section_repeats(pieces: pa.Table, length: int) -> Columns:
    """Return a task's repeated spans, plus a digest row per distinct window in salted sections."""
    # Deduplicate pieces so that each is sorted once; its results apply to all of its copies.
    encoded = pieces["text"].combine_chunks().dictionary_encode()
    data, offsets = unpack_binary(encoded.dictionary)
    copy_rows = np.argsort(encoded.indices.to_numpy(), kind="stable")
    n_copies = np.bincount(encoded.indices.to_numpy())
    copy_offsets = sizes_to_offsets(n_copies)[:-1]
    n_windows = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], n_windows)
    piece_ids = parent_indices(sizes_to_offsets(n_windows))
    source_rows = copy_rows[copy_offsets][piece_ids]

    order, is_tied = sort_suffixes(
        data, starts, pieces["section"].to_numpy()[source_rows], length
    )
    is_repeat = n_copies[piece_ids] > 1
    is_repeat[order[is_tied | np.roll(is_tied, -1)]] = True

    bounds = find_run_offsets(piece_ids, is_repeat)
    run_starts = bounds[:-1][is_repeat[bounds[:-1]]]
    run_ends = bounds[1:][is_repeat[bounds[:-1]]]
    copies_per_run = n_copies[piece_ids[run_starts]]
    distinct_windows = order[~is_tied]
    salted_windows = distinct_windows[
        pieces["dealt"].to_numpy()[source_rows[distinct_windows]]
    ]
    row_indices = np.concatenate(
        [
            copy_rows[
                concat_ranges(copy_offsets[piece_ids[run_starts]], copies_per_run)
            ],
            source_rows[salted_windows],
        ]
    )
    first_windows = np.concatenate(
        [np.repeat(run_starts, copies_per_run), salted_windows]
    )
    last_windows = np.concatenate(
        [np.repeat(run_ends - 1, copies_per_run), salted_windows]
    )
    shift = pieces["start"].to_numpy()[row_indices] - offsets[piece_ids[first_windows]]
    text = data.tobytes()
    digests = [
        xxh3_128_digest(text[pos : pos + length])
        for pos in starts[salted_windows].tolist()
    ]
    return {
        **{name: pieces[name].take(row_indices) for name in ROW_KEY},
        "start": shift + starts[first_windows],
        "end": shift + starts[last_windows] + length,
        "digest": [None] * copies_per_run.sum() + digests,
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    removed_spans, kept_bytes, kept_text = [], [], []
    texts = batch["text"].to_pylist()
    for text, repeats in zip(texts, batch["repeats"].to_pylist()):
        spans: list[dict[str, int]] = []
        for span in sorted(repeats or [], key=itemgetter("start")):
            if spans and span["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], span["end"])
            else:
                spans.append(span)
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        removed_spans.append(spans)
        kept_bytes.append(b"".join(segments))
        kept_text.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    columns = {
        "n_bytes": list(map(len, texts)),
        "removed": removed_spans,
        "kept": kept_bytes,
    }
    return {**non_text_columns(batch), **columns, "kept_text": kept_text}
