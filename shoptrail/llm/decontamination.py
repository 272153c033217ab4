"""Detect benchmark contamination in documents with a Wu-Manber search for word n-grams.

A window is a word n-gram of a benchmark item. An item shorter than the window size is one window,
and an item without words has none. Words are runs of ASCII alphanumeric and non-ASCII characters,
with A-Z lowercased. The search index is sent to every task, so document text is never shuffled. A
benchmark too large for that is partitioned, with one scan of the documents per partition.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)

from shoptrail.functions.numbers import total
from shoptrail.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices_at,
    pack_binary,
    concat_ranges,
)
from shoptrail.llm.batches import (
    ROW_KEY,
    Columns,
    map_text_features,
    map_slices,
    row_key_columns,
    text_bytes,
)
from shoptrail.llm.filtering import filter_by_text, exclude_rejected_rows
from shoptrail.llm.tables import read_corpus_table
from shoptrail.llm.words import ALPHANUMERIC_TABLE, split_words
from shoptrail.llm.wu_manber import PhraseSearch
from shoptrail.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 10
PART_BYTES = 32 * 2**20

_HITS_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` and `item_ids` for each document row.

    `hit_words` holds the zero-based positions of words covered by a matching window. `item_ids`
    holds the IDs of the matching items as sorted strings; an item with a null `item_id` produces
    hits but is not listed. Null text has no words. Matching depends only on the text, so null IDs
    and duplicate rows are preserved and extra columns are ignored. An empty benchmark produces no
    hits. Each task holds about `part_bytes` of windows.
    """
    return _find_benchmark_matches(
        docs, _Benchmark.of(items, window_words, part_bytes)
    ).drop(*ROW_KEY)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    benchmark = _Benchmark.of(items, window_words, part_bytes)
    if benchmark.n_parts == 1:
        return filter_by_text(
            docs, benchmark.index(0).hits, _HITS_SCHEMA, F.size("hit_words") == 0
        )
    contaminated = _find_benchmark_matches(docs, benchmark).filter(
        F.size("hit_words") > 0
    )
    return exclude_rejected_rows(docs, materialize(contaminated.select(ROW_KEY)))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's overlapping words and matching benchmark items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


@dataclass(frozen=True)
class _Benchmark:
    """Distinct windows per item, hash-partitioned so that each partition fits in a task."""

    windows: DataFrame
    n_parts: int

    @classmethod
    def of(cls, items: DataFrame, window_words: int, part_bytes: int) -> "_Benchmark":
        if min(window_words, part_bytes) < 1:
            raise ValueError("window_words and part_bytes must be positive")
        texts = items.select(col("item_id").cast("string"), text_bytes())
        raw_windows = map_slices(
            texts,
            partial(_extract_windows, size=window_words),
            "item_id string, text binary",
        )
        row_bytes = octet_length(concat_ws(" ", "text", "item_id"))
        windows, metrics = materialize_with_metrics(
            raw_windows.distinct(), size=total(row_bytes)
        )
        return cls(windows, metrics["size"] // part_bytes + 1)

    def index(self, part: int) -> "_WindowIndex":
        in_partition = pmod(xxhash64("item_id", "text"), lit(self.n_parts)) == part
        return _WindowIndex(self.windows.filter(in_partition).toArrow())


def _find_benchmark_matches(docs: DataFrame, benchmark: _Benchmark) -> DataFrame:
    keyed_docs = docs.select(*row_key_columns(), "doc_id", text_bytes())
    n_parts = benchmark.n_parts

    def scan(part: int) -> DataFrame:
        return map_text_features(keyed_docs, benchmark.index(part).hits, _HITS_SCHEMA)

    if n_parts == 1:
        return scan(0)

    # Hits are sparse, so materialise them for each later partition in turn and merge with the first.
    def merge_arrays(arrays: Column) -> Column:
        return array_sort(array_distinct(flatten(arrays)))

    hit_cols = ["hit_words", "item_ids"]
    part_hits = [
        materialize(scan(part).filter(F.size("hit_words") > 0))
        for part in range(1, n_parts)
    ]
    agg_exprs = [
        merge_arrays(collect_set(name)).alias(f"later_{name}") for name in hit_cols
    ]
    later_hits = reduce(DataFrame.union, part_hits).groupBy(ROW_KEY).agg(*agg_exprs)
    joined = scan(0).join(later_hits, ROW_KEY, "left")
    merged_cols = [
        merge_arrays(array_compact(array(name, f"later_{name}"))).alias(name)
        for name in hit_cols
    ]
    return joined.select(*ROW_KEY, "doc_id", "n_words", *merged_cols)


def _extract_windows(items: pa.RecordBatch, size: int) -> Columns:
    words = split_words(items["text"], ALPHANUMERIC_TABLE)
    window_counts = np.maximum(words.counts - size + 1, words.counts > 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    item_indices = np.repeat(np.arange(len(items)), window_counts)
    byte_starts = words.starts[window_starts]
    byte_sizes = (
        words.starts[window_starts + np.minimum(words.counts[item_indices], size)]
        - byte_starts
    )
    text = pack_binary(
        words.data[concat_ranges(byte_starts, byte_sizes)], sizes_to_offsets(byte_sizes)
    )
    return {"item_id": items["item_id"].take(item_indices), "text": text}


class _WindowIndex:
    """Index with one Wu-Manber search per window length, so short items don't limit all shifts."""

    def __init__(self, windows: pa.Table):
        encoded = windows["text"].combine_chunks().dictionary_encode()
        window_ids = encoded.indices.to_numpy()
        self._items = windows["item_id"].combine_chunks().take(np.argsort(window_ids))
        self._item_offsets = sizes_to_offsets(np.bincount(window_ids))
        lengths = split_words(encoded.dictionary, ALPHANUMERIC_TABLE).counts
        self._groups = [
            np.flatnonzero(lengths == length) for length in np.unique(lengths)
        ]
        self._searches = [
            PhraseSearch(
                split_words(encoded.dictionary.take(group), ALPHANUMERIC_TABLE)
            )
            for group in self._groups
        ]

    def hits(self, texts: pa.Array) -> Columns:
        words = split_words(texts, ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        is_hit = np.zeros(words.offsets[-1], bool)
        windows_by_doc = defaultdict(set)
        for search, group in zip(self._searches, self._groups):
            match_starts, phrase_ids = search.occurrences(words, hashes)
            for offset in range(search.size):
                is_hit[match_starts + offset] = True
            doc_indices = parent_indices_at(words.offsets, match_starts)
            for doc_index, window_id in zip(
                doc_indices.tolist(), group[phrase_ids].tolist()
            ):
                windows_by_doc[doc_index].add(window_id)

        hit_positions = np.flatnonzero(is_hit)
        positions_in_doc = (
            hit_positions
            - words.offsets[parent_indices_at(words.offsets, hit_positions)]
        )
        item_ids = [[]] * len(texts)
        for doc_index, window_ids in windows_by_doc.items():
            item_ids[doc_index] = self._items_of(np.array(list(window_ids)))
        hit_words = to_list_array(
            positions_in_doc, np.searchsorted(hit_positions, words.offsets)
        )
        return {"n_words": words.counts, "hit_words": hit_words, "item_ids": item_ids}

    def _items_of(self, windows: np.ndarray) -> list[str]:
        starts = self._item_offsets[windows]
        ends = self._item_offsets[windows + 1]
        items = self._items.take(concat_ranges(starts, ends - starts))
        return items.unique().drop_null().sort().to_pylist()
