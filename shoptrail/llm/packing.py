"""Build training batches using length buckets that minimise padding.

Documents are tokenised and split into sequences. Dynamic programming over the sequence length
histogram chooses each bucket's padded length. The sequences in each bucket are then shuffled
deterministically and grouped into batches that fill the token budget.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    rpad,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from shoptrail.llm.arrays import pack_binary, concat_ranges
from shoptrail.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_slices,
    row_key_columns,
    sanitized_text,
)
from shoptrail.llm.tables import read_corpus_table
from shoptrail.llm.tokens import Tokenizer
from shoptrail.operators.ordered import SLICE_COLUMN, with_row_numbers
from shoptrail.sources.scratch import materialize

SEQUENCES_PER_SLICE = 2_000
MAX_SLICES = 2**16


@dataclass(frozen=True)
class PackingConfig:
    """The longest sequence, the most buckets, and the most tokens of a batch, padding included."""

    max_length: int = 2048
    n_buckets: int = 16
    batch_tokens: int = 65_536

    def __post_init__(self):
        if not 0 < self.max_length <= self.batch_tokens or self.n_buckets < 1:
            raise ValueError(
                f"there must be a bucket, and room for the longest sequence: {self}"
            )


def pack_sequences(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence with its `padded_length`, `batch` in that bucket and `slot`.

    `piece` is the zero-based sequence index within a document, and `token_ids` holds `n_tokens` ids
    as `tokenizer.dtype`. No tokens are dropped, and only a bucket's last batch may be partial.
    Every text ends with the end-of-text token, so null or empty text yields a one-token sequence.
    Each row is a separate document regardless of `doc_id`, and other columns are ignored. Empty
    input produces empty output.
    """
    input_df = docs.select(
        row_key_columns()[1], col("doc_id").cast("long"), sanitized_text()
    )
    tokenize = partial(
        _tokenize_to_sequences, tokenizer=tokenizer, max_length=config.max_length
    )
    schema = "row_hash long, doc_id long, piece int, n_tokens int, token_ids binary"
    sequences = materialize(map_slices(input_df, tokenize, schema, 6 * SLICE_BYTES))

    # Safe to collect: the histogram has at most `max_length` rows.
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    bounds = find_optimal_bucket_bounds(lengths, counts, config.n_buckets) or [
        config.max_length
    ]
    padded_length = coalesce(
        *(when(col("n_tokens") <= bound, bound) for bound in bounds)
    )

    slice_bits = int(
        min(counts.sum() // SEQUENCES_PER_SLICE + 1, MAX_SLICES - 1)
    ).bit_length()
    shuffled = sequences.withColumns(
        {
            "padded_length": padded_length,
            "lot": shiftrightunsigned(xxhash64("row_hash", "piece"), 1),
        }
    ).withColumn(SLICE_COLUMN, shiftright("lot", 63 - slice_bits))
    numbered = with_row_numbers(
        shuffled, ["padded_length"], ["lot", "doc_id", "piece"], "number"
    )
    batch_size = floor(config.batch_tokens / col("padded_length"))
    return numbered.select(
        "doc_id",
        "piece",
        "n_tokens",
        "padded_length",
        floor((col("number") - 1) / batch_size).alias("batch"),
        ((col("number") - 1) % batch_size).cast("int").alias("slot"),
        "token_ids",
    )


def assemble_batches(sequences: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per batch with `doc_ids`, `lengths` and a padded `token_ids` matrix.

    The matrix has one row of `padded_length` ids per slot, right-padded with the end-of-text token.
    """
    pad_bytes = np.array(tokenizer.end_of_text, tokenizer.dtype).tobytes()
    padded_ids = rpad(
        "token_ids", col("padded_length") * len(pad_bytes), lit(pad_bytes)
    )
    row = struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids"))
    batches = sequences.groupBy("padded_length", "batch")
    return batches.agg(array_sort(collect_list(row)).alias("rows")).select(
        "padded_length",
        "batch",
        col("rows.doc_id").alias("doc_ids"),
        col("rows.n_tokens").alias("lengths"),
        unhex(array_join(transform("rows.ids", F.hex), "")).alias("token_ids"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents into sequences and assign each sequence a batch and slot."""
    return pack_sequences(read_corpus_table(spark, data_dir, "documents"), Tokenizer())


def find_optimal_bucket_bounds(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return up to `n_buckets` padded lengths that minimise padding for a sorted histogram."""
    if len(lengths) <= n_buckets:
        return lengths.tolist()
    cum_counts = np.cumsum(counts)
    # `cost[j]` is the minimum padded token count for lengths up to index j with the buckets so far.
    cost, backpointers = lengths * cum_counts, []
    for n_used in range(1, n_buckets):
        next_cost = cost.copy()
        best_splits = np.zeros(len(lengths), np.int64)
        # The optimal split is non-decreasing in the bucket's bound, so divide and conquer applies.
        stack = [(n_used, len(lengths) - 1, n_used - 1, len(lengths) - 2)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                mid = (low + high) // 2
                splits = slice(min_split, min(max_split + 1, mid))
                split_costs = cost[splits] + lengths[mid] * (
                    cum_counts[mid] - cum_counts[splits]
                )
                best = min_split + int(split_costs.argmin())
                next_cost[mid], best_splits[mid] = split_costs[best - min_split], best
                stack += [
                    (low, mid - 1, min_split, best),
                    (mid + 1, high, best, max_split),
                ]
        cost = next_cost
        backpointers.append(best_splits)
    bound_indices = [len(lengths) - 1]
    for best_splits in reversed(backpointers):
        bound_indices.append(best_splits[bound_indices[-1]])
    return lengths[bound_indices[::-1]].tolist()


def _tokenize_to_sequences(
    batch: pa.RecordBatch, tokenizer: Tokenizer, max_length: int
) -> Columns:
    ids, offsets = tokenizer.encode(batch["text"])
    n_pieces = -(-np.diff(offsets) // max_length)
    row_indices = np.repeat(np.arange(len(batch)), n_pieces)
    pieces = concat_ranges(0, n_pieces)
    bounds = np.append(offsets[row_indices] + pieces * max_length, len(ids))
    doc_keys = {name: batch[name].take(row_indices) for name in ("row_hash", "doc_id")}
    return {
        **doc_keys,
        "piece": pieces,
        "n_tokens": np.diff(bounds),
        "token_ids": pack_binary(ids, bounds),
    }
