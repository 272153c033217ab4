"""Exact Jaccard self-join on word shingles, using T-occurrence search on a sharded inverted index.

1. Count all shingles. Drop those that occur once, since they cannot contribute to an overlap, and
   prune documents that have too many of them to reach the threshold.
2. Deduplicate identical sets so that only one representative is searched.
3. Apply prefix filtering: with shingles ordered rarest first, two similar sets must share a shingle
   in their prefixes. Each shingle belongs to the shard of the first document that contains it, and
   each set is sent to the shards of its prefix. This co-locates near duplicates in a few shards.
4. Split shards into blocks of bounded size. Each task indexes a tile of one or two blocks and
   queries that index with its own sets using DivideSkip.

Words are split on ASCII whitespace, with A-Z lowercased; shingles are compared by 64-bit hash. A
text shorter than the shingle size forms a single shingle. A null text or one with no words has no
shingles and never matches. Every row is counted, so repeated rows are duplicates. Edges connect
ids: rows with a null `doc_id` never match, and different sets with the same minimum id are treated
as connected. Columns other than `doc_id` and `text` are ignored. Empty input produces empty output.
"""

from collections import deque
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.numbers import total
from shoptrail.llm.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_struct_list_array,
    unpack_binary,
)
from shoptrail.llm.batches import (
    ROW_KEY,
    Columns,
    map_groups,
    row_key_columns,
    text_bytes,
)
from shoptrail.llm.divide_skip import InvertedIndex
from shoptrail.llm.filtering import exclude_rejected_rows
from shoptrail.llm.recurrence import RecurringKeys, map_recurring_keys
from shoptrail.llm.tables import read_corpus_table
from shoptrail.llm.words import (
    WHITESPACE_TABLE,
    hash_spans,
    rolling_hashes,
    split_words,
)
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import balanced_join
from shoptrail.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Approximate number of sets sampled from a large shard and searched in all of its blocks.
NUM_PIVOTS = 8

_TILE_KEYS = ["shard", "first_block", "second_block"]
_PROFILE_SCHEMA = "n_shingles long, set_id string, shingles binary, shards array<struct<shard:long,reach:long>>"
_MEMBER_COLUMNS = ["shard", "set_id", "n_shingles", "reach"]
_GROUPED_SCHEMA = (
    "shard long, set_id string, n_shingles long, reach long, block long, doc_id long, "
    "root long, group_size long"
)
_PAIRS_SCHEMA = "doc_id long, other_id long, overlap long, jaccard double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and search block size (in shingles)."""

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 200_000

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.block_shingles) < 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold in (0, 1]: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def jaccard_join(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matches as identical-set memberships and similar pairs of representatives.

    The first result has `doc_id`, `n_shingles` and `representative_id` for each row. The second has
    `doc_id` < `other_id`, their `overlap` and `jaccard`. It grows quadratically with cluster size;
    use `cluster_near_duplicates` when only the clusters are needed.
    """
    profiles, sets = _build_shingle_sets(docs, rule)
    members = _build_shard_members(sets, rule).withColumn("settled", lit(False))
    tiles = _with_shingles(_replicate_to_tiles(materialize(members), rule), sets)
    pairs = map_groups(
        tiles, _TILE_KEYS, partial(_find_tile_pairs, rule=rule), _PAIRS_SCHEMA
    ).distinct()
    set_labels = sets.select("set_id", col("doc_id").alias("representative_id"))
    return _label_rows(profiles, set_labels, "representative_id").drop(*ROW_KEY), pairs


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its cluster's minimum id)."""
    return _compute_clusters(docs, rule).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of the lowest-id document in each cluster, preserving all columns."""
    duplicates = _compute_clusters(docs, rule).filter(
        col("component_id") != col("doc_id")
    )
    return exclude_rejected_rows(docs, duplicates, once=True)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document in the corpus to its near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def _compute_clusters(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def build() -> DataFrame:
        profiles, sets = _build_shingle_sets(docs, rule)
        components = connected_components(_find_spanning_edges(sets, rule)).toDF(
            "doc_id", "least"
        )
        set_labels = sets.join(components, "doc_id", "left").select(
            "set_id", coalesce("least", "doc_id").alias("component_id")
        )
        return _label_rows(profiles, set_labels, "component_id")

    return materialize_with_cleanup(docs.sparkSession, build)


def _build_shingle_sets(
    docs: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a shingle profile for every row, and the distinct sets that could have a match."""
    profiles = materialize(
        map_recurring_keys(
            docs.select(*row_key_columns(), col("doc_id").cast("long"), text_bytes()),
            partial(shingle_hashes, size=rule.shingle_words),
            partial(_profile_documents, rule=rule),
            _PROFILE_SCHEMA,
            bytes_per_key=6,
            once_per_text=True,
        )
    )
    set_aggs = [
        first(name).alias(name) for name in ("n_shingles", "shingles", "shards")
    ]
    candidates = profiles.filter(col("set_id").isNotNull()).groupBy("set_id")
    return profiles, materialize(
        candidates.agg(F.min("doc_id").alias("doc_id"), *set_aggs)
    )


def _label_rows(
    profiles: DataFrame, set_labels: DataFrame, label_col: str
) -> DataFrame:
    """Join each row to its set's label. Pruned rows are labeled with their own id."""
    rows = profiles.select(*ROW_KEY, "doc_id", "n_shingles", "set_id")
    pruned = rows.filter(col("set_id").isNull()).withColumn(label_col, col("doc_id"))
    candidates = balanced_join(
        rows.filter(col("set_id").isNotNull()), set_labels, "set_id"
    )
    return pruned.unionByName(candidates).drop("set_id")


def _build_shard_members(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the sets in each shard that pass the size filter, with the shard's block count.

    A few are flagged as pivots (`is_scout`): a random sample, plus the set with the fewest rare
    shingles, which is the most likely to have matches.
    """
    members = sets.select("set_id", "n_shingles", inline("shards"))
    size_stats = members.groupBy("shard", "n_shingles").agg(
        count("*").alias("members"), F.max(struct("reach", "set_id")).alias("best")
    )
    shard_stats = size_stats.groupBy("shard").agg(
        F.sum("members").alias("members"),
        collect_list(struct(col("n_shingles").alias("size"), "best.reach")).alias(
            "offers"
        ),
        ceil(expr("sum(members * n_shingles)") / rule.block_shingles).alias("blocks"),
        expr("max(struct(best.reach / n_shingles, best)).best.set_id AS plainest"),
    )
    joined = balanced_join(members, shard_stats.filter("members > 1"), "shard")
    candidates = joined.filter(
        "exists(offers, o -> o.size <= reach AND o.reach >= n_shingles)"
    )
    is_sampled = pmod(xxhash64("shard", "set_id"), col("members")) < NUM_PIVOTS
    is_pivot = is_sampled | (col("set_id") == col("plainest"))
    return candidates.select(*_MEMBER_COLUMNS, "blocks", is_pivot.alias("is_scout"))


def _find_spanning_edges(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Find enough edges to connect every cluster without an all-pairs search of large ones.

    The first pass searches each block together with its shard's pivots. Edges between sets already
    connected to the same pivot are redundant, so only the remaining sets need to be compared with
    the shard's other blocks.
    """

    def find_components(members: DataFrame, group_keys: list[str]) -> DataFrame:
        group_fn = partial(_find_tile_components, rule=rule)
        return map_groups(
            _with_shingles(members, sets), group_keys, group_fn, _GROUPED_SCHEMA
        )

    members, metrics = materialize_with_metrics(
        _build_shard_members(sets, rule), divided=count_if(col("blocks") > 1)
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("is_scout"), all_blocks).otherwise(
        array(_assign_block("blocks"))
    )
    block_members = members.withColumn("settled", lit(False)).withColumn(
        "block", explode(block_ids)
    )
    block_components = materialize(find_components(block_members, ["shard", "block"]))
    if not metrics["divided"]:
        return block_components.select("doc_id", "root")

    split_shards = members.filter("blocks > 1").select("shard").distinct()
    split_members = materialize(
        _mark_settled_members(balanced_join(block_components, split_shards, "shard"))
    )
    return block_components.union(
        find_components(_replicate_to_tiles(split_members, rule), _TILE_KEYS)
    ).select("doc_id", "root")


def _mark_settled_members(components: DataFrame) -> DataFrame:
    """Deduplicate members, marking as `settled` those connected to their shard's hub.

    The hub is the set with the largest total component size across the shard's blocks.
    """
    component_keys = ["shard", "block", "root"]
    total_sizes = components.groupBy("shard", "set_id").agg(
        F.sum("group_size").alias("sets")
    )
    hubs = total_sizes.groupBy("shard").agg(
        expr("max(struct(sets, set_id)).set_id AS set_id")
    )
    hub_components = components.join(hubs, ["shard", "set_id"]).select(
        *component_keys, lit(True).alias("has_best")
    )
    marked = balanced_join(components, hub_components, component_keys, "left")
    return marked.groupBy(_MEMBER_COLUMNS).agg((count("has_best") > 0).alias("settled"))


def _replicate_to_tiles(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Assign members to blocks and replicate them to each block pair, unless both are `settled`."""
    is_settled = col("settled")
    block_counts = members.groupBy("shard").agg(
        ceil(total("n_shingles", ~is_settled) / rule.block_shingles).alias("n_open"),
        ceil(total("n_shingles", is_settled) / rule.block_shingles).alias("n_settled"),
    )
    block = when(is_settled, col("n_open") + _assign_block("n_settled")).otherwise(
        _assign_block("n_open")
    )
    n_tiles = col("n_open") + when(is_settled, 0).otherwise(col("n_settled"))
    return (
        balanced_join(members, block_counts.filter("n_open > 0"), "shard")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn("first_block", least("block", "partner"))
        .withColumn("second_block", greatest("block", "partner"))
        .select(*_TILE_KEYS, "block", "set_id", "n_shingles", "reach", "settled")
    )


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("set_id"), col(n_blocks_col))


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    return balanced_join(members, sets.select("set_id", "doc_id", "shingles"), "set_id")


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes of binary `texts`, including duplicates, and the count per text."""
    words = split_words(texts, WHITESPACE_TABLE)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    hashes = rolling_hashes(words.hashes(), size)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < size))
    starts = words.starts[words.offsets[short_rows]]
    ends = words.starts[words.offsets[short_rows + 1]]
    hashes[words.offsets[short_rows]] = hash_spans(words.data, starts, ends - starts)
    return mix64(hashes[concat_ranges(words.offsets[:-1], counts)]), counts


def _profile_documents(
    documents: pa.RecordBatch, found: RecurringKeys, rule: SimilarityConfig
) -> Columns:
    """Compute the recurring shingles and shards of each document that could have a match.

    The overlap of two sets is limited to their first shared shingle and those after it. A set's
    `reach` in a shard is the largest candidate size that can meet the threshold under that bound.
    """
    numerator, denominator = rule.ratio
    sizes = found.n_keys
    n_recurring = np.diff(found.offsets)
    min_overlap = np.maximum(-(-sizes * numerator // denominator), 1)
    has_id = documents["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    prefix_lengths = np.maximum(n_recurring - min_overlap + 1, 0) * has_id

    doc_idx = np.repeat(np.arange(len(sizes)), prefix_lengths)
    key_idx = concat_ranges(found.offsets[:-1], prefix_lengths)
    order = np.lexsort((found.leaders[key_idx], doc_idx))
    first_per_shard = order[
        find_run_offsets(doc_idx[order], found.leaders[key_idx[order]])[:-1]
    ]
    doc_idx = doc_idx[first_per_shard]
    key_idx = key_idx[first_per_shard]
    max_match_sizes = (found.offsets[doc_idx + 1] - key_idx) * (
        numerator + denominator
    ) // numerator - sizes[doc_idx]

    set_ids = [None] * len(sizes)
    shingles = [None] * len(sizes)
    row_keys = np.column_stack([documents[name] for name in ROW_KEY])
    for row in np.flatnonzero(prefix_lengths):
        shingles[row] = found.keys[
            found.offsets[row] : found.offsets[row + 1]
        ].tobytes()
        # A set with a unique shingle differs from all others, even if its recurring shingles match.
        salt = row_keys[row].tobytes() if n_recurring[row] < sizes[row] else b""
        set_ids[row] = blake2b(shingles[row], key=salt, digest_size=16).hexdigest()
    offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(sizes)))
    shards = to_struct_list_array(
        offsets, shard=found.leaders[key_idx], reach=max_match_sizes
    )
    return {
        "n_shingles": sizes,
        "set_id": set_ids,
        "shingles": shingles,
        "shards": shards,
    }


class _Tile:
    """The shingle sets of a single search task and their inverted index."""

    def __init__(self, members: pa.Table, rule: SimilarityConfig):
        self.ids, self.sizes, self.reach = (
            members[name].to_numpy() for name in ("doc_id", "n_shingles", "reach")
        )
        self._index = InvertedIndex(*unpack_binary(members["shingles"], np.uint64))
        self._ratio = rule.ratio

    def links(self, query: int, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and overlaps of the sets in `mask` that are similar to set `query`."""
        numerator, denominator = self._ratio
        eligible = (
            mask & (self.sizes <= self.reach[query]) & (self.reach >= self.sizes[query])
        )
        if not eligible.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        min_overlaps = -(
            -(self.sizes + self.sizes[query]) * numerator // (numerator + denominator)
        )
        candidates, overlaps = self._index.search(
            query, int(min_overlaps[eligible].min()), eligible
        )
        is_match = overlaps >= min_overlaps[candidates]
        return candidates[is_match], overlaps[is_match]


def _find_tile_components(members: pa.Table, rule: SimilarityConfig) -> Columns:
    """Label each set in a tile with the minimum id and size of its connected component.

    Uses breadth-first search, starting from the `settled` sets. Visited sets are excluded from
    later queries, so a dense component needs few index lookups.
    """
    tile = _Tile(members, rule)
    is_settled = members["settled"].to_numpy()
    unvisited = ~is_settled
    roots = tile.ids.copy()
    sizes = np.ones_like(tile.ids)

    def expand_component(component: list[int]) -> None:
        queue = deque(component)
        while queue and unvisited.any():
            neighbors = tile.links(queue.popleft(), unvisited)[0].tolist()
            unvisited[neighbors] = False
            queue += neighbors
            component += neighbors
        roots[component], sizes[component] = tile.ids[component].min(), len(component)

    if is_settled.any():
        expand_component(np.flatnonzero(is_settled).tolist())
    for start in np.argsort(-tile.reach).tolist():
        if unvisited[start]:
            unvisited[start] = False
            expand_component([start])
    passthrough_cols = {
        name: members[name] for name in (*_MEMBER_COLUMNS, "block", "doc_id")
    }
    return {**passthrough_cols, "root": roots, "group_size": sizes}


def _find_tile_pairs(members: pa.Table, rule: SimilarityConfig) -> Columns:
    """Find all similar pairs across a tile's two blocks, or within its single block."""
    tile = _Tile(members, rule)
    blocks = members["block"].to_numpy()
    first_block, second_block = (members[name][0].as_py() for name in _TILE_KEYS[1:])
    target_blocks = first_block + second_block - blocks
    results = [
        tile.links(
            query, (tile.ids > tile.ids[query]) & (blocks == target_blocks[query])
        )
        for query in range(len(blocks))
    ]
    queries = np.repeat(
        np.arange(len(results)), [len(matches) for matches, _ in results]
    )
    matches, overlaps = map(np.concatenate, zip(*results))
    return {
        "doc_id": tile.ids[queries],
        "other_id": tile.ids[matches],
        "overlap": overlaps,
        "jaccard": overlaps / (tile.sizes[queries] + tile.sizes[matches] - overlaps),
    }
