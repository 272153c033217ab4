"""Detect exact and approximate licence notices using n-gram matching and diagonal voting.

1. Each document's word n-gram hashes are joined to the positions of those n-grams in the templates.
2. Each hit votes for its *diagonal*: the word offset in the document where the template would start.
3. An insertion or deletion shifts later hits to an adjacent diagonal, so nearby diagonals are
   merged into bands. Bands with too few votes are filtered out.
4. Each candidate band is verified by aligning its words with the template's, in order.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lower-cased, and are
compared by 64-bit hashes.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    floor,
    inline,
    lag,
    lit,
    posexplode_outer,
    struct,
    udf,
)

from shoptrail.llm.arrays import to_list_array, sizes_to_offsets
from shoptrail.llm.batches import (
    ROW_KEY,
    Columns,
    map_text_features,
    row_key_columns,
    text_bytes,
)
from shoptrail.llm.notices import BASE_PHRASES, NOTICES, Template
from shoptrail.llm.tables import read_corpus_table
from shoptrail.llm.words import ALPHANUMERIC_TABLE, rolling_hashes, split_words
from shoptrail.operators.joins import balanced_join
from shoptrail.sources.scratch import materialize

GRAM_WORDS = 3
MAX_BROADCAST_GRAMS = 500_000

_SPANS_SCHEMA = "array<struct<first_word:long,n_words:long,similarity:double>>"


class _WordMatch(NamedTuple):
    """The positions of a matching word in the document (`word`) and the template (`place`)."""

    word: int
    place: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NOTICES,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and template `matches`, ordered by position.

    A match has a zero-based `first_word`, `n_words`, a `template` index, a `label` and a
    `similarity`: the number of matching words, in runs of at least `gram_words`, divided by the
    length of the template or the span, whichever is longer. Exact-match templates report every
    occurrence, including overlaps; other matches of the same template do not overlap.

    Null text has no words, and a template without words never matches. Matching depends only on
    the text, so null ids and duplicate rows are preserved and other columns are ignored. Empty
    input produces empty output.
    """
    ngram_index = _build_template_ngrams(templates, gram_words)
    sizes = sorted(set(ngram_index["size"].to_pylist()))
    template_ngrams = docs.sparkSession.createDataFrame(ngram_index)
    hashed = map_text_features(
        docs.select(*row_key_columns(), "doc_id", text_bytes()),
        partial(_hash_document_ngrams, sizes=sizes),
        "n_words long, grams array<long>",
    )
    doc_ngrams = hashed.select(*ROW_KEY, "doc_id", "n_words", posexplode_outer("grams"))
    doc_ngrams = doc_ngrams.withColumnRenamed("col", "gram")
    if len(ngram_index) <= MAX_BROADCAST_GRAMS:
        joined = doc_ngrams.join(broadcast(template_ngrams), "gram", "left")
    else:
        joined = balanced_join(doc_ngrams, template_ngrams, "gram", "left")

    # Also keep each document's first row so that the texts are read only once.
    is_first = coalesce("pos", lit(0)) == 0
    is_hit = col("template").isNotNull()
    filtered = materialize(joined.filter(is_first | is_hit).drop("gram"))
    doc_rows = filtered.filter(is_first & coalesce("first_of_gram", lit(True)))
    matches = _verify_candidates(_candidates(filtered.filter(is_hit)))
    result = balanced_join(
        doc_rows.select(*ROW_KEY, "doc_id", "n_words"), matches, ROW_KEY, "left"
    )
    return result.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's licence phrases and notices, scored by the highest similarity."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), [*BASE_PHRASES, *NOTICES]
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def _build_template_ngrams(templates: Sequence[Template], gram_words: int) -> pa.Table:
    """Build one row per template n-gram. A template shorter than `gram_words` is one n-gram."""
    if gram_words < 1 or not all(
        0 < template.similarity <= 1 for template in templates
    ):
        raise ValueError("gram_words must be positive and every similarity in (0, 1]")
    words = split_words(
        pa.array([t.text for t in templates], pa.string()), ALPHANUMERIC_TABLE
    )
    rows, seen = [], set()
    for template_id, hashes in enumerate(
        np.split(words.hashes(), words.offsets[1:])[:-1]
    ):
        label, _, similarity = templates[template_id]
        length = len(hashes)
        size = min(gram_words, len(hashes))
        ngrams = (
            rolling_hashes(hashes, size)[: length - size + 1].view(np.int64).tolist()
        )
        for pos, ngram in enumerate(ngrams):
            rows.append(
                (
                    ngram,
                    ngram not in seen,
                    template_id,
                    label,
                    length,
                    similarity,
                    pos,
                    size,
                )
            )
            seen.add(ngram)
    fields = {
        "gram": "int64",
        "first_of_gram": "bool",
        "template": "int64",
        "label": "string",
    }
    fields |= {"length": "int64", "least": "double", "place": "int64", "size": "int64"}
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields.items())))


def _hash_document_ngrams(texts: pa.Array, sizes: list[int]) -> Columns:
    """Hash the n-gram of each size at every word position, or use 0 if it overruns the text."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    ngrams = np.zeros(words.offsets[-1] * len(sizes), np.uint64)
    offsets = sizes_to_offsets(words.counts * len(sizes))
    for size_index, size in enumerate(sizes):
        starts, bounds = words.gram_starts(size)
        shifts = offsets[:-1] + size_index * words.counts - words.offsets[:-1]
        ngrams[starts + np.repeat(shifts, np.diff(bounds))] = rolling_hashes(
            hashes, size
        )[starts]
    return {
        "n_words": words.counts,
        "grams": to_list_array(ngrams.view(np.int64), offsets),
    }


def _candidates(hits: DataFrame) -> DataFrame:
    """Return the bands of nearby diagonals with enough votes to reach the similarity threshold."""
    keys = [*ROW_KEY, "template", "label", "length", "least", "size"]
    diagonal = col("pos") % col("n_words") - col("place")
    template_positions = collect_set("place").alias("places")
    votes = hits.groupBy(*keys, diagonal.alias("diagonal")).agg(template_positions)
    window = Window.partitionBy(*ROW_KEY, "template").orderBy("diagonal")
    max_gap = floor(col("length") * (1 / col("least") - 1) + 1e-9)
    is_new_band = col("diagonal") - lag("diagonal").over(window) > max_gap
    return (
        votes.repartition(*ROW_KEY)
        .withColumn("is_apart", is_new_band)
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy(*keys, "band")
        .agg(
            F.sum(F.size("places")).alias("votes"),
            collect_list(struct("diagonal", "places")).alias("diagonals"),
        )
        .filter("votes * size / length >= least")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    align_udf = udf(
        lambda *band: list(_find_aligned_spans(*band)), _SPANS_SCHEMA, useArrow=True
    )
    spans = candidates.select(
        "*", inline(align_udf("diagonals", "size", "length", "least"))
    )
    match = struct("first_word", "n_words", "template", "label", "similarity")
    return spans.groupBy(ROW_KEY).agg(array_sort(collect_list(match)).alias("matches"))


def _find_aligned_spans(
    diagonals: list, size: int, length: int, least: float
) -> Iterator[tuple[int, int, float]]:
    """Yield a band's non-overlapping spans with similarity >= `least`, from left to right."""
    word_matches = {
        _WordMatch(int(diagonal + template_pos + step), int(template_pos + step))
        for diagonal, template_positions in diagonals
        for template_pos in template_positions
        for step in range(size)
    }
    pairs = sorted(word_matches, key=lambda pair: (pair.word, -pair.place))
    prev_end = 0
    doc_positions = [pair.word for pair in pairs]
    for start in sorted(
        {pair.word for pair in pairs if (length - pair.place) / length >= least}
    ):
        if start >= prev_end:
            stop = start + length / least + 1
            span_pairs = pairs[
                bisect_left(doc_positions, start) : bisect_left(doc_positions, stop)
            ]
            similarity, n_words = _find_best_alignment(span_pairs, length)
            if similarity >= least:
                yield start, n_words, similarity
                prev_end = start + n_words


def _find_best_alignment(pairs: list[_WordMatch], length: int) -> tuple[float, int]:
    """Return the similarity and length of the shortest best-scoring span from the first word."""
    tails, best = [], (0.0, 0)
    for doc_pos, template_pos in pairs:
        # Longest increasing subsequence: `tails[n]` is the smallest template position that ends
        # an in-order match of n + 1 words.
        index = bisect_left(tails, template_pos)
        tails[index : index + 1] = [template_pos]
        n_words = doc_pos - pairs[0].word + 1
        if (similarity := len(tails) / max(length, n_words)) > best[0]:
            best = similarity, n_words
    return best
