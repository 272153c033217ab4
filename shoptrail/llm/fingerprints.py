"""I-Match fingerprints, implemented with built-in Spark functions only.

A text's signature is the hash of its sorted distinct terms that are neither common nor rare
(Chowdhury et al., 2002). Changing a single term changes it, so extra signatures are computed over
random subsets of that lexicon (Kołcz et al., 2004). Here the subsets are disjoint and decrease in
size: a changed term affects only one, and texts of any length have some with just a few terms.

The IDF band can exclude most of a text: a large cluster of near duplicates makes all its shared
terms common, leaving only the terms that differ in the band. Such a text also uses a secondary
lexicon of out-of-band terms. These have separate subsets, so the in-band subset signatures are the
same whether or not a text uses the secondary lexicon.

A fingerprint is the primary signature followed by one signature for each subset the text has a term
in, joined by dots. Each signature starts with two hexadecimal digits that identify its subset.
Terms are lowercased runs of letters, marks and digits.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.functions import ColumnOrName
from shoptrail.operators.joins import balanced_join
from shoptrail.sources.scratch import materialize_with_count

# Bounds on inverse document frequency, log(N / df), normalized by its maximum, log(N).
IDF_BAND = (0.2, 0.8)
NUM_SUBSETS = 64
MAX_SUBSET_SIZE_RATIO = 200

# With fewer lexicon terms, the primary signatures of unrelated texts could collide.
MIN_TERMS = 5
MAX_BROADCAST_TERMS = 2_000_000

_SUBSET_SHIFT = 56
_FIRST_SECONDARY, _LAST_SECONDARY = 0x80, 0xFE


@dataclass(frozen=True)
class Lexicon:
    """The in-band and common terms of a corpus.

    `known` has `size` rows with columns `term` (a hash), `code` and `is_common`. A code's most
    significant byte is the term's subset id. Any term can be encoded from `subsets` and `seed`.
    """

    known: DataFrame
    size: int
    subsets: int
    seed: int

    @property
    def terms(self) -> DataFrame:
        """The `term` and `code` of each in-band term."""
        return self.known.filter(~col("is_common")).drop("is_common")


def learn_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    n_subsets: int = NUM_SUBSETS,
    seed: int = 0,
) -> Lexicon:
    """Find the in-band and common terms and assign them to random subsets.

    Every row counts toward document frequency, including duplicates.
    """
    if not 0 < n_subsets <= 128:
        raise ValueError("there can be 1 to 128 subsets")
    n_docs = docs.count()
    terms = docs.select(explode(_extract_terms()).alias("word")).select(
        xxhash64("word").alias("term")
    )
    doc_freqs = (
        terms.groupBy("term")
        .count()
        .filter(col("count") >= n_docs ** (1 - idf_band[1]))
    )
    is_common = col("count") > n_docs ** (1 - idf_band[0])
    code = _encode_term(col("term"), is_common, n_subsets, seed)
    known_terms = doc_freqs.select(
        "term", code.alias("code"), is_common.alias("is_common")
    )
    return Lexicon(*materialize_with_count(known_terms), n_subsets, seed)


def fingerprint_texts(docs: DataFrame, lexicon: Lexicon, *kept: str) -> DataFrame:
    """Return each document's `doc_id`, the `kept` columns and the `fingerprint` of its `text`.

    Texts with the same terms have equal fingerprints, and null text is treated as empty. Only texts
    with no terms fall back to a hash of the raw text. Null ids are preserved, and rows are
    deduplicated on `doc_id`, `text` and the `kept` columns. Other columns are ignored, and empty
    input produces empty output.
    """
    text = coalesce("text", lit("")).alias("text")
    rows = docs.select("doc_id", struct("doc_id", *kept).alias("row"), text)

    def encode_and_sort(terms: Column, is_secondary: bool) -> Column:
        def encode(term: Column) -> Column:
            return _encode_term(term, lit(is_secondary), lexicon.subsets, lexicon.seed)

        return sort_array(transform(terms, encode))

    secondary_codes = encode_and_sort(_select_secondary_terms(), is_secondary=True)
    encoded_docs = (
        _terms_by_frequency(rows, lexicon)
        .withColumn("in_band", encode_and_sort(col("in_band"), is_secondary=False))
        .withColumn("codes", concat("in_band", secondary_codes))
    )
    return encoded_docs.select(
        inline("rows"), _build_fingerprint(col("codes")).alias("fingerprint")
    )


def primary_signature(fingerprint: ColumnOrName) -> Column:
    """Extract the primary signature, a grouping key for texts with the same lexicon terms."""
    return substring_index(fingerprint, ".", 1)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching signatures over the subset ids in either fingerprint."""
    left_sigs = split(left, r"\.")
    right_sigs = split(right, r"\.")
    subset_ids = transform(
        concat(left_sigs, right_sigs), lambda sig: substring(sig, 1, 2)
    )
    return F.size(array_intersect(left_sigs, right_sigs)) / F.size(
        array_distinct(subset_ids)
    )


def _extract_terms() -> Column:
    return array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _terms_by_frequency(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Split the terms of each distinct (id, text) into `in_band`, `common` and `rare` arrays.

    The result also includes the source `rows` and the full-text hash, `whole`.

    Collecting terms after the lexicon join makes Spark sort a wide row per term. To limit that,
    only out-of-band terms are collected. They are then subtracted from the full term array, which
    is attached to the first term's row.
    """
    hashed = rows.select(
        "doc_id",
        xxhash64("text").alias("whole"),
        "row",
        transform(_extract_terms(), lambda word: xxhash64(word)).alias("terms"),
    )
    # arrays_zip pads shorter arrays with nulls, so a text with no terms still produces a row.
    entries = inline(arrays_zip("terms", array("row"), array("terms")))
    terms = hashed.select("doc_id", "whole", entries.alias("term", "row", "terms"))
    known_terms = lexicon.known.select("term", "is_common")
    is_common = col("is_common")
    is_rare = col("is_common").isNull()

    def collect_terms(condition: Column) -> Column:
        return collect_set(when(condition, col("term")))

    common = collect_terms(is_common)
    rare = collect_terms(is_rare)
    if lexicon.size <= MAX_BROADCAST_TERMS:
        joined = terms.join(broadcast(known_terms), "term", "left")
        term_rows = joined.filter(is_common | is_rare | col("row").isNotNull())
        in_band = array_except(flatten(collect_set("terms")), concat(common, rare))
    else:
        # A shuffle join would shuffle the array twice, which costs more than collecting every term.
        term_rows = balanced_join(terms.drop("terms"), known_terms, "term", "left")
        in_band = collect_terms(~is_common)
    return term_rows.groupBy("whole", "doc_id").agg(
        collect_set("row").alias("rows"),
        in_band.alias("in_band"),
        common.alias("common"),
        rare.alias("rare"),
    )


def _encode_term(
    term: Column, is_secondary: Column, n_subsets: int, seed: int
) -> Column:
    uniform = shiftrightunsigned(xxhash64(term, lit(seed)), 11) / 2**53
    exp_sample = -log1p(-uniform * (1 - 1 / MAX_SUBSET_SIZE_RATIO)) / math.log(
        MAX_SUBSET_SIZE_RATIO
    )
    primary = least(floor(exp_sample * n_subsets), lit(n_subsets - 1))
    secondary = least(primary + _FIRST_SECONDARY, lit(_LAST_SECONDARY))
    subset_bits = shiftleft(
        when(is_secondary, secondary).otherwise(primary), _SUBSET_SHIFT
    )
    return subset_bits + shiftrightunsigned(term, 64 - _SUBSET_SHIFT)


def _select_secondary_terms() -> Column:
    """Select the out-of-band terms to include: common terms first, then rare terms.

    Stop once the running term count, including in-band terms, reaches both `MIN_TERMS` and the size
    of the next tier.
    """

    def has_enough_terms(n_terms: Column, next_tier: str) -> Column:
        return n_terms >= greatest(lit(MIN_TERMS), F.size(next_tier))

    return (
        when(has_enough_terms(F.size("in_band"), "common"), array())
        .when(
            has_enough_terms(F.size("in_band") + F.size("common"), "rare"),
            col("common"),
        )
        .otherwise(concat("common", "rare"))
    )


def _build_fingerprint(codes: Column) -> Column:
    """Build the fingerprint string from term codes.

    Codes must be sorted within each lexicon so that each subset forms a contiguous run.
    """

    def get_subset_id(code: Column) -> Column:
        return shiftrightunsigned(code, _SUBSET_SHIFT)

    def mark_run_start(code: Column, index: Column) -> Column:
        return when(
            ~get_subset_id(code).eqNullSafe(get_subset_id(get(codes, index - 1))), index
        )

    def build_signature(start: Column, end: Column) -> Column:
        run = F.slice(codes, start + 1, coalesce(end, F.size(codes)) - start)
        prefixed_hash = shiftleft(get_subset_id(get(codes, start)), 32) + pmod(
            xxhash64(run), lit(2**32)
        )
        return lpad(F.hex(prefixed_hash), 10, "0")

    starts = array_compact(transform(codes, mark_run_start))
    subset_sigs = zip_with(starts, F.slice(starts, 2, F.size(codes)), build_signature)
    primary_hash = (
        when(F.size("in_band") >= MIN_TERMS, xxhash64("in_band"))
        .when(F.size(codes) > 0, xxhash64(codes))
        .otherwise(col("whole"))
    )
    return lower(
        concat_ws(
            ".", concat(lit("ff"), lpad(F.hex(primary_hash), 16, "0")), subset_sigs
        )
    )
