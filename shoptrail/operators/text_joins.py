"""Substring and fuzzy (edit distance <= 1) matching as equi-joins, for strings of any length."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    bit_xor,
    char_length,
    col,
    concat,
    contains,
    explode,
    left,
    levenshtein,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    xxhash64,
    zip_with,
)

from shoptrail.operators.joins import balanced_join
from shoptrail.operators.ranking import rank_all
from shoptrail.operators.reshape import filter_not_null
from shoptrail.sources.scratch import materialize


def find_contained_terms(
    texts: DataFrame, text: str, terms: DataFrame, term: str
) -> DataFrame:
    """Join each text to every non-empty term it contains as a literal substring, once per term.

    A text is compared only with terms whose first two characters occur in it.
    """
    characters = split(text, "")
    bigrams = zip_with(characters, F.slice(characters, 2, char_length(text)), _concat)
    ngrams = array_distinct(concat(characters, array_compact(bigrams)))
    candidates = balanced_join(
        texts.withColumn("opening", explode(ngrams)),
        terms.withColumn("opening", left(term, lit(2))),
        "opening",
    )
    return candidates.filter(contains(text, term)).drop("opening")


def find_best_fuzzy_match(
    words: DataFrame, targets: DataFrame, text: str, weight: str
) -> DataFrame:
    """Match each word to the `best` target within a Levenshtein distance of 1.

    `best` is a struct of the highest weight and its text; unmatched words are dropped. Two strings
    are within one edit if and only if they share a prefix and suffix around at most one character.
    Prefix and suffix hashes are the join keys, and only the best target per key is kept, so the
    cost is linear in string length and similar strings cause no join fan-out.
    """
    length = char_length(text)
    candidate_lengths = targets.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    )
    candidate_words = words.join(
        candidate_lengths.distinct(), length == col("length"), "left_semi"
    )
    candidate_words = materialize(candidate_words.withColumn("word_id", md5(text)))
    ranked_targets = materialize(rank_all(targets, [weight, text]))

    join_keys = ["before", "after"]
    target_keys = materialize(
        _build_edit_keys(ranked_targets, "rank", text)
        .groupBy(join_keys)
        .agg(F.min("rank"))
    )
    # A left join ensures that only the target keys, whose actual size is known, can be broadcast.
    word_keys = _build_edit_keys(
        candidate_words.select("word_id", text).distinct(), "word_id", text
    )
    matches = balanced_join(
        word_keys, target_keys.toDF(*join_keys, "rank"), join_keys, "left"
    )
    best_ranks = filter_not_null(
        matches.groupBy("word_id").agg(F.min("rank").alias("rank")), "rank"
    )
    target_lookup = ranked_targets.select("rank", struct(weight, text).alias("best"))
    best_matches = balanced_join(best_ranks, target_lookup, "rank")
    is_within_one_edit = levenshtein(text, col("best")[text], 1) >= 0
    return (
        candidate_words.join(best_matches, "word_id")
        .filter(is_within_one_edit)
        .select(*words.columns, "best")
    )


def _build_edit_keys(df: DataFrame, key: str, text: str) -> DataFrame:
    """Hash the prefix (`before`) and suffix (`after`) around each character and insertion point.

    Prefix hashes combine characters with their offset from the start of the string; suffix hashes
    use the offset from the end.
    """
    position = col("position")
    character = col("character")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    characters = array_append(array_remove(split(text, ""), ""), lit(None))
    chars_df = df.repartition(num_partitions, key).select(
        key, char_length(text), characters
    )
    chars_df = chars_df.toDF(key, "length", "characters").select(
        key, "length", posexplode("characters").alias("position", "character")
    )
    forward_hash = xxhash64(character, position)
    backward_hash = xxhash64(character, col("length") - position)
    key_window = Window.partitionBy(key)
    prefix_hash = (
        bit_xor(forward_hash)
        .over(key_window.orderBy(position))
        .bitwiseXOR(forward_hash)
    )
    suffix_hash = bit_xor(backward_hash).over(key_window.orderBy(position.desc()))
    hashes = chars_df.select(
        key,
        prefix_hash.alias("before"),
        suffix_hash.alias("rest"),
        backward_hash.alias("own"),
    )
    suffix_variants = array("rest", col("rest").bitwiseXOR(col("own")))
    return hashes.select(key, "before", explode(suffix_variants).alias("after"))


def _concat(first: Column, second: Column) -> Column:
    return concat(first, second)
