"""Exact all-pairs Jaccard similarity join using prefix filtering.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Each set's
members are sorted by ascending frequency. Two sets can only be similar if they share a member with
a long enough suffix in both lists, so only these prefix members generate candidate pairs. A member
that occurs in nearly every set sorts last and generates no candidates, whereas MinHash would put
all those sets into one bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from shoptrail.functions import ColumnOrName
from shoptrail.operators.joins import balanced_join, tiled_join
from shoptrail.operators.ordered import slice_by_range, with_running_sums
from shoptrail.sources.scratch import materialize

# A pair is fully verified only if it has a prefix match for every this many required shared members.
_SHARED_PER_MEETING = 5


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return pairs `a` < `b` that meet `threshold`, with their `shared` count and `similarity`.

    Expects two columns of distinct (set, member) rows. Sets with fewer than `min_size` members
    are ignored.
    """
    members = materialize(members.toDF("set", "member"))
    fingerprints = (
        members.groupBy("set")
        .agg(fingerprint("member").alias("print"))
        .select("set", "print.*")
    )
    frequencies = members.groupBy("member").agg(count("*").alias("frequency"))
    eligible_members = balanced_join(
        members, fingerprints.filter(col("size") >= min_size), "set"
    )
    reverse_order = [desc("frequency"), desc("member")]
    sliced_df = slice_by_range(
        balanced_join(eligible_members, frequencies, "member"), ["set", *reverse_order]
    )
    ranked_members = with_running_sums(
        sliced_df, ["set"], reverse_order, remaining=lit(1)
    )

    candidates = _candidates(ranked_members, threshold)
    smaller_members = balanced_join(
        candidates, members.toDF("smaller", "member"), "smaller"
    )
    shared_members = balanced_join(
        smaller_members, members.toDF("larger", "member"), ["larger", "member"]
    )
    return (
        shared_members.groupBy("smaller", "larger", "sizes")
        .agg(count("*").alias("shared"))
        .select(
            least("smaller", "larger").alias("a"),
            greatest("smaller", "larger").alias("b"),
            "shared",
            _jaccard(col("shared"), col("sizes")).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def fingerprint(member: ColumnOrName) -> Column:
    """Aggregate a set into its `size` and `bits`, a 64-bit bitmap with each member hashed to a bit."""
    member_bit = call_function("shiftleft", lit(1).cast("long"), F.hash(member))
    bitmap = bit_or(when(isnotnull(member), member_bit).otherwise(0))
    return struct(count(member).alias("size"), bitmap.alias("bits"))


def overlap_upper_bound(x: Column, y: Column) -> Column:
    """Return an upper bound on the intersection size of two sets, given their fingerprints.

    Each bit set in only one fingerprint implies at least one member missing from the other set.
    """

    def one_sided_bound(left: Column, right: Column) -> Column:
        return left["size"] - bit_count(
            left["bits"].bitwiseAND(bitwise_not(right["bits"]))
        )

    return least(one_sided_bound(x, y), one_sided_bound(y, x))


def _candidates(ranked_members: DataFrame, threshold: float) -> DataFrame:
    """Return the (`smaller`, `larger`) set pairs that pass the cheap upper-bound filters.

    Large sets share a few rare members by chance, so one prefix match is weak evidence. Of n shared
    members, the first n // 5 + 1 each have a suffix of at least 4n / 5 in both lists. A member's
    `reach` is the largest n for which it could be one of those, and a pair must match on them all.
    """
    size, reach = col("size"), col("reach")
    scaled_suffix_length = floor(
        col("remaining") * _SHARED_PER_MEETING / (_SHARED_PER_MEETING - 1)
    )
    ranked_members = ranked_members.withColumn(
        "reach", least(scaled_suffix_length, size)
    )
    entry = struct("size", "set", "bits", "reach")
    smaller_prefixes = ranked_members.filter(_jaccard(reach, 2 * size) >= threshold)
    larger_prefixes = ranked_members.filter(reach / size >= threshold)
    prefix_matches = tiled_join(
        larger_prefixes.select("member", "frequency", entry.alias("y")),
        smaller_prefixes.select("member", "frequency", entry.alias("x")),
        on=["member"],
        size="frequency",
        spread_by="y.set",
    )
    x, y = col("x"), col("y")
    sizes = x["size"] + y["size"]
    max_overlap = least(x["reach"], y["reach"], overlap_upper_bound(x, y))
    max_overlap_from_matches = least(
        col("count") * _SHARED_PER_MEETING - 1, col("sizes") / 2
    )
    return (
        prefix_matches.filter((x < y) & (_jaccard(max_overlap, sizes) >= threshold))
        .groupBy(
            x["set"].alias("smaller"), y["set"].alias("larger"), sizes.alias("sizes")
        )
        .count()
        .filter(_jaccard(max_overlap_from_matches, col("sizes")) >= threshold)
        .drop("count")
    )


def _jaccard(overlap: Column, sizes: Column) -> Column:
    return overlap / (sizes - overlap)
