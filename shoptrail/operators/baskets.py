"""Exact market basket analysis for any basket size: top co-occurring items and frequent itemsets.

Generating all item pairs is quadratic in basket size, so it is only done for baskets of at most
`PAIRING_LIMIT` items, which bounds the work per row. Larger baskets are still counted exactly, but
are only scanned where they can affect the result.

Both operators expect distinct (`basket`, `item`) rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.numbers import zero_if_null
from shoptrail.operators.joins import balanced_join, tiled_join
from shoptrail.operators.ordered import slice_by_range, with_running_sums
from shoptrail.operators.ranking import top_k, top_k_per_group
from shoptrail.operators.reshape import filter_not_null
from shoptrail.operators.similarity import fingerprint, overlap_upper_bound
from shoptrail.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

PAIRING_LIMIT = 200

# The scan depth in the large baskets grows by this factor on each iteration.
SCAN_GROWTH_FACTOR = 8

# Number of largest ("giant") baskets tracked in a bitmask, so their overlap needs no join to count.
GIANTS = 64


def top_k_cooccurring_items(
    basket_items: DataFrame, k: int, min_shared: int, pairing_limit: int = PAIRING_LIMIT
) -> DataFrame:
    """Return each `item`'s top `k` `partner`s by `shared` basket count, then name, with `rank`."""
    frequent, has_large = _filter_frequent_items(
        basket_items, min_shared, pairing_limit
    )
    small_baskets = frequent.filter(col("size") <= pairing_limit).select(
        "basket", "item"
    )
    pairs = (
        small_baskets.join(small_baskets.withColumnRenamed("item", "partner"), "basket")
        .filter(col("item") != col("partner"))
        .groupBy("item", "partner")
        .agg(count("*").alias("shared"))
    )
    if not has_large:
        return _keep_top_partners(pairs, k, min_shared)
    large_baskets = frequent.filter(col("size") > pairing_limit)
    return _search_large_baskets(large_baskets, materialize(pairs), k, min_shared)


def find_frequent_itemsets(
    basket_items: DataFrame,
    max_size: int,
    min_support: int,
    pairing_limit: int = PAIRING_LIMIT,
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` `items` found in at least `min_support` `baskets`.

    Itemsets are extended one item at a time, least frequent item first: two frequent itemsets that
    differ only in their last item are merged in the baskets that contain both.
    """
    frequent, has_large = _filter_frequent_items(
        basket_items, min_support, pairing_limit
    )
    itemsets = frequent.withColumn("prefix", F.slice(array("item"), 1, 0))
    levels = []
    for size in range(2, max_size + 1):
        if has_large:
            candidates = _extend_itemsets_skew_aware(
                itemsets, min_support - 1, pairing_limit
            )
        else:
            candidates = _extend_itemsets(itemsets, itemsets)
        if size < max_size:
            candidates = materialize(candidates)
        support_counts = candidates.groupBy("item", "prefix").agg(
            count("*").alias("baskets")
        )
        levels.append(materialize(support_counts.filter(col("baskets") >= min_support)))
        if size < max_size:
            itemsets = materialize(
                balanced_join(candidates, levels[-1], ["item", "prefix"], "left_semi")
            )
    items = sort_array(array_append("prefix", col("item")))
    return reduce(DataFrame.union, levels).select(items.alias("items"), "baskets")


def _filter_frequent_items(
    basket_items: DataFrame, min_support: int, pairing_limit: int
) -> tuple[DataFrame, bool]:
    """Keep items found in at least `min_support` baskets.

    Returns the rows, with item `frequency` and post-filter basket `size` added, and whether any
    basket still exceeds `pairing_limit`.
    """
    frequencies = basket_items.groupBy("item").agg(count("*").alias("frequency"))
    frequent = balanced_join(
        basket_items, frequencies.filter(col("frequency") >= min_support), "item"
    )
    sizes = frequent.groupBy("basket").agg(count("*").alias("size"))
    with_sizes, metrics = materialize_with_metrics(
        balanced_join(frequent, sizes, "basket"),
        large=count_if(col("size") > pairing_limit),
    )
    return with_sizes, metrics["large"] > 0


def _keep_top_partners(pairs: DataFrame, k: int, min_shared: int) -> DataFrame:
    partners = pairs.filter(col("shared") >= min_shared)
    return top_k_per_group(partners, ["item"], k, ["shared", "partner"])


def _search_large_baskets(
    large_baskets: DataFrame, pairs: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Add large-basket counts to the small-basket `pairs`, and find large-basket-only partners.

    Items in exactly the same large baskets form an equivalence class (the `twins` column) and have
    the same partners there. So only the greatest item of each class needs a search, and only its
    top `k + 1` items can be returned by one.
    """
    largest = top_k(
        large_baskets.select("basket", "size").distinct(), GIANTS, ["size", "basket"]
    )
    bits = broadcast(largest.selectExpr("basket", "shiftleft(1L, rank) AS bit"))
    with_bits = materialize(
        large_baskets.select("basket", "item").join(bits, "basket", "left")
    )
    large_baskets = with_bits.drop("bit")
    non_giant_baskets = materialize(with_bits.filter(isnull("bit")).drop("bit"))
    digests = (bit_xor(xxhash64(lit(seed), "basket")) for seed in (1, 2))
    item_fingerprint = struct(
        count("*").alias("size"),
        zero_if_null(bit_or("bit")).alias("giants"),
        fingerprint(when(isnull("bit"), col("basket"))).alias("lesser"),
    )
    class_key = concat_ws(" ", *digests).alias("twins")
    items = materialize(
        with_bits.groupBy("item").agg(item_fingerprint.alias("print"), class_key)
    )
    fingerprints = items.select("item", "print")
    enriched = balanced_join(pairs, fingerprints, "item")
    enriched = balanced_join(
        enriched, fingerprints.toDF("partner", "partner_print"), "partner"
    )
    pair_totals = pairs.union(
        _count_shared_baskets(
            enriched.filter(_overlap_upper_bound() > 0), non_giant_baskets
        )
    )
    pair_totals = pair_totals.groupBy("item", "partner").agg(
        F.sum("shared").alias("shared")
    )

    frequent = items.filter(col("print.size") >= min_shared)
    candidates = materialize(top_k_per_group(frequent, ["twins"], k + 1, ["item"]))
    representatives = candidates.filter(col("rank") == 1)
    top_partners = _threshold_search(
        large_baskets, non_giant_baskets, candidates, k, min_shared
    )
    with_class = top_partners.join(representatives.select("item", "twins"), "item")
    class_partners = with_class.select("twins", "partner", "shared")
    class_partners = class_partners.union(
        representatives.select("twins", "item", "print.size")
    )
    expanded = balanced_join(items, class_partners, "twins").filter(
        col("item") != col("partner")
    )
    grouped = pair_totals.union(expanded.select(pair_totals.columns)).groupBy(
        "item", "partner"
    )
    return _keep_top_partners(
        grouped.agg(F.max("shared").alias("shared")), k, min_shared
    )


def _count_shared_giant_baskets() -> Column:
    return bit_count(col("print.giants").bitwiseAND(col("partner_print.giants")))


def _lesser_overlap_upper_bound() -> Column:
    return overlap_upper_bound(col("print.lesser"), col("partner_print.lesser"))


def _overlap_upper_bound() -> Column:
    return _count_shared_giant_baskets() + _lesser_overlap_upper_bound()


def _threshold_search(
    large_baskets: DataFrame,
    non_giant_baskets: DataFrame,
    candidates: DataFrame,
    k: int,
    min_shared: int,
) -> DataFrame:
    """Find each class representative's top large-basket partners with Fagin's threshold algorithm.

    Each item's large baskets are scanned in descending name order, in growing batches, until no
    unseen partner can beat its threshold (`bar`), the current `k`-th partner. Only the few scanned
    partners whose fingerprint upper bound exceeds the threshold are shuffled and counted.
    """
    partner_fingerprints = candidates.selectExpr(
        "item AS partner", "print AS partner_print"
    )
    ranked = _with_depth(
        balanced_join(
            large_baskets.toDF("basket", "partner"), partner_fingerprints, "partner"
        )
    )
    top_partners = large_baskets.limit(0).selectExpr(
        "item", "item AS partner", "0L AS shared", "0 AS rank"
    )
    active_items = candidates.filter(col("rank") == 1).select("item", "print")
    depth = 0
    while True:
        frontier = ranked.filter(col("depth") == depth + 1)
        upper_bounds = _compute_partner_upper_bounds(
            balanced_join(large_baskets, active_items, "item"), frontier
        )
        thresholds = top_partners.filter(col("rank") == k).selectExpr(
            "item", "struct(shared, partner) AS bar"
        )
        improvable = upper_bounds.join(thresholds, "item", "left").filter(
            _exceeds_threshold(col("shared"), min_shared)
        )
        active_items, num_active = materialize_with_count(
            improvable.select("item", "print", "bar")
        )
        if not num_active:
            return top_partners
        next_depth = SCAN_GROWTH_FACTOR * max(depth, k)
        batch = ranked.filter(col("depth").between(depth + 1, next_depth))
        pairs = _generate_candidate_pairs(
            balanced_join(large_baskets, active_items, "item"), batch
        )
        pair_counts = _count_shared_baskets(
            pairs.filter(_exceeds_threshold(_overlap_upper_bound(), min_shared)),
            non_giant_baskets,
        )
        merged = top_partners.drop("rank").union(pair_counts)
        merged = merged.groupBy("item", "partner").agg(F.max("shared").alias("shared"))
        top_partners = materialize(_keep_top_partners(merged, k, min_shared))
        depth = next_depth


def _with_depth(partners: DataFrame) -> DataFrame:
    """Add `depth`, each partner's row number within its basket in descending name order."""
    order = [desc("partner")]
    sliced = slice_by_range(partners, ["basket", *order])
    return materialize(with_running_sums(sliced, ["basket"], order, depth=lit(1)))


def _compute_partner_upper_bounds(
    active_rows: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Compute an upper bound on each item's best unseen partner.

    At best, it is in every basket not yet fully scanned and has the smallest name on the frontier.
    """
    unfinished = balanced_join(active_rows, frontier, "basket").groupBy("item", "print")
    return unfinished.agg(count("*").alias("shared"), F.min("partner").alias("partner"))


def _exceeds_threshold(shared: Column, min_shared: int) -> Column:
    sort_key = struct(shared.alias("shared"), "partner")
    return (shared >= min_shared) & (col("bar").isNull() | (sort_key > col("bar")))


def _generate_candidate_pairs(active_rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Pair each active item in a basket with every partner in that basket's next batch."""
    counts = active_rows.groupBy("basket").count()
    sides = (balanced_join(side, counts, "basket") for side in (active_rows, batch))
    pairs = tiled_join(*sides, on=["basket"], size="count", spread_by="item")
    return pairs.filter(col("item") != col("partner"))


def _count_shared_baskets(pairs: DataFrame, non_giant_baskets: DataFrame) -> DataFrame:
    """Count each pair's shared large baskets, looking up non-giant baskets by the rarer item."""
    item, partner = col("item"), col("partner")
    item_is_rarer = col("print.lesser.size") <= col("partner_print.lesser.size")
    rarer = when(item_is_rarer, item).otherwise(partner)
    giant_counts = materialize(
        pairs.select(
            item,
            partner,
            _count_shared_giant_baskets().alias("shared"),
            when(_lesser_overlap_upper_bound() > 0, rarer).alias("rare"),
        ).distinct()
    )
    common = when(col("rare") == item, partner).otherwise(item)
    candidates = filter_not_null(giant_counts, "rare").withColumns(
        {"common": common, "shared": lit(1)}
    )
    with_rare = balanced_join(
        candidates, non_giant_baskets.toDF("basket", "rare"), "rare"
    )
    with_both = balanced_join(
        with_rare, non_giant_baskets.toDF("basket", "common"), ["common", "basket"]
    )
    partial_counts = giant_counts.unionByName(with_both.select(giant_counts.columns))
    return partial_counts.groupBy("item", "partner").agg(
        F.sum("shared").alias("shared")
    )


def _extend_itemsets(base_itemsets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Extend each base itemset with the later-ordered items that share its basket and prefix."""
    pairs = tiled_join(
        base_itemsets,
        _rename_as_next_item(itemsets),
        ["basket", "prefix"],
        size="size",
        spread_by="item",
    )
    is_rarer = col("frequency") < col("next_frequency")
    wins_tie = (col("frequency") == col("next_frequency")) & (col("item") < col("next"))
    return _to_next_level_members(pairs.filter(is_rarer | wins_tie))


def _extend_itemsets_skew_aware(
    itemsets: DataFrame, max_deferred: int, pairing_limit: int
) -> DataFrame:
    """Like `_extend_itemsets`, but skip candidate generation in each itemset's largest baskets.

    Up to `max_deferred` large baskets per itemset only verify candidates from its other baskets.
    They are too few to reach minimum support on their own, so no frequent itemset is missed.
    """
    itemset_key = ["item", "prefix"]
    large_baskets = itemsets.filter(col("size") > pairing_limit)
    deferred = materialize(
        top_k_per_group(
            large_baskets, itemset_key, max_deferred, ["size", "basket"]
        ).drop("rank")
    )
    active = materialize(itemsets.join(deferred, ["basket", *itemset_key], "left_anti"))
    active_baskets = balanced_join(
        itemsets, active.select("basket").distinct(), "basket", "left_semi"
    )
    extended = materialize(_extend_itemsets(active, active_baskets))
    candidates = extended.select(
        element_at("prefix", -1).alias("item"),
        F.slice("prefix", 1, F.size("prefix") - 1).alias("prefix"),
        col("item").alias("next"),
    )
    to_verify = balanced_join(deferred, candidates.distinct(), itemset_key)
    verified = to_verify.join(
        _rename_as_next_item(large_baskets), ["basket", "size", "prefix", "next"]
    )
    return extended.union(_to_next_level_members(verified))


def _rename_as_next_item(itemsets: DataFrame) -> DataFrame:
    return itemsets.withColumnsRenamed({"item": "next", "frequency": "next_frequency"})


def _to_next_level_members(pairs: DataFrame) -> DataFrame:
    """Convert (itemset, `next` item) pairs into the itemset rows of the next level."""
    return pairs.select(
        "basket",
        "size",
        array_append("prefix", col("item")).alias("prefix"),
        col("next").alias("item"),
        col("next_frequency").alias("frequency"),
    )
