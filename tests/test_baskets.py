"""Test co-occurrence and similarity against brute force, with and without oversized baskets."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from shoptrail.operators.baskets import top_k_cooccurring_items, find_frequent_itemsets
from shoptrail.operators.similarity import _candidates, find_similar_sets
from tests.compare import assert_same_rows
from tests.made_up import make_df


def generate_baskets(seed: int, num_items: int, sizes: list[int]) -> list[list[str]]:
    rng = random.Random(seed)
    return [sorted(map(str, rng.sample(range(num_items), size))) for size in sizes]


def make_baskets_df(spark, baskets):
    rows = [
        (f"b{index}", item) for index, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, "basket string, item string", rows)


@pytest.mark.parametrize(("pairing_limit", "giants"), [(1000, 64), (6, 64), (6, 2)])
def test_top_k_cooccurring_items_match_brute_force(
    spark, monkeypatch, pairing_limit, giants
):
    monkeypatch.setattr("shoptrail.operators.baskets.GIANTS", giants)
    baskets = generate_baskets(1, 90, [1, 2, 4, 6] * 30 + [7, 20, 40, 45, 50, 70])
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in {item for item, _ in pair_counts}:
        cooccurrences = sorted(
            (n, b) for (a, b), n in pair_counts.items() if a == item and n >= 2
        )
        expected += [
            (item, b, n, rank) for rank, (n, b) in enumerate(cooccurrences[::-1][:3], 1)
        ]
    assert_same_rows(
        top_k_cooccurring_items(make_baskets_df(spark, baskets), 3, 2, pairing_limit),
        expected,
    )


def test_oversized_baskets_are_not_expanded_into_pairs(spark):
    all_items = [f"{n:05d}" for n in range(30_000)]
    top_items = top_k_cooccurring_items(make_baskets_df(spark, [all_items] * 2), 1, 2)
    actual = top_items.groupBy("partner", "shared").count()
    assert_same_rows(actual, [("29999", 2, 29_999), ("29998", 2, 1)])


@pytest.mark.parametrize("pairing_limit", [1000, 5])
def test_frequent_itemsets_match_brute_force(spark, pairing_limit):
    baskets = generate_baskets(2, 20, [1, 3, 5] * 20 + [9, 12, 15, 20])
    counts = Counter(
        s for basket in baskets for n in (2, 3, 4) for s in combinations(basket, n)
    )
    expected = [(list(items), count) for items, count in counts.items() if count >= 3]
    assert_same_rows(
        find_frequent_itemsets(make_baskets_df(spark, baskets), 4, 3, pairing_limit),
        expected,
    )


def test_two_oversized_baskets_only_add_support_to_existing_itemsets(spark):
    all_items = [f"{n:05d}" for n in range(30_000)]
    pairs = [all_items[n : n + 2] for n in range(0, len(all_items), 2)]
    actual = find_frequent_itemsets(
        make_baskets_df(spark, [all_items, all_items, *pairs]), 3, 3
    )
    assert_same_rows(actual, [(pair, 3) for pair in pairs])


def test_similar_sets_are_exact_when_all_sets_share_a_member(spark):
    baskets = generate_baskets(3, 30, [3, 4, 5, 6, 9] * 20) + generate_baskets(
        4, 200, [70, 100, 150] * 3
    )
    sets = {f"b{index}": {*members, "crawler"} for index, members in enumerate(baskets)}
    pairs = combinations(sorted(name for name in sets if len(sets[name]) >= 5), 2)
    sizes = ((a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs)
    expected = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in sizes
        if overlap / union >= 0.3
    ]
    assert any(similarity == 0.3 for *_, similarity in expected)
    assert_same_rows(
        find_similar_sets(make_baskets_df(spark, sets.values()), 0.3, 5), expected
    )


def test_large_sets_with_low_overlap_are_pruned_from_candidates(spark, monkeypatch):
    candidate_counts = []

    def spy_on_candidates(*args):
        candidates = _candidates(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr("shoptrail.operators.similarity._candidates", spy_on_candidates)
    sets = generate_baskets(5, 4_000, [390] * 30)
    set_at_threshold = [*sets[0][:180], *(f"own{n}" for n in range(210))]
    actual = find_similar_sets(
        make_baskets_df(spark, [*sets, set_at_threshold]), 0.3, 5
    )
    assert_same_rows(actual, [("b0", "b30", 180, 0.3)])
    assert candidate_counts[0] < 5
