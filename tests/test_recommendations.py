"""Tests that candidate pruning preserves each user's top-k recommendations."""

import random
from collections import Counter

from shoptrail.plans.models.recommendations import _generate_candidates
from tests.compare import collect_rows
from tests.made_up import make_df


def test_prunes_candidates_that_cannot_reach_top_k(spark):
    rng, k = random.Random(5), 3
    popularity = {
        f"{section}{n}": 60 // (n + 3) for section in "abcd" for n in range(20)
    } | {"e0": 9}
    section_totals = Counter(goods[0] for goods in Counter(popularity).elements())
    history = {
        str(n): rng.sample(sorted(popularity), rng.randint(1, 30)) for n in range(40)
    }
    history["fan"] = [*(f"a{n}" for n in range(12)), "b7", "c7", "d7"]
    interactions = [(user, goods) for user in history for goods in history[user]]
    catalogue = [(goods, count, goods[0]) for goods, count in popularity.items()]
    candidates = _generate_candidates(
        make_df(spark, "user_id string, goods_id string", interactions),
        make_df(spark, "goods_id string, users bigint, section string", catalogue),
        k,
    )
    rows = collect_rows(candidates)
    assert {goods[0] for user, goods, _ in rows if user == "fan"} == {"a"}
    for user, seen in history.items():
        section_visits = Counter(goods[0] for goods in seen)
        unseen = [
            goods
            for goods in popularity
            if goods not in seen and section_visits[goods[0]]
        ]
        expected = [
            (section_visits[g[0]] / len(seen) * popularity[g] / section_totals[g[0]], g)
            for g in unseen
        ]
        actual = [
            (score, g)
            for user_id, g, score in rows
            if user_id == user and g not in seen
        ]
        assert sorted(actual)[-k:] == sorted(expected)[-k:]
