"""Tests for skewed lookup joins and text joins."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from shoptrail.operators.joins import (
    KeySet,
    balanced_join,
    latest_per_key,
    repeated_join,
    tiled_join,
)
from shoptrail.operators.text_joins import find_best_fuzzy_match, find_contained_terms
from shoptrail.session import session_settings
from shoptrail.sources.scratch import materialize
from tests.compare import assert_same_rows, get_final_plan
from tests.made_up import make_df

# Cluster size thresholds, scaled down to suit the test data.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def facts(spark):
    key = expr("CASE WHEN id % 3 = 0 THEN '0' WHEN id > 1 THEN string(id % 999) END")
    return spark.range(30_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    updates = spark.range(1000).selectExpr("string(id % 500) AS key", "id AS version")
    return latest_per_key(updates, "key", "version")


def test_balanced_join_splits_skewed_key_unlike_plain_join(spark, facts, lookup):
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_final_plan(
            balanced_join(facts, lookup, "key", "left")
        )
        assert "skew=true" not in get_final_plan(facts.join(lookup, "key", "left"))


@pytest.mark.parametrize(
    ("listed", "size", "broadcast", "rows"),
    [(100, 10**6, False, 27), (0, 10**6, True, 27), (100, 10, False, 500)],
)
def test_batch_keys_are_broadcast_only_within_size_limits(
    monkeypatch, facts, lookup, listed, size, broadcast, rows
):
    monkeypatch.setattr("shoptrail.operators.joins.MAX_LISTED_KEYS", listed)
    monkeypatch.setattr("shoptrail.operators.joins.MAX_BROADCAST_BYTES", size)
    batch = facts.filter("id <= 40")
    filtered = KeySet.of(batch, "key").narrow(lookup, "key")
    assert (
        "BroadcastHashJoin" in get_final_plan(filtered)
    ) == broadcast and filtered.count() == rows
    expected = batch.join(lookup, "key", "left").collect()
    assert_same_rows(batch.join(filtered, "key", "left"), map(tuple, expected))


def test_tiled_join_distributes_skewed_key_across_tasks(spark):
    def make_join_input(id_column, num_rows):
        # Materialize to prevent Spark from constant-folding the join key.
        return materialize(
            spark.range(num_rows).selectExpr(
                "'hot' key", "50000 size", f"id {id_column}"
            )
        )

    with session_settings(spark, LARGE_TABLE_CONF):
        pairs = tiled_join(
            make_join_input("a", 50_000), make_join_input("b", 20), ["key"], "size", "a"
        )
        partition_sizes = [
            count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 250_000


def generate_random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("ab%𠀀", k=rng.randint(0, 5))) for _ in range(count)}
    )


def is_within_one_edit(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second)) <= 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_contained_terms(spark):
    texts = generate_random_words(1, 200) + ["b" * 5000 + "a%𠀀"]
    terms = [term for term in generate_random_words(2, 40) if term]
    texts_df = make_df(spark, "text string", zip(texts))
    actual = find_contained_terms(
        texts_df, "text", make_df(spark, "term string", zip(terms)), "term"
    )
    assert_same_rows(
        actual, [(text, term) for text, term in product(texts, terms) if term in text]
    )


def test_fuzzy_match_picks_highest_weight_within_one_edit(spark):
    long_word = "ab" * 1000
    sources = [
        (word, 1)
        for word in [
            *generate_random_words(3, 300),
            long_word + "x",
            long_word + "xy",
            "ba" + long_word[2:],
        ]
    ]
    targets = [
        (word, n % 4)
        for n, word in enumerate([*generate_random_words(4, 60), long_word])
    ]
    input_dfs = (
        make_df(spark, "word string, weight bigint", rows)
        for rows in (sources, targets)
    )
    actual = find_best_fuzzy_match(*input_dfs, "word", "weight")
    candidates = {
        a: [(n, b) for b, n in targets if is_within_one_edit(a, b)] for a, _ in sources
    }
    expected = [
        (word, *max(matches)) for word, matches in candidates.items() if matches
    ]
    assert_same_rows(
        actual.select("word", "best.weight", col("best.word").alias("fix")), expected
    )


def test_fuzzy_match_handles_very_long_texts(spark):
    texts = ["".join(random.Random(n).choices("ab雨", k=8_000)) for n in range(30)]
    typos = [
        texts[7][:4_000] + texts[7][4_001:],
        texts[8][:-1] + "x",
        "xy" + texts[9][1:],
    ]
    input_dfs = (
        make_df(spark, "word string, n bigint", product(words, [1]))
        for words in (typos, texts)
    )
    actual = find_best_fuzzy_match(*input_dfs, "word", "n").selectExpr(
        "word", "best.word AS fix"
    )
    assert_same_rows(actual, zip(typos, texts[7:9]))


@pytest.mark.parametrize("hot_every", [3, 10**6])
def test_repeated_join_avoids_reshuffling_cached_side_and_splits_skewed_key(
    spark, hot_every
):
    num_rows = 600_000
    key_expr = f"IF(id % {hot_every} = 0, 0, id % 5000) AS key"
    left_df = materialize(spark.range(num_rows).selectExpr("id", key_expr))
    right_df = spark.range(1, 9_001).groupBy((col("id") % 4_500).alias("key")).count()
    aggs = ["count(*)", "sum(id * count)", "count(DISTINCT id)"]
    with session_settings(spark, LARGE_TABLE_CONF), repeated_join(
        left_df, ["key"], "id"
    ) as join:
        joined = join(right_df)
        assert_same_rows(
            joined.selectExpr(*aggs),
            left_df.join(right_df, "key").selectExpr(*aggs).collect(),
        )
        plan_above_cache = get_final_plan(joined.filter("id * count < 9")).partition(
            "InMemoryTableScan"
        )[0]
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )
        partition_sizes = joined.groupBy(spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < num_rows / 8
