"""Tests for model accuracy on held-out data, target leakage and handling of small inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from shoptrail.functions.times import utc_midnight
from shoptrail.plans.dashboard.corrections import (
    dashboard_without_robots,
    estimated_sex_split,
    compute_totals_excluding,
)
from shoptrail.plans.dashboard.totals import count_totals
from shoptrail.plans.geography.cities import count_city_hours
from shoptrail.plans.lookups.current import get_current_prices
from shoptrail.plans.models import CUTOFF_DATE, segments
from shoptrail.plans.models.automation import score_actors
from shoptrail.plans.models.forecast import forecast_cities
from shoptrail.plans.models.purchases import (
    fit_price_effect,
    fit_price_sensitivity,
    predict_buyers,
)
from shoptrail.plans.models.recommendations import recommend, recommend_goods
from shoptrail.plans.models.segments import cluster_users, segment_shoppers
from shoptrail.plans.models.topics import find_topics
from shoptrail.plans.models.user_sex import predict_sex
from shoptrail.plans.shop import Shop
from tests.compare import (
    assert_same_rows,
    collect_rows,
    select,
    get_shuffle_partition_counts,
)
from tests.made_up import (
    IPS,
    make_location_response,
    at,
    make_event,
    make_df,
    write_tables,
)


@pytest.fixture
def shop(spark, sample_dir):
    return Shop(spark, sample_dir)


def filter_before_cutoff(events):
    return events.where(col("ts") < utc_midnight(CUTOFF_DATE))


def compute_roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def build_current_prices(spark, **prices_by_id: int):
    updates = [
        (n, name[1:], str(price), at(0))
        for n, (name, price) in enumerate(prices_by_id.items())
    ]
    return get_current_prices(make_df(spark, "goods_prices", updates))


def test_sex_prediction_is_accurate_without_target_leakage(shop, sample_dir):
    rows = collect_rows(predict_sex(shop.events(), shop.users()))
    users = select(
        "SELECT DISTINCT user_id FROM requests WHERE user_id IS NOT NULL", sample_dir
    )
    assert_same_rows([row[:1] for row in rows], users)
    assert all(
        0 < prob < 1 and (prediction == "男") == (prob >= 0.5)
        for *_, prob, prediction in rows
    )
    labelled = [row for row in rows if row[1]]
    assert (
        compute_roc_auc(
            [row[1] == "男" for row in labelled], [row[2] for row in labelled]
        )
        > 0.75
    )

    user, sex, prob, _ = labelled[0]
    is_user = col("user_id") == user
    flipped_sex = when(is_user, "女" if sex == "男" else "男").otherwise(col("sex"))
    relabelled = predict_sex(shop.events(), shop.users().withColumn("sex", flipped_sex))
    assert relabelled.where(is_user).first()["male_chance"] == pytest.approx(
        prob, rel=1e-9
    )


def test_buyer_prediction_is_accurate_without_temporal_leakage(shop, sample_dir):
    rows = collect_rows(predict_buyers(shop.events(), CUTOFF_DATE))
    sql = f"""SELECT user_id, count(paid_id) FILTER (day < 0),
                     count(paid_id) FILTER (day BETWEEN 0 AND 6) > 0
              FROM (SELECT *, ts::DATE - DATE '{CUTOFF_DATE}' AS day FROM user_requests)
              GROUP BY user_id HAVING min(day) < 0"""
    assert_same_rows([row[:3] for row in rows], select(sql, sample_dir))
    *_, labels, probs = zip(*rows)
    assert compute_roc_auc(labels, probs) > 0.73
    assert np.mean(probs) == pytest.approx(np.mean(labels), abs=0.05)

    history_only = predict_buyers(
        filter_before_cutoff(shop.events()), CUTOFF_DATE
    ).select("user_id", "pay_chance")
    assert dict(collect_rows(history_only)) == pytest.approx(
        {row[0]: row[-1] for row in rows}
    )


def test_buyer_prediction_returns_default_probability_without_training_data(spark):
    events = make_df(
        spark, "access_events", [make_event("1", 0, "/pay/7"), make_event("2", 0, None)]
    )
    predicted = predict_buyers(events, date(2024, 3, 10))
    assert_same_rows(predicted, [("1", 1, False, 0.5), ("2", 0, False, 0.5)])


def test_oldest_of_ten_weeks_affects_purchase_probability(spark, shop):
    rows = [make_event(user, 0, "/store/1") for user in ("old", "new")]
    rows += [make_event("old", -86_400 * day, "/pay/7") for day in range(48, 55)]
    events = shop.events().unionByName(make_df(spark, "access_events", rows))
    probs = dict(
        collect_rows(
            predict_buyers(events, CUTOFF_DATE).select("user_id", "pay_chance")
        )
    )
    assert probs["old"] > 1.2 * probs["new"]


def test_price_fit_maximises_the_likelihood(spark, sample_dir):
    sql = """SELECT ln(price), bool_or(paid_id IS NOT NULL)
             FROM requests JOIN goods ON goods_id = coalesce(viewed_id, paid_id)
             WHERE price > 0 AND user_id IS NOT NULL
             GROUP BY user_id, goods_id, price HAVING count(viewed_id) > 0"""
    log_price, outcome = np.array(select(sql, sample_dir)).T
    [(num_samples, num_purchases, intercept, slope)] = collect_rows(
        fit_price_sensitivity(spark, sample_dir)
    )
    assert (num_samples, num_purchases) == (len(outcome), outcome.sum())
    residual = outcome - 1 / (1 + np.exp(-intercept - slope * log_price))
    assert [residual.sum(), residual @ log_price] == pytest.approx([0, 0], abs=1e-6)


@pytest.mark.parametrize("paid_for", [[], ["1"], ["1", "2"], ["1", "2", "3", "4"]])
def test_price_fit_is_null_when_classes_are_separable(spark, paid_for):
    rows = [make_event("u", 0, f"/item/{n}.html") for n in "1234"]
    events = make_df(
        spark,
        "access_events",
        rows + [make_event("u", 0, f"/pay/{n}") for n in paid_for],
    )
    fit = fit_price_effect(
        events, build_current_prices(spark, g1=10, g2=20, g3=20, g4=30)
    )
    assert collect_rows(fit) == [(4, len(paid_for), None, None)]


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    sql = f"""SELECT DISTINCT user_id, goods_id, ts < DATE '{CUTOFF_DATE}'
              FROM user_requests JOIN goods ON goods_id = coalesce(viewed_id, paid_id)"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for user, goods, is_before_cutoff in select(sql, sample_dir):
        (history if is_before_cutoff else holdout)[user].add(goods)
    popularity = Counter(goods for seen in history.values() for goods in seen)
    popular_goods = sorted(
        popularity, key=lambda goods: (popularity[goods], goods), reverse=True
    )
    for user, *entry in sorted(collect_rows(recommend_goods(spark, sample_dir))):
        recommendations[user].append(entry)

    assert recommendations.keys() == history.keys()
    hits = baseline_hits = 0
    for user, entries in recommendations.items():
        ranks, goods, scores = zip(*entries)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(goods) & popularity.keys() - history[user]) == 10
        hits += not holdout[user].isdisjoint(goods)
        unseen_popular_goods = [
            goods for goods in popular_goods if goods not in history[user]
        ]
        baseline_hits += not holdout[user].isdisjoint(unseen_popular_goods[:10])
    assert hits > 2 * baseline_hits


def test_recommends_all_unseen_goods_when_catalogue_is_small(spark):
    views = {"a": "12", "b": "23", "loner": "4", "crawler": "12349"}
    rows = [
        make_event(user, 0, f"/item/{n}.html")
        for user, goods in views.items()
        for n in goods
    ]
    events = make_df(spark, "access_events", [*rows, make_event("a", 86400, "/pay/5")])
    goods = build_current_prices(spark, g1=1, g2=1, g3=1, g4=1, g5=1)
    actual = recommend(events, goods, date(2024, 3, 10)).select("user_id", "goods_id")
    assert_same_rows(
        actual, [(user, n) for user in views for n in "1234" if n not in views[user]]
    )


def test_segments_are_compact_and_converged(spark, sample_dir):
    rows = collect_rows(segment_shoppers(spark, sample_dir))
    sql = """SELECT user_id, avg((kind = '/sea')::INT), avg((kind = '/item/')::INT),
                    avg((kind = '/store/')::INT), avg((kind = '/pay')::INT)
             FROM (SELECT *, regexp_extract(action_url, '^/(sea|item/|store/|pay)') AS kind
                   FROM requests)
             WHERE user_id IS NOT NULL AND kind <> '' GROUP BY user_id HAVING count(*) >= 10"""
    assert_same_rows([row[:5] for row in rows], select(sql, sample_dir))
    shares = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    centroids = np.array([shares[labels == n].mean(axis=0) for n in range(4)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    total_sum_of_squares = ((shares - shares.mean(axis=0)) ** 2).sum()
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.4 * total_sum_of_squares


@pytest.mark.parametrize("patterns", [1, 3, 4])
def test_few_distinct_patterns_get_separate_segments(spark, patterns):
    payment_counts = [0] * 50 + list(range(1, patterns))
    rows = [
        make_event(str(user), 0, "/pay/1" if n < num_payments else "/store/1")
        for user, num_payments in enumerate(payment_counts)
        for n in range(10)
    ]
    actual = cluster_users(make_df(spark, "access_events", rows)).select(
        "pay_share", "segment"
    )
    assert sorted(segment for _, segment in set(collect_rows(actual))) == list(
        range(patterns)
    )


def test_clustering_raises_when_restarts_are_exhausted(monkeypatch, shop):
    monkeypatch.setattr(segments, "MAX_STARTS", 0)
    with pytest.raises(RuntimeError, match="ask for fewer"):
        cluster_users(shop.events())


def test_forecast_uses_all_ten_weeks_and_ignores_outlier_timestamps(spark):
    hours = [datetime(2024, 3, 25) - timedelta(hours=n) for n in range(1, 1681)]
    rows = [("steady", hour, 20) for hour in hours] + [
        ("early", hour, 10) for hour in hours[-168:]
    ]
    rows += [
        ("reset", datetime(1970, 1, 1), 9_000),
        ("steady", datetime(2019, 5, 5), 1),
    ]
    city_hours = make_df(
        spark, "city string, hour_start timestamp, events bigint", rows
    )
    forecast = forecast_cities(city_hours, CUTOFF_DATE)
    expected = [("steady", 20.0), ("early", 1.0), ("reset", 0.0)]
    assert_same_rows(forecast.select("city", "forecast"), expected * 168)


def test_forecast_beats_seasonal_naive_and_mean_baselines_without_leakage(
    shop, sample_dir
):
    sql = f"""SELECT city, floor(epoch(ts - TIMESTAMP '{CUTOFF_DATE}') / 3600)::INT, count(*)
              FROM requests JOIN locations USING (ip)
              WHERE city IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
    counts = Counter({(city, hour): n for city, hour, n in select(sql, sample_dir)})
    cities = sorted({city for city, hour in counts if hour < 0})
    hourly = np.array(
        [[counts[city, hour] for hour in range(-504, 168)] for city in cities]
    )
    history = hourly[:, :504]
    holdout = hourly[:, 504:]

    def run_forecast(events):
        rows = sorted(
            collect_rows(
                forecast_cities(count_city_hours(events, shop.locations()), CUTOFF_DATE)
            )
        )
        return np.array([row[2:] for row in rows]).T.reshape(2, *holdout.shape)

    actual, predicted = run_forecast(shop.events())
    assert (actual == holdout).all() and (predicted >= 0).all()
    squared_error = ((holdout - predicted) ** 2).sum()
    assert squared_error < 0.6 * ((holdout - history[:, -168:]) ** 2).sum()
    assert squared_error < ((holdout - history.mean(axis=1, keepdims=True)) ** 2).sum()
    assert np.allclose(run_forecast(filter_before_cutoff(shop.events()))[1], predicted)


def test_recovers_synthetic_topics(spark):
    rng = random.Random(5)
    true_topics = [
        [f"{topic} {n}" for n in range(6)] for topic in ("tea", "tent", "雨伞")
    ]
    rows = [
        make_event("loner", 0, "/search?keyword=moon rover"),
        make_event("loner", 1, "/search?keyword="),
    ]
    for user in range(90):
        topic = true_topics[user % 3]
        searches = [
            topic[0],
            *rng.sample(topic[1:], 3),
            *([rng.choice(true_topics)[1]] * (user < 9)),
        ]
        rows += [
            make_event(str(user), n, f"/search?keyword={word}")
            for n, word in enumerate(searches)
        ]
    topics = find_topics(make_df(spark, "access_events", rows))
    expected = [(word, topic[0], 6) for topic in true_topics for word in topic]
    actual = topics.select("keyword", "topic", "topic_keywords")
    assert_same_rows(actual, [*expected, ("moon rover", "moon rover", 1)])


def test_flags_synthetic_robots_and_resellers_but_not_gateway_ip(spark, shop):
    robot_events = [
        make_event("robot", n / 3, f"/item/{n}.html", "203.0.113.1") for n in range(300)
    ]
    reseller_events = [
        make_event("reseller", 900 * n, f"/pay/{n}", "203.0.113.2") for n in range(300)
    ]
    gateway_ip = (
        shop.events().groupBy("ip").count().orderBy(desc("count")).first()["ip"]
    )
    events = shop.events().unionByName(
        make_df(spark, "access_events", robot_events + reseller_events)
    )
    scored = score_actors(events, shop.locations())
    actors = {(row.kind, row.actor): row for row in scored.collect()}
    for verdict, ip in (("robot", "203.0.113.1"), ("reseller", "203.0.113.2")):
        for actor in (actors["account", verdict], actors["address", ip]):
            assert actor.verdict == verdict and actor.weight < 1
    assert actors["address", gateway_ip].weight == 1
    assert np.mean([actor.verdict == "ordinary" for actor in actors.values()]) > 0.97


def test_totals_omit_excluded_actors(spark, awkward_dir):
    shop = Shop(spark, awkward_dir)
    actors = make_df(
        spark, "kind string, actor string", [("account", "1"), ("address", IPS[0])]
    )
    sql = f"""SELECT keyword, count(*),
                     count(*) FILTER (user_id IS DISTINCT FROM '1'
                                      AND (user_id NOTNULL OR ip IS DISTINCT FROM '{IPS[0]}'))
              FROM requests WHERE keyword IS NOT NULL GROUP BY keyword"""
    totals = compute_totals_excluding(shop.events(), shop.lookups(), actors)
    assert_same_rows(
        totals.where("metric = 'keyword'").drop("metric"), select(sql, awkward_dir)
    )


def test_signed_in_user_on_robot_ip_is_still_counted(spark, shop, tmp_path):
    ip = "203.0.113.1"
    urls = [f"/item/{n}.html" for n in range(299)] + ["/search?keyword=bot"]
    synthetic_events = [
        make_event(user, n / 3, url, ip)
        for user in ("robot", None)
        for n, url in enumerate(urls)
    ]
    synthetic_events.append(make_event("human", 500, "/search?keyword=human", ip))
    table_names = ("access_events", "goods_prices", "user_profiles", "location_docs")
    tables = {name: collect_rows(shop.table(name)) for name in table_names}
    tables["access_events"] += synthetic_events
    tables["location_docs"].append(
        (-1, ip, make_location_response("Atlantis市"), at(0))
    )
    augmented_shop = Shop(spark, write_tables(tmp_path, **tables))

    rows = collect_rows(dashboard_without_robots(spark, augmented_shop.data_dir))
    unfiltered_totals = count_totals(
        augmented_shop.events(), augmented_shop.lookups()
    ).select("metric", "entry", "total")
    assert_same_rows(unfiltered_totals, [row[:3] for row in rows])
    assert ("city", "Atlantis", 601, 1) in rows
    assert ("keyword", "bot", 2, 0) in rows and ("keyword", "human", 1, 1) in rows
    coarse_totals = [
        (total, filtered)
        for metric, _, total, filtered in rows
        if metric in ("sex", "amount")
    ]
    assert all(0.8 * total < filtered <= total for total, filtered in coarse_totals)


def test_estimated_sex_split_covers_every_user(spark, awkward_dir):
    rows = collect_rows(estimated_sex_split(spark, awkward_dir))
    sql = """SELECT sex, count(*) FROM requests LEFT JOIN users USING (user_id)
             WHERE user_id IS NOT NULL GROUP BY sex"""
    counts = dict(select(sql, awkward_dir))
    assert sum(estimated for *_, estimated in rows) == pytest.approx(counts.pop(None))
    assert {sex: observed for sex, observed, _ in rows} == counts


def test_actor_scoring_scales_shuffle_partitions_with_input(
    spark, busy_dir, written_plans
):
    shop = Shop(spark, busy_dir)
    verdicts = (
        score_actors(shop.events(), shop.locations()).groupBy("kind", "verdict").count()
    )
    assert_same_rows(
        verdicts, [("account", "ordinary", 30), ("address", "ordinary", 1)]
    )
    assert get_shuffle_partition_counts(*written_plans) == {13}
