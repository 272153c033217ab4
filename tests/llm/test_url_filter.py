"""Test URL rules against brute force, and trust propagation against the exact PageRank solution."""

import random
import re
from itertools import product

import numpy as np
import pytest

from shoptrail.llm.url_filter import (
    RULES,
    PropagationConfig,
    Rule,
    filter_urls,
    page_verdicts,
    propagate_trust,
    create_rule_table,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import read_stored_rows, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
VERDICT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def expected_verdict(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        page_id,
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule.verdict if best_rule else "allow",
    )


def test_rule_verdicts_match_brute_force(spark):
    hosts = [
        "com",
        "Example.COM",
        "a.www.example.com",
        "notexample.com",
        "É.net",
        "x.net:80",
        "",
    ]
    paths = ["", "/", "/en/", "/EN/", "/en", "/es/1?a#b", "?/fr/", "#x"]
    paths.append("/fr/\n/http://example.com/")
    urls = [
        f"x://{host}{path}"
        for host, path in product([*hosts, "a." * 50_000 + "net"], paths)
    ]
    rows = [
        (i, url, None) for i, url in enumerate([*urls, None, "", "example.com/en/"])
    ]
    rows += [(None, urls[2], ""), (0, urls[11], "")]
    result_df = filter_urls(
        with_conflicting_columns(table(spark, rows * 2, PAGES_SCHEMA)),
        create_rule_table(spark, RULES),
    )
    assert_same_rows(
        result_df.select(VERDICT_COLUMNS),
        [expected_verdict(*row[:2]) for row in rows * 2],
    )


def test_sample_pages_match_brute_force(spark, sample_dir):
    expected = [
        expected_verdict(*row)
        for row in read_stored_rows(sample_dir, "pages", "page_id", "url")
    ]
    assert_same_rows(page_verdicts(spark, sample_dir).select(VERDICT_COLUMNS), expected)


def test_scores_solve_the_pagerank_equations(spark):
    rng, n_hosts = random.Random(16), 30
    links = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(50)}
    links |= {(i, 0) for i in range(1, 12)}
    seeds = {1: "allow", 20: "allow", 0: "block", 25: "block"}
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1

    def solve_pagerank(matrix, verdict):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        seed_vector = [seeds.get(host) == verdict for host in range(n_hosts)]
        return np.linalg.solve(np.eye(n_hosts) - 0.5 * transition_matrix.T, seed_vector)

    scores_df = propagate_trust(
        table(
            spark,
            [tuple(map(str, link)) for link in links],
            "source string, target string",
        ),
        table(
            spark,
            [(str(host), v) for host, v in seeds.items()],
            "host string, verdict string",
        ),
        PropagationConfig(damping=0.5),
    )
    actual = np.zeros((2, n_hosts))
    for row in scores_df.collect():
        actual[:, int(row.host)] = row.trust, row.distrust
    assert actual[0] == pytest.approx(solve_pagerank(adjacency, "allow"), abs=1e-3)
    assert actual[1] == pytest.approx(solve_pagerank(adjacency.T, "block"), abs=1e-3)


def test_distrust_propagates_to_distant_hosts_with_many_seeds_and_high_fanout(spark):
    # Distrust fans out over 2,000 paths, each with a tiny weight, and reconverges nine hops away.
    chains = [
        ["seed0", *(f"{i}.{hop}" for hop in range(8)), "far"] for i in range(2_000)
    ]
    links = [link for chain in chains for link in zip(chain[1:], chain)]
    seeds = [(f"seed{i}", "block") for i in range(10_000)]
    scores_df = propagate_trust(
        table(spark, links, "source string, target string"),
        table(spark, seeds, "host string, verdict string"),
    )
    distrust_by_host = {row.host: row.distrust for row in scores_df.collect()}
    assert distrust_by_host.get("far", 0) == pytest.approx(0.85**9, abs=1e-3)


def test_falls_back_to_link_scores_when_no_rule_matches(spark):
    html_by_url = {
        "good.test/": '<a href="//friend.test/">',
        "bad.test/": "<a href='http://victim.test'>",
        "farm.test/": '<A class="x" HREF = "HTTPS://Bad.test/a"><a href="/own">',
        "farm.test/other": None,
        "farm.test/ok/": "",
        "feeder.test/": "<a href=http://farm.test>",
        "friend.test/": '<a href="http://bad.test?q">',
        "victim.test/": '<a data-href="http://bad.test/"> http://bad.test/',
    }
    rules = [Rule("allow", "good.test", ""), Rule("allow", "farm.test", "/ok/")]
    rules += [Rule("block", "BAD.test", "/"), Rule("allow", "bad.test", "/")]
    rules.append(Rule(None, "test", "/"))
    pages_df = table(
        spark,
        [(1, f"http://{url}", html) for url, html in html_by_url.items()],
        PAGES_SCHEMA,
    )
    blocked_rows = (
        filter_urls(pages_df, create_rule_table(spark, rules))
        .filter("verdict = 'block'")
        .collect()
    )
    expected = {"bad.test/", "farm.test/", "farm.test/other", "feeder.test/"}
    assert {row.host + row.path for row in blocked_rows} == expected


def test_empty_input_and_empty_rules(spark):
    assert (
        filter_urls(
            table(spark, [], PAGES_SCHEMA), create_rule_table(spark, RULES)
        ).count()
        == 0
    )
    result_df = filter_urls(
        table(spark, [(1, "http://a.com/", "")], PAGES_SCHEMA),
        create_rule_table(spark, []),
    )
    assert_same_rows(result_df, [(1, "a.com", "/", None, "allow", 0.0, 0.0)])
