"""Classify URLs with allow/block rules, falling back to host scores from the link graph.

Hosts whose URLs are mostly allowed by the rules are trusted seeds; those mostly blocked are blocked
seeds. Trust propagates along links by personalised PageRank (Gyöngyi et al., 2004). Distrust
propagates in reverse (Krishnan and Raj, 2006): a host is penalised for linking to a bad host, but
not for inbound links from one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    when,
)

from shoptrail.functions.numbers import zero_if_null, total
from shoptrail.functions.text import lower_ascii
from shoptrail.llm.tables import read_corpus_table
from shoptrail.operators.joins import balanced_join, repeated_join
from shoptrail.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_with_cleanup,
)

ALLOW, BLOCK = "allow", "block"
STEPS_PER_PASS = 4

# Captures the host of an absolute or protocol-relative link. Relative links stay on the same host,
# so they add no edges.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings.

    Each seed starts at 1, and each host distributes `damping` times its score. A host is blocked if
    its distrust reaches `threshold` and exceeds its trust. Iteration stops once no host's score can
    be more than `tolerance` below its exact value, regardless of the number of seeds.
    """

    damping: float = 0.85
    threshold: float = 0.1
    tolerance: float = 1e-3

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                f"damping must be in [0, 1) and tolerance positive: {self}"
            )


def filter_urls(
    pages: DataFrame, rules: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return each page's `host`, `path`, `rule`, `verdict` and host-level `trust` and `distrust`.

    The host follows the first `://`, with A-Z lowercased. The longest matching rule takes
    precedence, and block rules win ties. A URL that is null or has no `://` gets an empty host and
    path, is excluded from the graph and is allowed. A null `html` has no links. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    rule_results = materialize(apply_rules(pages, rules))
    scores = materialize_with_cleanup(
        pages.sparkSession,
        lambda: propagate_trust(
            extract_host_links(pages), _select_seed_hosts(rule_results), config
        ),
    )
    trust = zero_if_null("trust")
    distrust = zero_if_null("distrust")
    graph_verdict = when(
        (distrust >= config.threshold) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    return balanced_join(rule_results, scores, "host", "left").withColumns(
        {
            "verdict": coalesce("verdict", graph_verdict),
            "trust": trust,
            "distrust": distrust,
        }
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the default rules."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, RULES)
    )


def create_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Create a DataFrame from a small list of rules.

    Large rule sets can instead be read from any source with the same columns.
    """
    schema = pa.schema(dict.fromkeys(Rule._fields, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's `host`, `path`, and best-matching `rule` and `verdict` (null if none)."""
    rule_name = concat(lower_ascii("host"), "path")
    rules = rules.select(*Rule._fields).dropna()
    rules = rules.select(
        lower_ascii("host").alias("domain"),
        col("path").alias("prefix"),
        struct(length(rule_name), "verdict", rule_name.alias("rule")).alias("ranked"),
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    path = coalesce(regexp_extract("url", "://[^/?#]*([^?#]*)", 1), lit(""))
    urls = pages.select("page_id", _extract_host().alias("host"), path.alias("path"))
    candidates = balanced_join(
        urls.withColumn("domain", explode(domains)), rules, "domain"
    )
    matches = candidates.filter(col("path").startswith(col("prefix"))).groupBy(
        "host", "path"
    )
    best_rules = matches.agg(
        *(F.max("ranked")[field].alias(field) for field in ("rule", "verdict"))
    )
    rule_results = balanced_join(urls, best_rules, ["host", "path"], "left")
    return rule_results.select(*urls.columns, "rule", "verdict")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) links between hosts, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links = pages.select(
        _extract_host().alias("source"), explode(targets).alias("target")
    )
    links = links.withColumn("target", lower_ascii("target"))
    return links.filter("source != '' AND source != target").distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` (`host`, `verdict`)."""
    seeds = materialize(seeds.select("host", "verdict", lit(1.0).alias("score")))
    links, n_links = materialize_with_count(links)
    scores = (
        _propagate_until_converged(
            _build_weighted_edges(links, config.damping), seeds, config
        )
        if n_links
        else seeds
    )
    trust, distrust = _score_sums_by_verdict().values()
    return scores.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"))


def _build_weighted_edges(links: DataFrame, damping: float) -> DataFrame:
    """Combine the forward (trust) and reverse (distrust) graphs into one edge table.

    The edge weight `share` is the fraction of a host's score sent to each `receiver`.
    """
    forward_edges = links.select("source", lit(ALLOW), "target")
    edges = forward_edges.union(links.select("target", lit(BLOCK), "source"))
    edges = edges.toDF("host", "verdict", "receiver")
    weights = edges.groupBy("host", "verdict").agg(
        (damping / count("*")).alias("share")
    )
    return materialize(balanced_join(edges, weights, ["host", "verdict"]))


def _propagate_until_converged(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Propagate scores until the total remaining error across all hosts is within the tolerance.

    The maximum per-host delta is not a valid convergence test, because many small deltas can
    accumulate on a single downstream host.
    """
    # Each pass adds at most this fraction of the score added by the previous pass.
    decay = config.damping**STEPS_PER_PASS
    scores, prev_sums = seeds, dict.fromkeys([ALLOW, BLOCK], 0.0)
    with repeated_join(edges, ["host", "verdict"], spread_by="receiver") as join_edges:
        while True:
            for _ in range(STEPS_PER_PASS):
                contribs = join_edges(scores).select(
                    "receiver", "verdict", expr("score * share")
                )
                contribs_by_host = seeds.union(contribs).groupBy("host", "verdict")
                scores = contribs_by_host.agg(F.sum("score").alias("score"))
            # Scores never decrease, so the increase in their sum is the L1 norm of the change.
            scores, sums = materialize_with_metrics(scores, **_score_sums_by_verdict())
            delta = max(
                current - prev_sums[verdict] for verdict, current in sums.items()
            )
            if delta * decay / (1 - decay) <= config.tolerance:
                return scores
            prev_sums = sums


def _score_sums_by_verdict() -> dict[str, Column]:
    return {
        verdict: total("score", col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    }


def _select_seed_hosts(rule_results: DataFrame) -> DataFrame:
    def when_majority(verdict: str) -> Column:
        return when(2 * count_if(col("verdict") == verdict) > count("*"), verdict)

    majority_verdict = coalesce(when_majority(ALLOW), when_majority(BLOCK)).alias(
        "verdict"
    )
    return (
        rule_results.filter("host != ''").groupBy("host").agg(majority_verdict).dropna()
    )


def _extract_host() -> Column:
    return lower_ascii(coalesce(regexp_extract("url", "://([^/?#]*)", 1), lit("")))
