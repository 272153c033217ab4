"""Keyword text analysis: autocomplete, normalization, spelling correction and watch lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count_distinct,
    count_if,
    explode,
    least,
    left,
    lit,
    sequence,
    substr,
    substring_index,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.text import decode_query_value, lower_ascii, normalize_text
from shoptrail.functions.urls import URL_FORMS
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.reshape import filter_not_null
from shoptrail.operators.text_joins import find_best_fuzzy_match, find_contained_terms
from shoptrail.plans.actions import searches
from shoptrail.plans.dashboard.feeds import TOP_KEYWORDS
from shoptrail.plans.dashboard.metrics import count_by_keyword
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize


def suggest_completions(
    events: DataFrame,
    k: int = TOP_KEYWORDS,
    max_prefix_length: int = 10,
    min_searchers: int = 2,
) -> DataFrame:
    """Return the top `k` completions for each `typed` prefix, ranked by distinct searchers."""
    popular_keywords = (
        searches(filter_not_null(events, "user_id"))
        .groupBy("keyword")
        .agg(count_distinct("user_id").alias("searchers"))
        .filter((col("searchers") >= min_searchers) & (col("keyword") != ""))
    )
    lengths = sequence(lit(1), least(char_length("keyword"), lit(max_prefix_length)))
    prefixes = popular_keywords.withColumn("length", explode(lengths))
    prefixes = prefixes.select(
        left("keyword", "length").alias("typed"), "keyword", "searchers"
    )
    top_completions = top_k_per_group(prefixes, ["typed"], k, ["searchers", "keyword"])
    return top_completions.select("typed", "rank", "keyword", "searchers")


def count_normalized_keywords(events: DataFrame) -> DataFrame:
    """Count searches per keyword after normalizing encoding, character width, case and whitespace.

    Unlike the dashboard, this parses the `keyword` parameter only up to the next `&`. Each
    distinct spelling is decoded and normalized once, regardless of its search count.
    """
    prefix, _ = URL_FORMS["search"]
    raw_value = substring_index(substr("action_url", lit(len(prefix) + 1)), "&", 1)
    spellings = events.filter(col("action_url").startswith(prefix)).groupBy(
        raw_value.alias("raw")
    )
    normalized = spellings.count().withColumn(
        "keyword", normalize_text(decode_query_value("raw"))
    )
    # Drop the empty keyword via an aggregate, as a pushed-down filter would repeat the normalization.
    return (
        normalized.groupBy("keyword")
        .agg(
            F.sum("count").alias("searches"),
            count_if(col("keyword") != "").alias("spellings"),
        )
        .filter(col("spellings") > 0)
    )


def suggest_spellings(
    events: DataFrame, min_ratio: int = 10, min_length: int = 3
) -> DataFrame:
    """Suggest the top keyword at edit distance 1 if it has at least `min_ratio` times the searches."""
    counts = materialize(count_by_keyword(events))
    keywords = counts.filter(char_length("keyword") >= min_length)
    candidates = counts.filter(col("searches") >= min_ratio)
    return (
        find_best_fuzzy_match(keywords, candidates, text="keyword", weight="searches")
        .filter(col("best.searches") >= min_ratio * col("searches"))
        .select(
            "keyword",
            "searches",
            col("best.keyword").alias("suggestion"),
            col("best.searches").alias("suggestion_searches"),
        )
    )


def count_watched_terms(events: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Count the searches containing each watch list term, ignoring case for ASCII letters only."""
    terms = (
        watch_list.select(lower_ascii("keyword").alias("term"))
        .filter("term != ''")
        .distinct()
    )
    user_counts = materialize(
        searches(events)
        .groupBy(lower_ascii("keyword").alias("keyword"), "user_id")
        .count()
    )
    matches = find_contained_terms(
        user_counts.select("keyword").distinct(), "keyword", terms, "term"
    )
    term_counts = (
        balanced_join(user_counts, matches, "keyword")
        .groupBy("term")
        .agg(
            total("count").alias("searches"),
            total("count", col("keyword") == col("term")).alias("exact_searches"),
            count_distinct("user_id").alias("searchers"),
        )
    )
    return terms.join(term_counts, "term", "left").fillna(0)


@query
def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search autocomplete table."""
    return suggest_completions(Shop(spark, data_dir).events())


@query
def normalized_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by normalized keyword."""
    return count_normalized_keywords(Shop(spark, data_dir).events())


@query
def keyword_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a far more popular keyword, one edit away, for each likely misspelling."""
    return suggest_spellings(Shop(spark, data_dir).events())


@query
def watched_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure search volume for each watch list term, including substring matches."""
    shop = Shop(spark, data_dir)
    return count_watched_terms(shop.events(), shop.table("keyword_list"))
