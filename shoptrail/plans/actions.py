"""Filters that extract events by type, and per-user navigation steps derived from events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from shoptrail.functions import urls
from shoptrail.functions.times import MINUTE, seconds_between
from shoptrail.operators.ordered import slice_by_time, with_neighbours
from shoptrail.operators.reshape import filter_not_null

# Inactivity longer than this ends a session.
SESSION_GAP = 30 * MINUTE

# Requests delayed by more than this are considered late.
ALLOWED_DELAY = 10 * MINUTE


def searches(events: DataFrame) -> DataFrame:
    """Return search events with their `keyword`."""
    return events.filter(urls.is_search()).withColumn(
        "keyword", urls.searched_keyword()
    )


def payments(events: DataFrame) -> DataFrame:
    """Return payment events with their `goods_id`."""
    return events.filter(urls.is_payment()).withColumn("goods_id", urls.paid_goods_id())


def get_goods_views(events: DataFrame) -> DataFrame:
    """Return goods page views with their `goods_id`."""
    return events.filter(urls.is_goods_view()).withColumn(
        "goods_id", urls.viewed_goods_id()
    )


def get_goods_interactions(events: DataFrame) -> DataFrame:
    """Return goods views and payments with their `goods_id` and a `paid` flag."""
    goods_id = coalesce(urls.paid_goods_id(), urls.viewed_goods_id())
    interactions = events.filter(urls.is_payment() | urls.is_goods_view())
    return interactions.withColumns({"goods_id": goods_id, "paid": urls.is_payment()})


def deduplicate_steps(events: DataFrame, step_col: str) -> DataFrame:
    """Return one row per non-null user, timestamp and `step_col`, with its row count as `copies`.

    Deduplicating first removes ties when a user's rows are ordered by timestamp and `step_col`,
    and keeps heavily repeated requests from inflating the sort.
    """
    valid_events = filter_not_null(events, "user_id", "ts", step_col)
    return valid_events.groupBy("user_id", "ts", step_col).agg(
        count("*").alias("copies")
    )


def get_steps_with_next(
    events: DataFrame, step_col: str, max_gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return `deduplicate_steps` with the user's `next` value of `step_col`.

    `next` is null unless it occurs within `max_gap_seconds`. Only the last of a step's duplicates
    transitions to `next`; the others are followed by another duplicate.
    """
    steps = slice_by_time(deduplicate_steps(events, step_col), "ts")
    paired = with_neighbours(
        steps, ["user_id"], ["ts", step_col], ["ts", step_col], following=1
    )
    is_within_gap = seconds_between("ts", "following.ts") <= max_gap_seconds
    next_step = when(is_within_gap, col("following")[step_col]).alias("next")
    return paired.select("user_id", "ts", step_col, "copies", next_step)
