"""Registry of streaming jobs that consume one table of a data folder, keyed by output table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoptrail.plans.shop import Shop
from shoptrail.streaming import (
    alerts,
    dashboard,
    event_time,
    hot_keywords,
    locations,
    transport,
)
from shoptrail.streaming.job import StreamJob


class StreamJobSpec(NamedTuple):
    """A job's source table and its factory, which takes the stream, a shop and an output folder."""

    source: str
    build: Callable[[DataFrame, Shop, str], StreamJob]


def _make_standalone_spec(
    source: str, build: Callable[[DataFrame, str], StreamJob]
) -> StreamJobSpec:
    return StreamJobSpec(source, lambda stream, _, output: build(stream, output))


STREAM_JOB_SPECS = {
    "abandoned_views": _make_standalone_spec(
        "access_events", event_time.abandoned_views_job
    ),
    "alerts": _make_standalone_spec("access_events", alerts.payment_alerts_job),
    "city_hours": StreamJobSpec(
        "access_events",
        lambda events, shop, output: event_time.hourly_city_job(
            events, shop.locations, output
        ),
    ),
    "city_points": StreamJobSpec(
        "access_events",
        lambda events, shop, output: dashboard.city_points_job(
            events, shop.locations, output
        ),
    ),
    "hot_searches": _make_standalone_spec(
        "access_events", event_time.sliding_searches_job
    ),
    "hourly_amounts": StreamJobSpec(
        "access_events",
        lambda events, shop, output: dashboard.live_amount_job(
            events, shop.price_writes, output
        ),
    ),
    "keyword_summary": _make_standalone_spec(
        "access_events", hot_keywords.hot_keywords_job
    ),
    "known_cities": _make_standalone_spec("location_docs", locations.location_job),
    "requests": _make_standalone_spec("access_events", event_time.dedupe_job),
    "sessions": StreamJobSpec(
        "access_events",
        lambda events, shop, output: event_time.session_spend_job(
            events, shop.goods, output
        ),
    ),
    "throughput": _make_standalone_spec("log_messages", transport.throughput_job),
    "totals": StreamJobSpec(
        "access_events",
        lambda events, shop, output: dashboard.totals_job(events, shop.lookups, output),
    ),
}
