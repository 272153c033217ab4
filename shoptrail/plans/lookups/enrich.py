"""Build the denormalized event table for analysts."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.catalog import query
from shoptrail.functions.urls import paid_goods_id, searched_keyword
from shoptrail.plans.logs.parsing import FIELDS
from shoptrail.plans.lookups.current import (
    Lookups,
    with_city,
    with_price_if_paid,
    with_sex,
)
from shoptrail.plans.shop import Shop
from shoptrail.session import sized_tasks
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import publish


def enrich(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per event, with keyword, goods ID, price, sex and city where available."""
    parsed = events.select(
        *FIELDS, searched_keyword().alias("keyword"), paid_goods_id().alias("goods_id")
    )
    priced = with_price_if_paid(parsed, lookups.goods)
    return with_city(with_sex(priced, lookups.users), lookups.locations).drop(
        "lng", "lat"
    )


@query
def enrich_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write events enriched with keyword, goods ID, price, sex and city."""
    shop = Shop(spark, data_dir)
    enriched = enrich(shop.events(), shop.lookups())
    with sized_tasks(shop.events()):
        return publish(
            enriched, f"{resolve_output_folder(spark, output)}/enriched_events"
        )
