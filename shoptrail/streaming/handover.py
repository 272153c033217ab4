"""Dashboard cutover from a batch backfill of topic records to the live subscription."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.times import utc_midnight
from shoptrail.functions.urls import paid_goods_id
from shoptrail.operators.joins import KeySet
from shoptrail.plans.dashboard.jobs import backfill
from shoptrail.plans.dashboard.totals import get_totals_table
from shoptrail.plans.logs.parsing import is_valid_line, get_line_field
from shoptrail.plans.lookups.current import SERVICE, Lookups, with_price
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize, resolve_output_folder
from shoptrail.sources.store import KeyedTable, sum_by
from shoptrail.sources.topics import (
    OLDEST_OFFSET,
    SHOP_TOPICS,
    TopicOffsets,
    decode_records,
    is_at_or_after_offsets,
    parse_topics,
    subscribe,
)
from shoptrail.streaming.dashboard import dashboard_job
from shoptrail.streaming.job import BATCHES_PER_REWRITE

CUTOVER_DAY = date(2024, 3, 18)


def backfill_records(
    records: DataFrame, lookups: Lookups, output: str, cutoff: date | None = None
) -> None:
    """Rebuild the dashboard from each shard's records, up to the last one received before `cutoff`.

    `read_backfilled_offsets` then returns the live job's starting offsets, and the `shards` table
    tracks statistics for both phases.
    """
    in_range = lit(True) if cutoff is None else col("broker_ts") < utc_midnight(cutoff)
    next_offset = coalesce(
        F.max(when(in_range, col("msg_offset"))) + 1, lit(OLDEST_OFFSET)
    )
    cutover_offsets: dict[str, dict[str, int]] = {}
    for topic, shard, offset in (
        records.groupBy("topic", "shard").agg(next_offset).collect()
    ):
        if shard is None:
            raise ValueError(
                "records without positions cannot be handed over; stream them instead"
            )
        cutover_offsets.setdefault(topic, {})[str(shard)] = offset
    lines = decode_records(records.filter(~is_at_or_after_offsets(cutover_offsets)))
    _get_shards_table(records.sparkSession, output).replace(
        _compute_shard_stats(lines, lookups.goods, streamed=False)
    )
    backfill(lines, lookups, output, cutover_offsets)


def read_backfilled_offsets(spark: SparkSession, output: str) -> TopicOffsets | None:
    """Return the end offsets of the backfill that built the stored totals, or None without one."""
    totals = get_totals_table(spark, output)
    return totals.note(totals.history()[0]) if totals.exists() else None


def _get_shards_table(spark: SparkSession, output: str) -> KeyedTable:
    sum_stats = sum_by("topic", "shard")
    return KeyedTable(
        spark, f"{output}/shards", combine=sum_stats, max_pending=BATCHES_PER_REWRITE
    )


def _compute_shard_stats(
    lines: DataFrame, goods: DataFrame, streamed: bool
) -> DataFrame:
    """Compute per-shard statistics for a batch of backfilled or streamed records."""
    goods_id = paid_goods_id(get_line_field("action_url")).alias("goods_id")
    counts = materialize(
        lines.groupBy("topic", "shard", goods_id).agg(
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("records"),
            count_if(~is_valid_line()).alias("rejected"),
        )
    )
    priced_counts = with_price(
        counts, KeySet.of(counts, "goods_id").narrow(goods, "goods_id")
    )
    return priced_counts.groupBy("topic", "shard").agg(
        F.max(when(lit(not streamed), col("last_offset"))).alias("backfilled_to"),
        total("records", lit(not streamed)).alias("backfilled"),
        total("records", lit(streamed)).alias("streamed"),
        total("rejected").alias("rejected"),
        total(col("records") * col("price")).alias("amount"),
    )


@query
def switch_backfill_to_live(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = CUTOVER_DAY,
    cities: str = SERVICE,
) -> DataFrame:
    """Backfill the shop's topics up to a date, stream the rest and return per-shard statistics."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    if read_backfilled_offsets(spark, output) is None:
        records = shop.table("log_messages").filter(
            col("topic").isin(parse_topics(SHOP_TOPICS))
        )
        backfill_records(records, shop.lookups(cities), output, as_of)

    offsets = read_backfilled_offsets(spark, output)
    shards = _get_shards_table(spark, output)
    lines = decode_records(
        subscribe(spark, shop.path("log_messages"), SHOP_TOPICS, start=offsets)
    )
    job = dashboard_job(lines, partial(shop.lookups, cities), output)

    def upsert_shard_stats(batch: DataFrame, load_id: str) -> None:
        shards.upsert(_compute_shard_stats(batch, shop.goods(), streamed=True), load_id)

    job.store_batches(shards, lines, upsert_shard_stats)
    return job.finish().read("shards")
