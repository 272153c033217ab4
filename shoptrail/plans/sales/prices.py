"""Price history, point-in-time price lookups and the impact of price changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    try_subtract,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import parse_integer_or_zero
from shoptrail.functions.times import HOUR, plus_seconds
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.ordered import (
    as_of_join,
    slice_by_range,
    slice_by_time,
    with_neighbours,
    with_running_sums,
)
from shoptrail.operators.reshape import filter_not_null, stack_columns
from shoptrail.plans.actions import payments
from shoptrail.plans.lookups.current import get_current_prices, with_price
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize, resolve_output_folder
from shoptrail.sources.store import publish

IMPACT_WINDOW = 72 * HOUR


def build_price_periods(price_writes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive writes at the same price."""
    is_period_start = ~col("price").eqNullSafe(col("old_price"))
    numbered = with_running_sums(
        _with_previous_price(price_writes),
        ["goods_id"],
        ["write_id"],
        own_period=is_period_start.cast("int"),
    )
    # A period's first write is also assigned to the previous period to set its `valid_to`.
    own_period = col("own_period").cast("int")
    assigned_periods = sequence(
        greatest(own_period - is_period_start.cast("int"), lit(1)), own_period
    )
    is_own_period = col("period") == own_period
    return (
        numbered.withColumn("period", explode(assigned_periods))
        .groupBy("goods_id", "period")
        .agg(
            F.max(when(is_own_period, col("price"))).alias("price"),
            count_if(is_own_period).alias("writes"),
            min_by("written_at", "write_id").alias("valid_from"),
            F.max(when(~is_own_period, col("written_at"))).alias("valid_to"),
        )
    )


def with_price_as_of(
    df: DataFrame, price_writes: DataFrame, time_col: str
) -> DataFrame:
    """Add `price_then` from the item's highest write id as of `time_col`, or null if none."""
    history = filter_not_null(price_writes, "goods_id").select(
        "goods_id",
        col("written_at").alias(time_col),
        struct("write_id", parse_integer_or_zero("price").alias("price")).alias(
            "write"
        ),
    )
    history = history.groupBy("goods_id", time_col).agg(F.max("write").alias("write"))
    joined = as_of_join(df, history, "goods_id", time_col, "write")
    return joined.withColumn("price_then", col("write.price")).drop("write")


def build_payment_ledger(events: DataFrame, price_writes: DataFrame) -> DataFrame:
    """Return each payment with its point-in-time price, the current price and the difference."""
    payment_events = payments(events).select("user_id", "ts", "goods_id")
    lookup_keys = (
        filter_not_null(payment_events, "ts").select("goods_id", "ts").distinct()
    )
    priced = balanced_join(
        payment_events,
        with_price_as_of(lookup_keys, price_writes, "ts"),
        ["goods_id", "ts"],
        "left",
    )
    return with_price(priced, get_current_prices(price_writes)).select(
        "user_id",
        "ts",
        "goods_id",
        "price_then",
        col("price").alias("price_now"),
        try_subtract("price", "price_then").alias("difference"),
    )


def count_sales_around_price_changes(
    events: DataFrame, price_writes: DataFrame, window_seconds: int = IMPACT_WINDOW
) -> DataFrame:
    """Count payments in the `window_seconds` before, and starting at, each price change.

    Both counts are differences of the item's running payment count at the window boundaries, which
    avoids a range join between price changes and payments.
    """
    change_columns = ["write_id", "goods_id", "old_price", "new_price"]
    boundaries = stack_columns(
        "mark",
        "ts",
        start=plus_seconds("written_at", -window_seconds),
        change=col("written_at"),
        end=plus_seconds("written_at", window_seconds),
    )
    boundary_rows = (
        _with_previous_price(price_writes)
        .withColumnRenamed("price", "new_price")
        .filter(col("new_price") != col("old_price"))
        .select(*change_columns, boundaries, lit(0).alias("count"))
    )
    payment_counts = (
        payments(filter_not_null(events, "ts")).groupBy("goods_id", "ts").count()
    )
    merged = materialize(
        boundary_rows.unionByName(payment_counts, allowMissingColumns=True)
    )
    timeline = slice_by_time(merged, "ts")
    # Boundary rows have a count of 0, so they sort before payments with the same timestamp.
    running_counts = with_running_sums(
        timeline, ["goods_id"], ["ts", "count"], so_far=col("count")
    )

    def get_count_at(boundary: str) -> Column:
        return F.max(when(col("mark") == boundary, col("so_far")))

    return (
        filter_not_null(running_counts, "mark")
        .groupBy(*change_columns)
        .agg(
            (get_count_at("change") - get_count_at("start")).alias("payments_before"),
            (get_count_at("end") - get_count_at("change")).alias("payments_after"),
        )
    )


def _with_previous_price(price_writes: DataFrame) -> DataFrame:
    """Return range-sliced writes with a numeric `price` and the previous write's as `old_price`."""
    priced = filter_not_null(price_writes, "goods_id").withColumn(
        "price", parse_integer_or_zero("price")
    )
    sliced = slice_by_range(priced, ["goods_id", "write_id"])
    lagged = with_neighbours(sliced, ["goods_id"], ["write_id"], ["price"], before=-1)
    return lagged.withColumn("old_price", col("before.price")).drop("before")


@query
def price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of all prices, with one validity period per price."""
    periods = build_price_periods(Shop(spark, data_dir).price_writes())
    return publish(periods, f"{resolve_output_folder(spark, output)}/price_history")


@query
def payments_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments at historical prices, showing what a rebuild at current prices would change."""
    shop = Shop(spark, data_dir)
    return build_payment_ledger(shop.events(), shop.price_writes())


@query
def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales in the three days before and after every price change."""
    shop = Shop(spark, data_dir)
    return count_sales_around_price_changes(shop.events(), shop.price_writes())
