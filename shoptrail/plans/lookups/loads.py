"""Upsert writes into stored lookup tables. Batches may arrive out of order or more than once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.catalog import query
from shoptrail.operators.joins import latest_per_key
from shoptrail.plans.lookups.current import (
    SERVICE,
    Lookups,
    choose_locations,
    decode_locations,
    decode_prices,
    decode_profiles,
)
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import KeyedTable, StoredTable, publish


@dataclass(frozen=True)
class StoredLookup:
    """A lookup table definition: table name, key column, version column and decoder."""

    name: str
    key: str
    version: str
    decode: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, folder: str) -> KeyedTable:
        keep_latest = partial(latest_per_key, key=self.key, version=self.version)
        return KeyedTable(
            spark, f"{folder}/{self.name}", sort_by=[self.key], combine=keep_latest
        )

    def load(self, writes: DataFrame, folder: str) -> DataFrame:
        """Upsert writes, quarantine null-key rows in `<name>_rejects` and return the table."""
        spark = writes.sparkSession
        null_key_rows = writes.filter(col(self.key).isNull())
        StoredTable(spark, f"{folder}/{self.name}_rejects").append_new(
            null_key_rows, self.version
        )
        table = self.table(spark, folder)
        table.upsert(table.combine(self.decode(writes)))
        return table.read()


GOODS = StoredLookup("goods", "goods_id", "write_id", decode_prices)
USERS = StoredLookup("users", "user_id", "write_id", decode_profiles)
LOCATIONS = StoredLookup("locations", "ip", "fetch_id", decode_locations)


def read_stored_lookups(
    spark: SparkSession, folder: str, city_source: str = SERVICE
) -> Lookups:
    """Read the three lookups as last loaded. `city_source` must be one of `CITY_SOURCES`."""
    goods, users, service_locations = (
        lookup.table(spark, folder) for lookup in (GOODS, USERS, LOCATIONS)
    )
    manual_locations = StoredTable(spark, f"{folder}/listed_places")
    return Lookups(
        goods.read(),
        users.read(),
        choose_locations(city_source, service_locations.read, manual_locations.read),
    )


@query
def load_goods_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert price writes into the stored goods lookup."""
    return GOODS.load(
        Shop(spark, data_dir).table("goods_prices"),
        resolve_output_folder(spark, output),
    )


@query
def load_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert profile writes into the stored user lookup."""
    return USERS.load(
        Shop(spark, data_dir).table("user_profiles"),
        resolve_output_folder(spark, output),
    )


@query
def load_ip_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert geolocation responses into the stored lookup of city and coordinates per IP."""
    responses = Shop(spark, data_dir).table("location_docs")
    return LOCATIONS.load(responses, resolve_output_folder(spark, output))


@query
def load_ip_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the stored lookup built from the manual IP list."""
    manual_locations = Shop(spark, data_dir).places().sortWithinPartitions("ip")
    return publish(
        manual_locations, f"{resolve_output_folder(spark, output)}/listed_places"
    )
