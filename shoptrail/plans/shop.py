"""Access to the jobs' input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.logs.parsing import parse_lines
from shoptrail.plans.lookups.current import (
    SERVICE,
    Lookups,
    choose_locations,
    get_current_locations,
    get_current_prices,
    get_current_profiles,
    listed_places,
)
from shoptrail.sources.tables import read_table, stream_table, get_table_path


@dataclass(frozen=True)
class Shop:
    """Reader for the tables in `data_dir`. Each read re-lists the files to get the latest data."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return get_table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        return read_table(self.spark, self.path(name), name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        return stream_table(self.spark, self.path(name), name, files_per_batch)

    def events(self) -> DataFrame:
        """Read the archived request events."""
        return self.table("access_events")

    def log_events(self) -> DataFrame:
        """Parse request events from the valid lines of the raw access log."""
        return parse_lines(self.table("access_log"))

    def price_writes(self) -> DataFrame:
        """Read the full write history of the price list."""
        return self.table("goods_prices")

    def goods(self) -> DataFrame:
        """Return the current price for each goods id."""
        return get_current_prices(self.price_writes())

    def users(self) -> DataFrame:
        """Return the current profile for each user id."""
        return get_current_profiles(self.table("user_profiles"))

    def locations(self) -> DataFrame:
        """Return the current city and coordinates for each IP."""
        return get_current_locations(self.table("location_docs"))

    def places(self) -> DataFrame:
        """Return one city per IP from the manually maintained list."""
        return listed_places(self.table("ip_list"))

    def lookups(self, city_source: str = SERVICE) -> Lookups:
        """Return the dashboard's lookup tables. `city_source` is one of `CITY_SOURCES`."""
        locations = choose_locations(city_source, self.locations, self.places)
        return Lookups(self.goods(), self.users(), locations)
