"""An event and profile store with the identifiers of inactive users erased.

Values are erased before writing, so they never appear in any file or earlier version of the store.
The store is append-only: no job removes what an earlier run wrote. A later cutoff therefore requires
a new store, after which the owner drops the old one entirely.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from shoptrail.catalog import query
from shoptrail.functions.times import utc_midnight
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.lookups.current import get_current_profiles, with_city, with_sex
from shoptrail.plans.shop import Shop
from shoptrail.session import sized_tasks
from shoptrail.sources.scratch import materialize, resolve_output_folder
from shoptrail.sources.store import StoredTable

ERASURE_DAY = date(2024, 3, 18)


def apply_erasure(
    events: DataFrame,
    profile_writes: DataFrame,
    locations: DataFrame,
    output: str,
    cutoff: date,
) -> DataFrame:
    """Append new input files to `retained_profiles` and `retained_events`, and return the latter.

    A user is active if a request arrived or a profile was written on or after the cutoff. Inactive
    users' profile writes are dropped. Their events, and guest events from before the cutoff, have
    the user id and IP set to null but keep the sex and city that the dashboard groups by.
    """
    cutoff_ts = utc_midnight(cutoff)
    recent_events = events.filter(col("received_at") >= cutoff_ts).select("user_id")
    recent_writes = profile_writes.filter(col("written_at") >= cutoff_ts).select(
        "user_id"
    )
    active_users = filter_not_null(
        recent_events.union(recent_writes), "user_id"
    ).distinct()
    active_users = materialize(active_users.withColumn("is_active", lit(True)))
    is_guest = col("user_id").isNull()

    def anonymize_events(df: DataFrame) -> DataFrame:
        # Fetch all user attributes in one join. Shuffle hash joins avoid sorting the events, so
        # they are shuffled twice regardless of size and never spill.
        profiles = get_current_profiles(profile_writes)
        users = with_sex(
            active_users.join(profiles.select("user_id"), "user_id", "full"), profiles
        )
        geolocated = with_city(df, locations.hint("shuffle_hash"))
        is_erased = when(is_guest, col("received_at") < cutoff_ts).otherwise(
            isnull("is_active")
        )
        return balanced_join(
            geolocated, users.hint("shuffle_hash"), "user_id", "left"
        ).select(
            *(when(~is_erased, col(name)).alias(name) for name in ("user_id", "ip")),
            *("ts", "action_url", "received_at", "sex", "city"),
            is_erased.alias("erased"),
        )

    def drop_inactive_users(df: DataFrame) -> DataFrame:
        flagged = balanced_join(df, active_users, "user_id", "left")
        return flagged.filter(is_guest | col("is_active")).drop("is_active")

    def append_new_files(
        name: str, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        table = StoredTable(df.sparkSession, f"{output}/{name}")
        if (metadata := table.latest_note()) and metadata[
            "cut_off"
        ] != cutoff.isoformat():
            raise ValueError(
                f"{output} has the cut-off {metadata['cut_off']}; use a new folder"
            )
        new_rows, files = table.new_files(df)
        if files or not metadata:
            table.append(
                transform(new_rows),
                note={"cut_off": cutoff.isoformat(), "files": files},
            )
        return table.read()

    with sized_tasks(events):
        append_new_files("retained_profiles", profile_writes, drop_inactive_users)
        return append_new_files("retained_events", events, anonymize_events)


@query
def erase_inactive_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = ERASURE_DAY,
) -> DataFrame:
    """Store events and profiles without the ids and IP addresses of inactive users."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return apply_erasure(
        shop.events(), shop.table("user_profiles"), shop.locations(), output, as_of
    )
