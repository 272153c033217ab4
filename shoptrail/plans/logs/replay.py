"""Export recorded actions as log lines for replay through the regular log pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from shoptrail.catalog import query
from shoptrail.functions.urls import url_for_action
from shoptrail.plans.logs.parsing import format_line
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import StoredTable


def render_actions(actions: DataFrame) -> DataFrame:
    """Add either a formatted log `line` or a rejection `reason` to each action.

    The format has no quoting, so a tab or line break inside a value would shift the fields.
    """
    url = url_for_action("action_kind", "argument")
    reason = (
        when(col("argument").isNull(), "no_argument")
        .when(url.isNull(), "unknown_kind")
        .when(
            concat_ws("", "user_id", "ip", "argument").rlike(r"[\t\n\r]"),
            "holds_separator",
        )
    )
    return actions.withColumn("reason", reason).withColumn(
        "line", when(col("reason").isNull(), format_line(url))
    )


def export_actions(actions: DataFrame, output: str) -> DataFrame:
    """Replace the text files in `replay_lines` and the rows in `unexported_actions`."""
    spark = actions.sparkSession
    rendered = render_actions(actions)
    exported = rendered.filter(col("reason").isNull()).select("action_id", "line")
    rejected = rendered.filter(col("reason").isNotNull()).drop("line")
    StoredTable(spark, f"{output}/unexported_actions").replace(rejected)
    StoredTable(spark, f"{output}/replay_lines", format="text").replace(
        exported.select(col("line").alias("value"))
    )
    return exported


@query
def render_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an export, returning each recorded action's log line or rejection reason."""
    rendered = render_actions(Shop(spark, data_dir).table("replay_actions"))
    return rendered.select("action_id", "line", "reason")


@query
def replay_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export recorded actions as access log text files."""
    actions = Shop(spark, data_dir).table("replay_actions")
    return export_actions(actions, resolve_output_folder(spark, output))
