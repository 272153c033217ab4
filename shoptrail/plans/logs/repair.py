"""Recover requests from malformed log lines that would otherwise be rejected or miscounted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from shoptrail.catalog import query
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.reshape import union_with_label
from shoptrail.plans.logs.parsing import SEPARATOR, is_valid_line
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize

_IP = r"[0-9a-f.:]+"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_URL = r"/[^\t]*"

_INTACT = rf"^([0-9 -]*)\t([^\t]*)\t{_TIME}\t{_URL}\z"
_ALIGNED = rf"^[^\t]*\t{_IP}\t{_TIME}\t{_URL}\z"
_MISALIGNED = rf"^\t*([^\t]*(?=\t)|[0-9]*)[ \t]+({_IP})[ \t]+({_TIME})[ \t]+({_URL})\z"

# Matches the tab between a user ID and the following IP and timestamp. A well-formed line has one.
_BOUNDARY = rf"\t(?=[^\t]*\t{_TIME}\t)"


def repair_lines(lines: DataFrame) -> DataFrame:
    """Repair malformed lines, returning `line_id`, `part`, `line`, `damage` and `replaces_counted`.

    A `misaligned` line has spaces instead of tabs, or extra separators. A `glued` line is several
    records concatenated without newlines; if it can only be partly split, any part that still has
    multiple records is labeled `still_glued`. Many malformed lines are already counted as one
    request, and `replaces_counted` flags the corresponding part. To avoid double counting, send
    only the other parts downstream, or backfill from `build_repaired_log`.
    """
    is_misaligned = _matches(_MISALIGNED) & ~_matches(_ALIGNED)
    misaligned = lines.filter(is_misaligned).select(
        "line_id",
        lit(1).alias("part"),
        "line",
        is_valid_line().alias("replaces_counted"),
    )
    realigned = concat_ws(
        SEPARATOR, *(_extract_group(_MISALIGNED, index) for index in (1, 2, 3, 4))
    )
    return union_with_label(
        "damage", misaligned=misaligned, glued=_split_glued(lines)
    ).select(
        "line_id",
        "part",
        when(is_misaligned, realigned).otherwise(col("line")).alias("line"),
        when(_is_glued(), "still_glued").otherwise(col("damage")).alias("damage"),
        "replaces_counted",
    )


def build_repaired_log(lines: DataFrame) -> DataFrame:
    """Return `line_id` and `line` for the full log, with repaired lines replacing the originals."""
    repaired = materialize(repair_lines(lines).select("line_id", "line"))
    return (
        lines.join(repaired, "line_id", "left_anti")
        .select(repaired.columns)
        .union(repaired)
    )


def _split_glued(lines: DataFrame) -> DataFrame:
    """Split concatenated records before each user ID after the first.

    In `/pay/711`, the boundary between the URL and the next user ID is ambiguous. Choose the
    candidate ID that occurs most often with the next record's IP in well-formed lines. If no
    candidate matches, split only when the text cannot end in an ID, which means the next record is
    a guest request. Lines that cannot be split are omitted from the result.
    """
    ip_user_counts = (
        lines.filter(_matches(_INTACT))
        .groupBy(
            _extract_group(_INTACT, 2).alias("ip"),
            _extract_group(_INTACT, 1).alias("user_id"),
        )
        .count()
    )
    trailing_digit_count = length("head") - length(rtrim("head", lit("0123456789")))
    max_id_length = length("head") - length(rtrim("head", lit("0123456789 -")))
    segments = col("pieces")
    segment_pairs = arrays_zip(
        segments, F.slice(segments, 2, size(segments)).alias("next")
    )
    next_ip = when(col("pos") > 0, substring_index("col.next", SEPARATOR, 1))
    candidates = (
        lines.filter(_is_glued())
        .withColumns({"counted": is_valid_line(), "pieces": split("line", _BOUNDARY)})
        .select("line_id", "counted", posexplode(segment_pairs))
        .select(
            "line_id",
            "counted",
            "pos",
            col("col.pieces").alias("head"),
            next_ip.alias("ip"),
        )
        .withColumn(
            "taken",
            explode(sequence(least(trailing_digit_count, lit(1)), max_id_length)),
        )
        .withColumn("user_id", right("head", "taken"))
    )
    scored_candidates = balanced_join(
        candidates, ip_user_counts, ["ip", "user_id"], "left"
    )
    prefix = left("head", length("head") - col("taken"))
    is_guest = col("ip").isNotNull() & (max_id_length == 0)
    split_text = when(
        col("count").isNotNull() | is_guest, concat_ws("\n", prefix, "user_id")
    )
    segment = struct("pos", coalesce(split_text, "head").alias("text"))
    sorted_segments = sort_array(collect_list(segment))
    parts = posexplode("parts").alias("part", "line")
    return (
        top_k_per_group(scored_candidates, ["line_id", "pos"], 1, ["count", "taken"])
        .groupBy("line_id", "counted")
        .agg(split(array_join(sorted_segments["text"], SEPARATOR), "\n").alias("parts"))
        .filter(size("parts") > 1)
        .select("line_id", "counted", parts)
        .withColumn("replaces_counted", col("counted") & (col("part") == 0))
        .withColumn("part", col("part") + 1)
    )


def _is_glued() -> Column:
    return regexp_count("line", lit(_BOUNDARY)) > 1


def _matches(pattern: str) -> Column:
    return col("line").rlike(pattern)


def _extract_group(pattern: str, group_index: int) -> Column:
    return regexp_extract("line", pattern, group_index)


@query
def repair_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair misaligned and concatenated lines in both logs, recording the source in `log`."""
    shop = Shop(spark, data_dir)
    logs = union_with_label(
        "log", **{name: shop.table(name) for name in ("access_log", "fleet_log")}
    )
    # The logs share users and IPs, but line IDs are only unique per log, so use a composite key.
    repaired = repair_lines(
        logs.select(struct("log", "line_id").alias("line_id"), "line")
    )
    return repaired.select("line_id.line_id", *repaired.columns[1:], "line_id.log")
