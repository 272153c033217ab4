"""Archive web pages to WARC files with payload deduplication, and restore them."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from shoptrail.llm.tables import read_corpus_table
from shoptrail.llm.warc_source import read_warc, write_warc
from shoptrail.operators.joins import balanced_join
from shoptrail.sources.scratch import (
    materialize,
    resolve_output_folder,
    short_lived_scratch,
)

# Below this payload size, a revisit record would be larger than the response it replaces.
MIN_REVISIT_BYTES = 100

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
    **options: object,
) -> None:
    """Write one WARC record per row, with UTF-8 `html` as the payload (empty if null).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` (nulls
    last) gets the response record and the rest get revisit records. Rows with the same ID and
    payload produce duplicate records. A null `url` is stored as `about:blank`, extra columns are
    ignored, and empty input produces an empty directory.
    """
    warc_date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    digest = concat(lit("sha256:"), sha2(payload, 256))
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), digest.alias("payload_digest")
    )
    with short_lived_scratch(pages.sparkSession):
        # Keep only duplicated digests. If there are few, the join avoids shuffling the pages.
        by_digest = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
            "payload_digest"
        )
        digest_stats = by_digest.agg(
            F.min("page_id").alias("original"), count("*").alias("copies")
        )
        originals = materialize(digest_stats.filter("copies > 1").drop("copies"))
        is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
            col("page_id")
        )
        records = balanced_join(
            hashed_pages, originals, "payload_digest", "left"
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            lit(warc_date).alias("date"),
            coalesce("url", lit("about:blank")).alias("target_uri"),
            lit("application/http; msgtype=response").alias("content_type"),
            "payload_digest",
            when(is_revisit, _record_id("original")).alias("refers_to"),
            create_map(
                *(lit(PAGE_ID_FIELD), col("page_id").cast("string")),
                *(lit("WARC-Profile"), when(is_revisit, REVISIT_PROFILE)),
            ).alias("headers"),
            format_string(_HTTP_HEADER_TEMPLATE, length("payload")).alias("http_head"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        write_warc(records, archive_dir, **options)


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each archived page's `page_id`, `url` and `html`, resolving revisits to responses."""
    restored = _resolve_revisits(spark, archive_dir, html=col("payload").cast("string"))
    return restored.select("page_id", col("target_uri").alias("url"), "html")


def audit_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report how each page is stored, with size and SHA-256 recomputed from its payload."""
    size = length("payload").cast("long")
    digest = sha2("payload", 256)
    audited = _resolve_revisits(
        spark, archive_dir, payload_bytes=size, payload_digest=digest
    )
    return audited.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, then read the archive back and return a per-page audit."""
    archive_dir = resolve_output_folder(spark, output)
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return audit_archive(spark, archive_dir)


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic name-based UUID so that task retries write the same IDs."""
    md5_hex = md5(concat_ws(" ", page_id_col, "payload_digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _resolve_revisits(
    spark: SparkSession, archive_dir: str, **payload_exprs: Column
) -> DataFrame:
    """Return each page's record with `payload_exprs` evaluated on its own or referenced payload."""
    page_id = col("headers")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id")
    record_cols = [page_id, "target_uri", "record_type"]
    raw_responses = read_warc(spark, archive_dir, col("record_type") == "response")
    payload_cols = [expr.alias(name) for name, expr in payload_exprs.items()]
    responses = materialize(
        raw_responses.select(*record_cols, "record_id", *payload_cols)
    )
    revisits = read_warc(
        spark, archive_dir, col("record_type") == "revisit", payloads=False
    )
    revisits = revisits.select(*record_cols, col("refers_to").alias("record_id"))
    targets = responses.select(
        "record_id", col("page_id").alias("refers_to"), *payload_exprs
    )
    resolved = balanced_join(
        revisits, targets.dropDuplicates(["record_id"]), "record_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
