"""Tests for WARC round trips, third-party files, predicate pushdown and corruption handling."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from shoptrail.llm.archiving import (
    archive_pages,
    archived_pages,
    audit_archive,
    restore_pages,
)
from shoptrail.llm.warc_records import CorruptArchiveError, serialize_record
from shoptrail.llm.warc_source import FULL_SCHEMA, HEADER_SCHEMA, WarcReader, read_warc
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    get_final_plan,
    collect_rows,
)
from tests.llm.corpora import run_corpus_sql, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_CONTENT_TYPE_HEADER = b"Content-Type: application/http; msgtype=response\r\n"


def make_record(headers, block):
    return b"WARC/1.0\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


# Synthetic records that mimic the output of a third-party writer.
EXTERNAL_RECORDS = [
    make_record(
        b"warc-type:warcinfo\r\nNote: one\r\n two\r\nNote: three\r\n",
        b"WARC/1.0\r\n\r\n",
    ),
    make_record(
        b"WARC-Type: response\r\nWARC-Target-URI: http://a.test/\r\n"
        + HTTP_CONTENT_TYPE_HEADER,
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n",
    ),
    make_record(
        b"WARC-Type: response\r\nWARC-Target-URI: http://b.test/x\r\n"
        + HTTP_CONTENT_TYPE_HEADER,
        b"HTTP/1.0 404 Not Found\n\n" + b"\xff\x00" * 9_000,
    ),
    make_record(b"WARC-Type: resource\r\nWARC-Target-URI: ftp://a.test/\r\n", b""),
]
LAYOUTS = {
    "plain.warc": b"".join(EXTERNAL_RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, EXTERNAL_RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(EXTERNAL_RECORDS)),
}


def read_directly(path, *filters, schema=FULL_SCHEMA, **options):
    reader = WarcReader(StructType.fromDDL(schema), {"path": str(path), **options})
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.fixture
def foreign_dir(tmp_path):
    for name, content in LAYOUTS.items():
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


@pytest.mark.parametrize("compressed", [True, False])
def test_pages_round_trip(spark, output, compressed):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00" * 9
    rows = [(n, f"http://a.test/{n}", edge_case_html) for n in range(50, 5, -1)]
    rows += [(n, "u", "é" * 50) for n in (61, 60, None)] + [
        (n, "u", "x" * 99) for n in (62, 63)
    ]
    rows += [(64, "u", None), (65, "u", ""), (66, "u", "long " * 10**6)]
    rows += [(67, "u", "y" * 200)] * 2
    invalid_url_rows = [(68, None, "a"), (69, "http://b.test/\r\nWARC-Type: x", "b")]
    pages = with_conflicting_columns(
        table(spark, rows + invalid_url_rows, PAGES_SCHEMA)
    )
    archive_pages(pages, output, compressed=compressed, fileBytes=3_000)

    rows += [(68, "about:blank", "a"), (69, "http://b.test/%0D%0AWARC-Type: x", "b")]
    assert_same_rows(
        restore_pages(spark, output), [(*row[:2], row[2] or "") for row in rows]
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = {edge_case_html: 6, "é" * 50: 60}.get(html, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert_same_rows(audit_archive(spark, output), expected)
    files = [file.read_bytes() for file in Path(output).iterdir()]
    assert len(files) > 3
    assert all(
        (gzip.decompress(f) if compressed else f).startswith(b"WARC/1.1\r\n")
        for f in files
    )


def test_sample_pages_match_sql(spark, sample_dir):
    expected = run_corpus_sql("archived_pages", sample_dir)
    assert_same_table(archived_pages(spark, sample_dir), expected)


def test_empty_input_produces_empty_archive(spark, output):
    archive_pages(table(spark, [], PAGES_SCHEMA), output)
    assert audit_archive(spark, output).count() == 0


def test_reads_third_party_files(spark, foreign_dir):
    actual = read_warc(spark, foreign_dir).select(
        "record_type", "headers", "http_status", "payload"
    )
    expected = [
        ("warcinfo", [("note", "one two, three")], None, b"WARC/1.0\r\n\r\n"),
        ("response", [], 200, b"hello"),
        ("response", [], 404, b"\xff\x00" * 9_000),
        ("resource", [], None, b""),
    ]
    assert_same_rows(actual, expected * len(LAYOUTS))


def test_predicate_pushdown_matches_spark_filtering(spark, foreign_dir):
    records = read_warc(spark, foreign_dir)
    baseline_df = spark.createDataFrame(records.toArrow())
    for predicate in [
        "record_type = 'response' AND http_status >= 400",
        "record_type IN ('warcinfo', 'resource') AND content_length < 5",
        "target_uri NOT LIKE 'http:%' AND file LIKE '%.gz'",
        "target_uri LIKE '%a.test%' AND NOT http_status <=> 200",
        "target_uri IS NULL",
    ]:
        pushdown_df = read_warc(spark, foreign_dir, predicate)
        expected = collect_rows(baseline_df.filter(predicate))
        assert_same_rows(pushdown_df, expected)
        assert "Filter (SPARK_PARTITION_ID() >= 0)\n" in get_final_plan(pushdown_df)
        assert get_final_plan(pushdown_df).count("Filter ") == 1
        assert_same_rows(records.filter(predicate), expected)
    assert records.count() == 12
    responses, non_responses = (
        records.filter(f"record_type {op} 'response'") for op in ("=", "!=")
    )
    assert_same_rows(
        responses.union(non_responses).union(records), collect_rows(baseline_df) * 2
    )
    assert read_warc(spark, foreign_dir, "length(payload) = 5").count() == 3


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    block = random.Random(14).randbytes(200_000)
    corrupt_record = bytearray(
        serialize_record({"WARC-Type": "resource"}, block, compressed=True)
    )
    # Corrupt the payload so that decompressing it fails.
    corrupt_record[100_000:-8] = bytes(len(corrupt_record) - 100_008)
    path = tmp_path / "a.warc.gz"
    path.write_bytes(
        corrupt_record
        + serialize_record({"WARC-Type": "metadata"}, b"ok", compressed=True)
    )
    metadata_filter = datasource.EqualTo(("record_type",), "metadata")
    assert [row["payload"] for row in read_directly(path, metadata_filter)] == [b"ok"]
    assert len(read_directly(path, schema=HEADER_SCHEMA)) == 2
    with pytest.raises(PythonException, match="a.warc.gz"):
        read_warc(spark, str(path)).collect()


def test_detects_checksum_mismatch_in_selected_payload(spark, tmp_path):
    corrupt_record = bytearray(
        serialize_record({}, random.Random(15).randbytes(5_000), compressed=True)
    )
    # Corrupt the record in a way that only checksum validation detects.
    corrupt_record[-8] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record)
    with pytest.raises(CorruptArchiveError):
        read_directly(tmp_path)


@pytest.mark.parametrize("name", ["plain.warc", "members.warc.gz"])
def test_truncated_file_fails_unless_skip_damaged_is_set(spark, tmp_path, name):
    (tmp_path / name).write_bytes(LAYOUTS[name][:-140])
    with pytest.raises(CorruptArchiveError, match="breaks? off"):
        read_directly(tmp_path)
    assert len(read_directly(tmp_path, skipDamaged="true")) == 2


def test_partitioning_packs_small_files_and_ignores_incomplete_files(spark, tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc": 60,
        "c.warc": 30,
        "d.warc.open": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    options = {"path": str(tmp_path), "partitionBytes": "100"}
    partitions = WarcReader(StructType.fromDDL(FULL_SCHEMA), options).partitions()
    names = [
        [Path(split.path).stem for split in partition.value] for partition in partitions
    ]
    assert names == [["a"], ["b", "c"]]


def make_large_archive(compress):
    """Build synthetic records, some nesting archives whose gzip members appear verbatim in the outer file."""
    rng = random.Random(18)

    def make_members(count, max_size):
        return [compress(rng.randbytes(rng.randint(0, max_size))) for _ in range(count)]

    inner_archives = [make_members(count, 9_000) for count in (3, 60, 3)]
    nested = [COMPRESSORS["foreign"](b"".join(archive)) for archive in inner_archives]
    assert all(archive[1] in outer for archive, outer in zip(inner_archives, nested))
    return [
        nested[0],
        *make_members(80, 3_000),
        nested[1],
        *make_members(80, 3_000),
        nested[2],
    ]


COMPRESSORS = {
    "own": lambda block: serialize_record({}, block, compressed=True),
    "foreign": lambda block: gzip.compress(make_record(b"", block), compresslevel=0),
}


@pytest.mark.parametrize("writer", COMPRESSORS)
@pytest.mark.parametrize("part_bytes", [4_001, 70_000])
def test_splitting_large_file_preserves_records(spark, tmp_path, writer, part_bytes):
    members = make_large_archive(COMPRESSORS[writer])
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    unsplit_rows = read_directly(tmp_path)
    split_rows = read_directly(tmp_path, partitionBytes=part_bytes)
    assert len(unsplit_rows) == len(members)
    assert sorted(split_rows, key=lambda row: row["offset"]) == unsplit_rows


def test_spark_reads_file_splits_in_multiple_partitions(spark, tmp_path):
    members = make_large_archive(COMPRESSORS["foreign"])
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records = read_warc(spark, str(tmp_path), partitionBytes=70_000)
    partition_ids = [
        partition_id
        for (partition_id,) in records.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == len(members) and len(set(partition_ids)) > 3


def test_single_byte_splits_preserve_records_in_all_layouts(spark, foreign_dir):
    unsplit_rows = read_directly(foreign_dir)
    split_rows = read_directly(foreign_dir, partitionBytes=1)
    assert sorted(split_rows, key=repr) == sorted(unsplit_rows, key=repr)


@pytest.mark.parametrize("spoilt", [1, 40, 120, 161])
def test_split_reads_detect_corruption(spark, tmp_path, spoilt):
    members = make_large_archive(COMPRESSORS["foreign"])
    # Corrupt the gzip magic number so that scanning for member boundaries misses this member.
    members[spoilt] = b"?" + members[spoilt][1:]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(CorruptArchiveError):
        read_directly(tmp_path, partitionBytes=9_000)
    assert (
        len(read_directly(tmp_path, partitionBytes=9_000, skipDamaged="true")) == spoilt
    )
