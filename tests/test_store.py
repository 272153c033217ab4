"""Tests for stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from shoptrail.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    get_shared_folder,
    short_lived_scratch,
)
from shoptrail.sources.store import KeyedTable, StoredTable, sum_by
from tests.compare import assert_same_rows
from tests.made_up import make_df


def counts(spark, **totals):
    return make_df(spark, "key string, total bigint", totals.items())


def counters(spark, path, max_pending=0):
    return KeyedTable(spark, path, combine=sum_by("key"), max_pending=max_pending)


@pytest.mark.parametrize("max_pending", [0, 2])
def test_upsert_merges_by_key_and_is_idempotent_per_load(spark, output, max_pending):
    for load_id in ["a", "b", "b", "c", "d", "a", "e"]:
        counters(spark, output, max_pending).upsert(
            counts(spark, all=1, **{load_id: 2}), load_id
        )
    table = counters(spark, output, max_pending)
    assert_same_rows(table.read(), [("all", 5), *((load_id, 2) for load_id in "abcde")])
    assert len(table.folders()) <= max_pending + 1


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, output):
    table = counters(spark, output, max_pending=2)
    table.upsert(
        spark.range(50_000).selectExpr("md5(string(id)) AS key", "1L AS total"), "large"
    )
    [base_folder] = table.folders()
    for load_id in "abcdefg":
        table.upsert(counts(spark, hot=1), load_id, note=load_id)
        table.prune(keep_versions=1)
    assert (
        table.folders()[0] == base_folder
        and len(list(Path(output).glob("commit=*"))) <= 3
    )
    assert_same_rows(table.read().groupBy("total").count(), [(1, 50_000), (7, 1)])
    assert table.latest_note() == "g"


def test_replace_resets_load_ids_but_keeps_streaming_batch_id(spark, output):
    table = counters(spark, output)
    for _ in range(2):
        table.replace(counts(spark, rebuilt=1))
        table.upsert(counts(spark, loaded=1), "load")
        table.upsert(counts(spark, streamed=1), "batch-0")
    assert_same_rows(table.read(), [("rebuilt", 1), ("loaded", 1)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, output):
    table = counters(spark, output)
    table.upsert(counts(spark, a=1), "first")
    with pytest.raises(PySparkException):
        table.upsert(
            counts(spark, a=0).withColumn("total", expr("1 DIV total")), "second"
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(counts(spark, a=2), "second")
    assert_same_rows(table.read(), [("a", 3)])


def test_reads_have_snapshot_isolation(spark, output):
    table = StoredTable(spark, output)
    table.replace(counts(spark, old=1))
    snapshot_df = table.read()
    table.replace(counts(spark, new=2))
    assert_same_rows(snapshot_df, [("old", 1)])
    assert_same_rows(table.read(), [("new", 2)])


def test_prune_retains_commits_from_other_runs(spark, output):
    counters(spark, output).upsert(counts(spark, a=1), "earlier")
    table = counters(spark, output)
    for load_id in "wxyz":
        table.upsert(counts(spark, a=1), load_id)
    table.prune(keep_versions=2)
    assert [load_id for load_id in ["earlier", *"wxyz"] if table.has_load(load_id)] == [
        "earlier",
        "y",
        "z",
    ]
    assert_same_rows(table.read(), [("a", 5)])


def test_missing_table_and_invalid_load_id_raise(spark, output):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()
    with pytest.raises(ValueError):
        StoredTable(spark, output).append(counts(spark), "../elsewhere")


def test_short_lived_scratch_uses_shared_folder_and_is_deleted_on_exit(spark):
    with short_lived_scratch(spark):
        path = Path(
            materialize(counts(spark, a=1)).inputFiles()[0].removeprefix("file:")
        )
        assert path.exists() and path.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not path.parent.exists()


def test_materialize_with_cleanup_deletes_intermediate_results(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(folder.iterdir())
    result_df = materialize_with_cleanup(
        spark, lambda: materialize(counts(spark, a=1)).distinct()
    )
    assert len(set(folder.iterdir()) - paths_before) == 1
    assert_same_rows(result_df, [("a", 1)])


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
