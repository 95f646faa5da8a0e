"""Tests for the table store and the landing area."""

import shutil

import pytest
from pyspark.sql import functions as F

from feedyard.plans.deleting import delete_where
from feedyard.plans.maintenance import compact_table, delete_absent_rows, migrate_table
from feedyard.sources import files
from feedyard.sources.landing import RECEIPTS, LandingBatch
from feedyard.sources.store import Store
from tests.support import parse_timestamp, create_df, rows, values, write_parquet


def create_ids_df(spark, *ids):
    return create_df(spark, "id long", [(row_id,) for row_id in ids]).coalesce(1)


def create_failing_df(spark):
    return spark.range(4).select(
        F.when(F.col("id") < 3, F.col("id"))
        .otherwise(F.raise_error("broken"))
        .alias("id")
    )


def test_table_can_be_overwritten_from_its_own_data(spark, store):
    table = store.table("t")
    table.create(create_ids_df(spark, 1, 2))
    original_df = table.read()
    table.replace(original_df.withColumn("id", F.col("id") * 10))
    assert (values(original_df, "id"), values(table.read(), "id")) == ([1, 2], [10, 20])


def test_multi_table_publish_is_atomic(spark, store):
    first = store.table("first")
    second = store.table("second")
    store.publish(
        [
            first.replacing(create_ids_df(spark, 1)),
            second.replacing(create_ids_df(spark, 1)),
        ],
        {"run": 1},
    )
    with pytest.raises(Exception, match="broken"):
        store.publish(
            [
                first.replacing(create_ids_df(spark, 2)),
                second.replacing(create_failing_df(spark)),
            ],
            {"run": 2},
        )
    assert (
        values(first.read(), "id"),
        values(second.read(), "id"),
        store.mark("run"),
    ) == ([1], [1], 1)


def test_invalid_table_operations_raise(spark, store, tmp_path):
    table = store.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(create_ids_df(spark, 1))
    with pytest.raises(FileExistsError):
        table.create(create_ids_df(spark, 2))
    with pytest.raises(ValueError, match="cannot take"):
        table.append(create_df(spark, "id string", [("1",)]))
    with pytest.raises(ValueError, match="must all be in"):
        Store(spark, str(tmp_path / "other")).publish(
            [table.appending(create_ids_df(spark, 2))]
        )
    with pytest.raises(ValueError, match="name of a table"):
        store.table("../t")


def test_rewrite_preserves_concurrent_appends_and_rejects_stale_snapshot(spark, store):
    table = store.table("t")
    table.append(create_ids_df(spark, 1))
    snapshot = table.snapshot()
    Store(spark, store.folder).table("t").append(create_ids_df(spark, 2))
    snapshot.rewrite(None)
    assert values(table.read(), "id") == [2]
    with pytest.raises(RuntimeError, match="two jobs"):
        snapshot.rewrite(create_ids_df(spark, 3))


@pytest.mark.parametrize("name", ["plain", "odd [1] 50% +é#/=", "", None])
def test_delete_rewrites_only_affected_partitions(spark, store, name):
    table = store.table("t", partition_by="kind")
    table.create(
        create_df(spark, "id long, kind string", [(1, name), (2, name), (3, "other")])
    )
    paths_before = set(table.snapshot().paths)
    delete_where(table.snapshot(), F.col("id") == 1)
    assert rows(table.read()) == [(2, name), (3, "other")]
    assert [
        path.rpartition("=")[2]
        for path in paths_before.intersection(table.snapshot().paths)
    ] == ["other"]


def test_adopted_and_replaced_files_are_never_deleted(spark, store, tmp_path):
    write_parquet(tmp_path / "raw" / "a.parquet", "id long", [(1,), (2,), (3,)])
    table = store.table("t")
    table.adopt(str(tmp_path / "raw"), "id long")
    delete_where(table.snapshot(), F.col("id") == 1)
    old_snapshot = table.snapshot()
    for row_id in (2, 9):
        delete_where(table.snapshot(), F.col("id") == row_id)
    assert (values(table.read(), "id"), values(old_snapshot.rows, "id")) == (
        [3],
        [2, 3],
    )
    assert (
        store.unused_paths() == old_snapshot.locations
        and (tmp_path / "raw" / "a.parquet").exists()
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_write_times_out_while_another_process_holds_lock(
    spark, tmp_path, monkeypatch, set_conf, mounted
):
    monkeypatch.setattr(files, "LOCK_PATIENCE_SECONDS", 0.1)
    set_conf({"fs.viewfs.mounttable.locks.link./store": tmp_path.as_uri()})
    table = Store(spark, str(tmp_path) if mounted else "viewfs://locks/store").table(
        "t"
    )
    table.append(create_ids_df(spark, 1))
    (tmp_path / "_current.json.lock").touch()
    with pytest.raises(TimeoutError, match="_current.json.lock"):
        table.append(create_ids_df(spark, 2))
    (tmp_path / "_current.json.lock").unlink()
    table.append(create_ids_df(spark, 3))
    assert values(table.read(), "id") == [1, 3]


def test_store_metadata_matches_via_local_mount_and_hadoop(spark, tmp_path, set_conf):
    set_conf({"fs.viewfs.mounttable.marks.link./store": tmp_path.as_uri()})
    local_store, hadoop_store = (
        Store(spark, f"{root}/odd [1] 50%")
        for root in (tmp_path, "viewfs://marks/store")
    )
    assert local_store.marks() == hadoop_store.marks() == {}
    marks = {f"café {i}": i for i in range(2000)}
    local_store.publish(
        [local_store.table("t").replacing(create_ids_df(spark, 1))], marks
    )
    assert local_store.marks() == hadoop_store.marks() == marks
    assert (
        local_store.table("t").snapshot().paths
        == hadoop_store.table("t").snapshot().paths
    )


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    for row_id in range(5):
        store.table("t").append(create_ids_df(spark, row_id))
    copied_table = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    ).table("t")
    assert values(copied_table.read(), "id") == [0, 1, 2, 3, 4]
    assert all("/copy/" in path for path in copied_table.snapshot().locations)


def test_batch_retry_overwrites_only_its_own_rows_in_specified_tables(spark, store):
    now = parse_timestamp("2024-11-04")
    LandingBatch(store, "hr", 1).land(
        {"a": create_ids_df(spark, 1), "b": create_ids_df(spark, 1)}, now
    )
    LandingBatch(store, "hr", 11).land({"a": create_ids_df(spark, 11)}, now)
    LandingBatch(store, "fleet", 1).land({"c": create_ids_df(spark, 1)}, now)
    receipt_df = LandingBatch(store, "hr", 1).land(
        {"a": create_ids_df(spark, 2, 3), "empty": create_ids_df(spark)},
        now,
        {"a": "a_json"},
    )

    assert rows(receipt_df) == [
        ("a", 2, 0, "hr", 1, now),
        ("empty", 0, 0, "hr", 1, now),
    ]
    assert rows(store.table("a").read()) == [
        (11, 11, 0, now),
        (2, 1, 0, now),
        (3, 1, 1, now),
    ]
    assert [
        store.table(name).read().count() for name in ("b", "c", "a_json", RECEIPTS)
    ] == [1, 1, 2, 5]


@pytest.mark.parametrize(
    "upkeep",
    [
        compact_table,
        lambda table: migrate_table(table, retype={"id": "bigint"}),
        lambda table: delete_where(table.snapshot(), F.col("id") == 0),
        lambda table: delete_absent_rows(table, table.spark.range(1, 9), "id"),
    ],
    ids=["compaction", "migration", "delete", "delete absent"],
)
def test_batch_retry_overwrites_its_rows_after_table_maintenance(spark, store, upkeep):
    now = parse_timestamp("2024-11-04")
    table = store.table("a")
    LandingBatch(store, "hr", 1).land({"a": spark.range(5, numPartitions=3)}, now)
    LandingBatch(store, "hr", 2).land({"a": spark.range(7, 9, numPartitions=2)}, now)
    paths_before = table.snapshot().paths
    upkeep(table)
    assert table.snapshot().paths != paths_before and values(
        LandingBatch(store, "hr", 2).read("a").rows, "id"
    ) == [7, 8]
    LandingBatch(store, "hr", 1).land({"a": create_ids_df(spark, 1)}, now)
    assert values(table.read(), "id") == [1, 7, 8]
