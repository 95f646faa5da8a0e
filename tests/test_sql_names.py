"""Tests for registering stored tables in the Spark SQL catalog."""

import subprocess
import sys
import uuid
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

import feedyard
from feedyard.plans.deleting import delete_where
from feedyard.plans.maintenance import compact_table, migrate_table
from feedyard.plans.timeoff.staging import FULL, RECENT, get_feed_table, stage_by_feed
from feedyard.plans.warehouse.publishing import PROFILE, TIME_OFF, publish_warehouse
from feedyard.sources.buckets import BucketSpec
from feedyard.sources.feeds import PROFILE_LOG_SCHEMA, read_feed, stage_feed
from feedyard.sources.sql_names import name_table, register_names, tidy_catalog
from feedyard.sources.store import Store
from tests.support import (
    SimulatedCrash,
    parse_timestamp,
    final_plan,
    create_df,
    rows,
    sample_dir,
    values,
    write_parquet,
)


@pytest.fixture
def database():
    return f"db_{uuid.uuid4().hex}"


def list_data_files(folder):
    return sorted(folder.rglob("part-*"))


@pytest.mark.parametrize("partition_by", [None, "kind"])
def test_catalog_view_reflects_only_committed_changes(
    spark, tmp_path, database, partition_by
):
    store = Store(spark, str(tmp_path / "it's 100% ${odd} [1]"))
    schema = "id long, kind string"
    table = store.table("t", partition_by=partition_by)
    view_name = f"{database}.units"
    table.create(create_df(spark, schema, [(1, "a/b=c%"), (2, None)]))
    name_table(table, database, "units")
    initial_df = spark.table(view_name)

    reopened_table = Store(spark, store.folder).table("t")
    reopened_table.append(create_df(spark, schema, [(3, "a/b=c%")]))
    delete_where(reopened_table.snapshot(), F.col("id") == 2)
    compact_table(reopened_table)
    assert rows(spark.sql(f"SELECT * FROM {view_name}")) == [
        (1, "a/b=c%"),
        (3, "a/b=c%"),
    ]

    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.table(view_name).where(
                F.assert_true(F.col("id") < 3, "broken").isNull()
            )
        )
    assert values(spark.newSession().table(view_name), "id") == [1, 3]
    table.replace(spark.table(view_name).limit(0))
    assert (rows(spark.table(view_name)), spark.table(view_name).columns) == (
        [],
        ["id", "kind"],
    )
    assert rows(initial_df) == [(1, "a/b=c%"), (2, None)]


def test_added_column_is_visible_without_rewriting_data(
    spark, store, tmp_path, database
):
    table = store.table("t")
    table.create(create_df(spark, "id long, code int", [(1, 7)]))
    name_table(table, database)
    files_before = list_data_files(tmp_path)
    migrate_table(table, add={"is gone": "boolean"})
    assert (rows(spark.table(f"{database}.t")), list_data_files(tmp_path)) == (
        [(1, 7, None)],
        files_before,
    )

    table.append(
        create_df(spark, "id long, code int, `is gone` boolean", [(2, 8, True)])
    )
    migrate_table(table, retype={"code": "string"})
    assert (
        rows(spark.table(f"{database}.t"))
        == rows(table.read())
        == [(1, None, "7"), (2, True, "8")]
    )


def test_added_column_is_null_even_if_present_in_adopted_file(
    store, tmp_path, database
):
    write_parquet(tmp_path / "raw.parquet", "id long, note string", [(1, "hidden")])
    table = store.table("t")
    table.adopt(str(tmp_path / "raw.parquet"), "id long")
    with pytest.raises(ValueError, match="is a file"):
        name_table(table, database)
    migrate_table(table, add={"note": "string"})
    assert rows(table.read()) == [(1, None)]


def test_name_conflicts_are_rejected_and_drop_database_preserves_data(
    spark, store, database
):
    for name in "ab":
        store.table(name).create(create_df(spark, "id string", [(name,)]))
    name_table(store.table("a"), database)
    spark.sql(f"CREATE VIEW {database}.b AS SELECT 1")
    for existing_name in "ab":
        with pytest.raises(FileExistsError):
            name_table(store.table("b"), database, existing_name)

    spark.sql(f"DROP DATABASE {database} CASCADE")
    register_names(store)
    assert rows(spark.table(f"{database}.a")) == [
        ("a",)
    ] and not spark.catalog.tableExists(f"{database}.b")


def test_catalog_cleanup_drops_stale_entries_without_deleting_files(
    spark, store, tmp_path, database
):
    table = store.table("t")
    table.create(spark.range(1))
    name_table(table, database, "Units")
    for row_id in (1, 2):
        table.replace(create_df(spark, "id long, note string", [(row_id, "new")]))
    spark.sql(f"CREATE VIEW {database}.units_folders_by_hand AS SELECT 1")
    files_before = list_data_files(tmp_path)
    tidy_catalog(store)

    (backing_table,) = [
        entry.name
        for entry in spark.catalog.listTables(database)
        if entry.tableType != "VIEW"
    ]
    assert spark.sql(f"SHOW PARTITIONS {database}.{backing_table}").count() == 1
    assert spark.catalog.tableExists(f"{database}.units_folders_by_hand")
    assert (rows(spark.table(f"{database}.units")), list_data_files(tmp_path)) == (
        [(2, "new")],
        files_before,
    )


def test_catalog_point_lookup_uses_bucket_pruning(spark, store, database, set_conf):
    set_conf({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})
    table = store.table("t", partition_by=BucketSpec(("id",), 8).expression)
    table.create(spark.range(100, numPartitions=1))
    name_table(table, database)
    result_df = spark.sql(f"SELECT id FROM {database}.t WHERE id = 42")
    assert "SelectedBucketsCount: 1 out of 8" in final_plan(result_df) and rows(
        result_df
    ) == [(42,)]


def test_warehouse_publish_retry_refreshes_stale_view_without_rewriting_data(
    spark, store, tmp_path, database
):
    data_dir = sample_dir("sf0.001")
    warehouse = Store(spark, str(tmp_path / "warehouse"))
    log = stage_feed(store, data_dir, "profile_log")
    stage_by_feed(read_feed(spark, data_dir, "timeoff_staging"), store)

    def publish():
        publish_warehouse(
            log,
            get_feed_table(store, RECENT),
            get_feed_table(store, FULL),
            warehouse,
            database,
        )

    publish()
    log.append(
        create_df(
            spark,
            PROFILE_LOG_SCHEMA,
            [
                {
                    "id": "new",
                    "_synced": parse_timestamp("2024-11-04"),
                    "_index": 1,
                    "_deleted": False,
                }
            ],
        )
    )
    with mock.patch(
        "feedyard.sources.store.refresh_names", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        publish()
    assert spark.table(f"{database}.{PROFILE}").where("id = 'new'").isEmpty()

    files_before = list_data_files(tmp_path / "warehouse")
    publish()
    assert list_data_files(tmp_path / "warehouse") == files_before
    for name in (PROFILE, TIME_OFF):
        assert (
            rows(spark.table(f"{database}.{name}"))
            == rows(warehouse.table(name).read())
            != []
        )


def test_separate_process_registers_tables_without_copying_data(
    spark, store, tmp_path, database
):
    store.table("t").create(create_df(spark, "name string", [("Unit 412",)]))
    name_table(store.table("t"), database)
    files_before = list_data_files(tmp_path)
    command = [
        sys.executable,
        "-m",
        "feedyard",
        "--conf",
        f"spark.sql.warehouse.dir={tmp_path}/catalog",
        "run-sql",
    ]
    command += [
        "--store",
        store.folder,
        "--statement",
        f"SELECT upper(name) FROM {database}.t",
    ]
    result = subprocess.run(
        command,
        cwd=Path(feedyard.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "UNIT 412" in result.stdout and list_data_files(tmp_path) == files_before
