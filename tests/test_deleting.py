"""Tests for deletes on stored tables: which rows are removed and which directories are rewritten."""

import duckdb
import pytest
from pyspark.sql import functions as F

from feedyard.plans.deleting import delete_where, plan_delete
from feedyard.plans.maintenance import delete_absent_rows
from feedyard.sources.buckets import BucketSpec
from feedyard.sources.store import Store
from tests.support import (
    create_arrow_table,
    sort_records,
    create_df,
    rows,
    stopping_at_publish,
    values,
    write_parquet,
)


def create_ids_df(spark, *ids):
    return create_df(spark, "id long", [(row_id,) for row_id in ids]).coalesce(1)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_delete_rereads_only_partially_matching_directories(
    spark, tmp_path, file_format
):
    table = Store(spark, str(tmp_path / "odd [1] 50% +é")).table(
        "a table 100%25", file_format
    )
    for ids in [(1, 2), (3, 11, None), (12, 13)]:
        table.append(create_ids_df(spark, *ids))
    full_match_path, partial_match_path, no_match_path = table.snapshot().paths

    (change,) = plan_delete(table.snapshot(), F.col("id") < 10)
    assert (
        set(change.replaced) == {full_match_path, partial_match_path}
        and len(change.rows.inputFiles()) == 1
    )
    table.store.publish([change])
    assert no_match_path in table.snapshot().paths and values(table.read(), "id") == [
        11,
        12,
        13,
        None,
    ]


def test_fully_matching_directories_are_dropped_without_rewrite(spark, store):
    table = store.table("t", partition_by="id div 10")
    for ids in [(1, 11), (2, 12)]:
        table.append(create_ids_df(spark, *ids))
    (change,) = plan_delete(table.snapshot(), F.col("id") < 12)
    assert change.rows is None and len(change.replaced) == 3
    store.publish([change])
    assert values(table.read(), "id") == [12]


def test_adopted_files_are_rewritten_only_when_they_contain_deleted_rows(
    spark, store, tmp_path
):
    write_parquet(tmp_path / "raw" / "a.parquet", "id long", [(1,), (2,)])
    table = store.table("t")
    table.adopt(str(tmp_path / "raw" / "a.parquet"), "id long")
    table.append(create_ids_df(spark, 3, 4))
    delete_where(table.snapshot(), F.col("id") == 3)
    assert table.snapshot().adopted and values(table.read(), "id") == [1, 2, 4]
    delete_where(table.snapshot(), F.col("id") == 1)
    assert not table.snapshot().adopted and values(table.read(), "id") == [2, 4]


def test_delete_preserves_columns_with_reserved_or_dotted_names(spark, store):
    table = store.table("t")
    table.create(
        create_df(
            spark,
            "id long, _metadata string, `a.b` string",
            [(1, "x", "y"), (2, "z", None)],
        ).coalesce(1)
    )
    delete_where(table.snapshot(), F.col("id") == 1)
    assert rows(table.read()) == [(2, "z", None)]


def test_deleting_absent_key_rewrites_one_bucket_and_rerun_is_noop(spark, store):
    table = store.table("t", partition_by=BucketSpec(("id",), 8).expression)
    table.create(create_ids_df(spark, *range(100)))
    paths_before = set(table.snapshot().paths)
    source_df = spark.range(1, 100)
    delete_absent_rows(table, source_df, "id")
    with stopping_at_publish(1):
        delete_absent_rows(table, source_df, "id")
    assert len(paths_before & set(table.snapshot().paths)) == 7 and values(
        table.read(), "id"
    ) == sort_records(range(1, 100))


@pytest.mark.parametrize(
    "listed", [[], [1, 1, 9], [1, None]], ids=["no keys", "repeated keys", "a null key"]
)
def test_deleting_absent_keys_matches_sql_not_in_semantics(spark, store, listed):
    target_ids = [1, 1, 2, None]
    table = store.table("t")
    table.create(create_ids_df(spark, *target_ids))
    delete_absent_rows(table, create_ids_df(spark, *listed), "id")
    with duckdb.connect() as connection:
        for name, ids in {"held": target_ids, "listed": listed}.items():
            connection.from_arrow(
                create_arrow_table("id long", [(row_id,) for row_id in ids])
            ).create(name)
        connection.execute("DELETE FROM held WHERE id NOT IN (SELECT id FROM listed)")
        assert rows(table.read()) == sort_records(connection.table("held").fetchall())
