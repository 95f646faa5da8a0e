"""Tests for upserts and deletes, checked against equivalent SQL statements."""

import duckdb
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.operators.merge import (
    delete_absent,
    soft_delete_missing,
    diff_keys,
    full_sync,
    upsert,
)
from tests.support import create_arrow_table, sort_records, create_df, rows

TARGET = "id int, value string, own boolean"
SOURCE = "id int, value string"

keys = st.none() | st.integers(0, 4)
texts = st.none() | st.sampled_from("ab")
targets = st.lists(st.tuples(keys, texts, st.none() | st.booleans()), max_size=6)
sources = st.lists(st.tuples(keys, texts), max_size=4, unique_by=lambda row: row[0])


def run_duckdb_statement(statement, target_rows, source_rows):
    with duckdb.connect() as conn:
        conn.from_arrow(create_arrow_table(TARGET, target_rows)).create("target")
        conn.from_arrow(create_arrow_table(SOURCE, source_rows)).create("changes")
        conn.execute(statement)
        return sort_records(conn.execute("SELECT * FROM target").fetchall())


@given(targets, sources)
@example(
    [(1, "a", True), (3, "a", False), (None, "a", True)],
    [(1, None), (2, "b"), (None, "b"), (None, "b")],
)
def test_upsert_matches_sql_merge(spark, target_rows, source_rows):
    statement = """
        MERGE INTO target USING changes ON target.id = changes.id
        WHEN MATCHED THEN UPDATE SET value = changes.value
        WHEN NOT MATCHED THEN INSERT (id, value) VALUES (changes.id, changes.value)
    """
    merged_df = upsert(
        create_df(spark, TARGET, target_rows),
        create_df(spark, SOURCE, source_rows),
        ["id"],
    )
    assert rows(merged_df) == run_duckdb_statement(statement, target_rows, source_rows)


@given(targets, sources)
@example([(1, "a", True), (2, "a", True), (None, "a", True)], [(1, "b")])
@example([(1, "a", True), (2, "a", True), (None, "a", True)], [(1, "b"), (None, "b")])
@example([(1, "a", True), (None, "a", True)], [])
def test_delete_absent_matches_sql_delete(spark, target_rows, source_rows):
    remaining_df = delete_absent(
        create_df(spark, TARGET, target_rows),
        create_df(spark, SOURCE, source_rows),
        "id",
    )
    statement = "DELETE FROM target WHERE id NOT IN (SELECT id FROM changes)"
    assert rows(remaining_df) == run_duckdb_statement(
        statement, target_rows, source_rows
    )


def test_upsert_requires_order_for_duplicate_source_keys(spark):
    target_df = create_df(spark, TARGET, [(1, "old", True)])
    source_df = create_df(spark, SOURCE, [(1, "a"), (1, "b"), (None, "c"), (None, "d")])
    with pytest.raises(ValueError, match="more than once"):
        upsert(target_df, source_df, ["id"])
    merged_df = upsert(target_df, source_df, ["id"], order=["value"])
    assert rows(merged_df) == [(1, "b", True), (None, "c", None), (None, "d", None)]


def test_full_sync_keeps_source_keys_and_target_only_columns(spark):
    source_df = create_df(spark, SOURCE, [(1, None), (3, "new")])
    synced_df = full_sync(
        create_df(spark, TARGET, [(1, "a", True), (2, "b", True)]), source_df, ["id"]
    )
    assert (
        rows(synced_df)
        == rows(full_sync(synced_df, source_df, ["id"]))
        == [(1, None, True), (3, "new", None)]
    )


def test_only_eligible_rows_are_soft_deleted_or_restored(spark):
    target_rows = [(1, "yes", None), (2, "yes", True), (3, "no", None), (4, None, True)]
    target_df = create_df(spark, TARGET, target_rows)
    source_df = create_df(spark, "id int", [(2,), (2,), (4,)])
    flagged_df = soft_delete_missing(
        target_df, source_df, ["id"], F.col("value") == "yes", "own"
    )
    assert rows(flagged_df, "id", "own") == [
        (1, True),
        (2, False),
        (3, None),
        (4, True),
    ]


def test_skip_if_empty_prevents_deletes_on_empty_source(spark):
    target_df = create_df(spark, TARGET, [(1, "a", None)])
    empty_df = create_df(spark, SOURCE, [])
    assert rows(
        soft_delete_missing(target_df, empty_df, ["id"], F.lit(True), "own")
    ) == [(1, "a", True)]
    assert rows(
        soft_delete_missing(
            target_df, empty_df, ["id"], F.lit(True), "own", skip_if_empty=True
        )
    ) == rows(target_df)
    assert rows(delete_absent(target_df, empty_df, "id", skip_if_empty=True)) == rows(
        target_df
    )


def test_diff_keys_returns_one_action_per_key(spark):
    target_df = create_df(spark, "id int", [(1,), (2,), (2,), (None,)])
    source_df = create_df(spark, "id int", [(2,), (3,), (None,)])
    assert rows(diff_keys(target_df, source_df, ["id"])) == [
        (1, "delete"),
        (2, "update"),
        (3, "insert"),
    ]
