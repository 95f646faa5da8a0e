"""Tests for merges into stored tables: results, partition pruning and join plans."""

import random
import re

import pytest
from pyspark.sql import functions as F

from feedyard.operators.merge import soft_delete_missing, upsert
from feedyard.plans.merging import MergeSpec, source_col, merge_into, target_col
from feedyard.plans.timeoff.sync import (
    FLAG,
    MERGE_KEYS,
    TIMEOFF_TABLE_SCHEMA,
    is_soft_delete_eligible,
    sync_timeoff,
)
from feedyard.sources.buckets import BucketSpec
from feedyard.sources.feeds import (
    PROFILE_LOG_SCHEMA,
    TIMEOFF_REQUESTS_SCHEMA,
    TIMEOFF_STAGING_SCHEMA,
)
from feedyard.sources.store import Store
from feedyard.streaming.increments import FileStream
from feedyard.streaming.sync import follow_profiles, follow_timeoff
from tests.support import (
    parse_timestamp,
    sort_records,
    final_plan,
    create_df,
    rows,
    stopping_at_publish,
    write_parquet,
)

SUBMITTED = "2024-11-01 09:00 AM"


def get_bucket_count(table):
    bucket_spec = BucketSpec.of(table.snapshot().table.partition_by)
    return bucket_spec.count if bucket_spec else 1


def make_requests(keys, batch, **fields):
    return [
        {"record_id": f"r{key}", "_batch": batch, "date_submitted": SUBMITTED, **fields}
        for key in keys
    ]


@pytest.mark.parametrize(
    "partition_by", [None, BucketSpec(("id",), 8).expression, "version % 3"]
)
def test_successive_merges_match_reference_model_for_any_partitioning(
    spark, store, partition_by
):
    rng = random.Random(1)
    table = store.table("t", partition_by=partition_by)
    expected = {key: (key % 5, f"own {key}") for key in range(0, 40, 2)} | {
        None: (0, "no key")
    }
    table.create(
        create_df(
            spark,
            "id long, version int, own string",
            [(key, *row) for key, row in expected.items()],
        )
    )
    is_newer = target_col("version").isNull() | (
        source_col("version") > target_col("version")
    )
    merge_spec = MergeSpec(
        ["id"], takes=is_newer, deletes=source_col("gone"), only_incoming=True
    )

    for batch_size in (3, 25, 3):
        source_rows = [
            (key, rng.randrange(9), rng.random() < 0.3)
            for key in rng.sample(range(40), batch_size)
        ]
        merge_into(
            table,
            create_df(spark, "id int, version int, gone boolean", source_rows),
            merge_spec,
        )
        for key, version, is_deleted in source_rows:
            previous_version, target_only_value = expected.pop(key, (-1, None))
            if not is_deleted:
                expected[key] = (max(version, previous_version), target_only_value)
        assert rows(table.read()) == sort_records(
            (key, *row) for key, row in expected.items()
        )


def test_change_detection_handles_maps_and_special_characters_in_column_names(
    spark, store
):
    table = store.table("t")
    schema = "`the ``key`` .1` string, tags map<string, int>"
    for value in (1, 2):
        merge_into(
            table,
            create_df(spark, schema, [("a", {"x": value})]),
            MergeSpec(["the `key` .1"]),
            schema,
        )
    with stopping_at_publish(1):
        merge_into(
            table,
            create_df(spark, schema, [("a", {"x": 2})]),
            MergeSpec(["the `key` .1"]),
        )
    assert rows(table.read()) == [("a", [("x", 2)])]


def test_bucket_count_grows_with_table_size(spark, store, set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "40000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    table, bucket_counts = store.table("t"), []
    for start, stop in [(0, 100), (100, 200), (200, 4000), (4000, 4005)]:
        source_df = spark.range(start, stop).selectExpr(
            "id", "sha2(string(id), 256) AS payload"
        )
        merge_into(
            table, source_df, MergeSpec(["id"], only_incoming=True), source_df.schema
        )
        bucket_counts.append(get_bucket_count(table))
        snapshot = table.snapshot()
        assert max(sum(snapshot.file_sizes(path)) for path in snapshot.paths) < 40_000
    assert bucket_counts == [1, 1, 16, 16]
    assert tuple(table.read().select(F.count("*"), F.count_distinct("id")).first()) == (
        4005,
        4005,
    )


@pytest.mark.parametrize(
    "partition_by",
    [None, BucketSpec(MERGE_KEYS, 16).expression],
    ids=["one bucket", "16 buckets"],
)
def test_timeoff_sync_avoids_target_shuffle_and_rewrites_only_changed_buckets(
    spark, store, set_conf, monkeypatch, partition_by
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    table = store.table("requests", partition_by=partition_by)
    recent_table = store.table("recent")
    full_table = store.table("full")
    table.create(
        create_df(
            spark,
            TIMEOFF_TABLE_SCHEMA,
            make_requests(range(300), 0, record_deleted=False),
        ).coalesce(1)
    )
    recent_table.create(
        create_df(
            spark, TIMEOFF_REQUESTS_SCHEMA, make_requests([5, 300], 1, units="hours")
        )
    )
    full_table.create(
        create_df(spark, TIMEOFF_REQUESTS_SCHEMA, make_requests(range(1, 400), 1))
    )
    initial_snapshot = table.snapshot()
    plans = []
    original_publish = Store.publish

    def capture_plans_and_publish(store, changes, marks=None):
        plans.extend(final_plan(change.rows) for change in changes)
        original_publish(store, changes, marks)

    monkeypatch.setattr(Store, "publish", capture_plans_and_publish)
    for _ in range(2):
        sync_timeoff(table, recent_table, full_table)

    (plan,) = plans
    plan_to_target_scan = re.match(
        r"(?s).*?FileScan parquet[^\n]*record_deleted[^\n]*", plan
    )[0]
    assert "FullOuter" in plan_to_target_scan and "Exchange" not in plan_to_target_scan
    assert ("Bucketed: true" in plan_to_target_scan) == bool(partition_by)
    assert 1 <= len(set(table.snapshot().paths) - set(initial_snapshot.paths)) <= 3
    expected_df = soft_delete_missing(
        upsert(initial_snapshot.rows, recent_table.read(), MERGE_KEYS),
        full_table.read(),
        MERGE_KEYS,
        is_soft_delete_eligible(),
        FLAG,
    )
    assert rows(table.read()) == rows(expected_df)
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("feedyard_")
    ]


def profile_versions(keys, number):
    synced_at = parse_timestamp(f"2024-1{number}-01")
    return [
        {
            "id": f"r{key}",
            "_synced": synced_at,
            "_index": number,
            "_deleted": (key, number) == (3, 1),
        }
        for key in keys
    ]


def request_versions(keys, number):
    return make_requests(keys, number, feed="recent", _index=number) + make_requests(
        range(1000 * (1 - number)), 0, feed="full"
    )


@pytest.mark.parametrize(
    ("key", "schema", "versions", "follow", "left"),
    [
        ("id", PROFILE_LOG_SCHEMA, profile_versions, follow_profiles, 4),
        (
            "record_id",
            TIMEOFF_STAGING_SCHEMA,
            request_versions,
            lambda *args: follow_timeoff(*args, args[1].store.table("r")),
            5,
        ),
    ],
    ids=["profiles", "time off"],
)
def test_five_streamed_keys_touch_at_most_five_of_64_buckets(
    store, tmp_path, set_conf, key, schema, versions, follow, left
):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    source = FileStream(str(tmp_path / "in"), str(tmp_path / "checkpoint"))
    table = store.table("t", partition_by=BucketSpec((key,), 64).expression)
    changed_keys = [3, 200, 400, 600, 1000]
    write_parquet(tmp_path / "in/0.parquet", schema, versions(range(1000), 0))
    follow(source, table).awaitTermination()
    initial_snapshot = table.snapshot()

    # Corrupt the unaffected buckets while the stream runs to verify that they are never read.
    affected_buckets = initial_snapshot.partitions(
        create_df(store.spark, schema, versions(changed_keys, 1)).select(
            table.partition()
        )
    )
    unaffected_files = [
        part_file
        for path in set(initial_snapshot.paths) - set(affected_buckets.paths)
        for part_file in (tmp_path / "store" / path).glob("p*")
    ]
    original_contents = {
        part_file: part_file.read_bytes() for part_file in unaffected_files
    }
    for part_file in unaffected_files:
        part_file.write_bytes(b"spoilt")
    write_parquet(tmp_path / "in/1.parquet", schema, versions(changed_keys, 1))
    follow(source, table).awaitTermination()
    for part_file, content in original_contents.items():
        part_file.write_bytes(content)

    assert (
        len(initial_snapshot.paths) == 64
        and len(set(initial_snapshot.paths) & set(table.snapshot().paths)) >= 59
    )
    assert rows(table.read().groupBy("_index").count()) == [(0, 996), (1, left)]
