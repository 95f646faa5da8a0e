"""Tests for the stored output of table jobs, including reruns after a failure."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from feedyard.catalog import get_equivalent_sql
from feedyard.plans.board.grading import (
    load_csv_files,
    load_csv_positional,
    promote_grading_table,
)
from feedyard.plans.duty.logs import refresh_duty_and_drivers, refresh_duty_logs
from feedyard.plans.fleet.devices import sync_device_locations
from feedyard.plans.fleet.registry import refresh_driver_table
from feedyard.plans.maintenance import (
    StagingSnapshot,
    compact_table,
    drain_staging,
    refresh_snapshot,
    sync_change_log,
)
from feedyard.plans.telematics.extract import (
    STATUS_ENTITY,
    STATUS_EXPORT,
    extract_telematics,
)
from feedyard.plans.telematics.sync import read_records_with_defects, sync_fleet_events
from feedyard.plans.timeoff.staging import stage_by_feed
from feedyard.plans.warehouse.queries import STAGED_FEEDS, warehouse_sync_all
from feedyard.plans.warehouse.sync_all import sync_warehouse
from feedyard.sources.feeds import (
    BOARD_LINES_SCHEMA,
    DEVICE_STATUS_SCHEMA,
    DUTY_LOGS_SCHEMA,
    FLEET_EVENTS_SCHEMA,
    FLEET_REGISTRY_SCHEMA,
    read_feed,
    stage_feed,
)
from feedyard.sources.store import PARTITION_BY_BATCH, Store
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    parse_timestamp,
    create_df,
    rows,
    sample_dir,
    stopping_at_publish,
    values,
)

LOG_SCHEMA = "id string, _synced int, _index int, _deleted boolean"
STAGING_SCHEMA = "id string, _batch long"
NOW = parse_timestamp("2024-11-04")


@pytest.mark.parametrize("stop", [1, 2])
def test_change_log_sync_prunes_only_after_table_is_written(spark, store, stop):
    table = store.table("current")
    log = store.table("log")
    table.create(
        create_df(
            spark,
            f"{LOG_SCHEMA}, note string",
            [("a", 0, 0, False, "kept"), ("unlogged", 0, 0, False, "lost")],
        )
    )
    versions = [
        ("a", 1, 1, False),
        ("a", 3, 1, False),
        ("b", 2, 1, False),
        ("b", 4, 1, True),
        ("c", 5, 1, False),
    ]
    log.create(
        create_df(
            spark, LOG_SCHEMA, [*versions, ("denied", 5, 2, False), (None, 5, 3, False)]
        )
    )

    with stopping_at_publish(stop), pytest.raises(SimulatedCrash):
        sync_change_log(table, log, deny=["denied"])
    assert log.read().count() == 7
    for _ in range(2):
        sync_change_log(table, log, deny=["denied"])
        assert rows(table.read(), "id", "_synced", "note") == [
            ("a", 3, "kept"),
            ("c", 5, None),
        ]
        assert values(log.read(), "_synced") == [3, 4, 5, 5, 5]


@pytest.mark.parametrize(
    ("job", "staged", "stored", "left"),
    [
        (
            refresh_snapshot,
            [("a", 1), ("b", 2), ("b", 2), ("c", None)],
            ["b", "b"],
            ["b", "b", "c"],
        ),
        (refresh_snapshot, [("c", None)], [], ["c"]),
        (refresh_snapshot, [], ["earlier"], []),
        (drain_staging, [("a", 1), ("a", 1), (None, 2)], ["a", "a", None], []),
        (drain_staging, [], ["earlier"], []),
    ],
)
def test_refresh_skips_empty_staging_and_is_idempotent(
    spark, store, job, staged, stored, left
):
    table = store.table("current")
    staging = store.table("staging")
    table.create(create_df(spark, STAGING_SCHEMA, [("earlier", 0)]))
    staging.create(create_df(spark, STAGING_SCHEMA, staged))
    for _ in range(2):
        job(table, staging)
        assert (values(table.read(), "id"), values(staging.read(), "id")) == (
            stored,
            left,
        )


@pytest.mark.parametrize("job", [refresh_snapshot, drain_staging])
def test_failed_refresh_preserves_staging(spark, store, job):
    table = store.table("current")
    staging = store.table("staging")
    staging.create(create_df(spark, STAGING_SCHEMA, [("a", 1), ("b", 2)]))
    with stopping_at_publish(1), pytest.raises(SimulatedCrash):
        job(table, staging)
    assert (table.exists(), staging.read().count()) == (False, 2)


def test_pruning_does_not_rewrite_latest_batch_or_concurrent_appends(spark, store):
    staging = store.table("staging", partition_by=PARTITION_BY_BATCH)
    for batch in (1, 2):
        staging.append(create_df(spark, STAGING_SCHEMA, [("a", batch)]))
    snapshot = StagingSnapshot(staging.snapshot())
    staging.append(create_df(spark, STAGING_SCHEMA, [("late", 0)]))
    files_before = set(staging.read().inputFiles())
    snapshot.prune()
    assert rows(staging.read()) == [("a", 2), ("late", 0)]
    assert set(staging.read().inputFiles()) < files_before

    staging.append(create_df(spark, STAGING_SCHEMA, [("b", 2)]))
    compact_table(staging)
    assert (len(staging.read().inputFiles()), staging.read().count()) == (2, 3)


def test_resumed_warehouse_run_skips_completed_syncs(spark, store, tmp_path):
    data_dir = sample_dir("sf0.001")
    warehouse = Store(spark, str(tmp_path / "warehouse"))
    for feed in STAGED_FEEDS:
        stage_feed(store, data_dir, feed)
    stage_by_feed(read_feed(spark, data_dir, "timeoff_staging"), store)

    with stopping_at_publish(9), pytest.raises(SimulatedCrash):
        sync_warehouse(store, warehouse, "monday")
    paths_by_table = {
        name: snapshot.paths for name, snapshot in warehouse.snapshots().items()
    }
    assert list(paths_by_table) == ["profile", "group_data", "profile_group"]

    assert_matches_sql(
        sync_warehouse(store, warehouse, "monday"),
        get_equivalent_sql(warehouse_sync_all),
        data_dir,
    )
    assert {
        name: warehouse.table(name).snapshot().paths for name in paths_by_table
    } == paths_by_table
    assert store.table("profile_groups").read().isEmpty()
    assert (
        not warehouse.table("time_off_event").read().where("record_deleted").isEmpty()
    )


def test_device_location_sync_preserves_target_only_columns(spark, store):
    def create_status_df(batch, *device_ids):
        return create_df(
            spark,
            DEVICE_STATUS_SCHEMA,
            [
                {"_batch": batch, "_index": 1, "device": {"id": device_id}}
                for device_id in device_ids
            ],
        )

    table = store.table("coordinates")
    registry_df = create_df(spark, FLEET_REGISTRY_SCHEMA, [])
    sync_device_locations(create_status_df(1, "stays", "goes"), registry_df, table)
    table.replace(table.read().withColumn("note", F.lit("by hand")))
    sync_device_locations(create_status_df(2, "stays", "comes"), registry_df, table)
    expected = [("comes", "insert", None), ("stays", "update", "by hand")]
    assert rows(table.read(), "device_id", "last_action", "note") == expected


def test_refresh_skips_table_on_missing_input_and_truncates_on_empty_input(
    spark, store
):
    logs_df = create_df(
        spark, DUTY_LOGS_SCHEMA, [{"id": "a", "event_type": 1, "date_time": NOW}]
    )
    registry_df = create_df(
        spark, FLEET_REGISTRY_SCHEMA, [{"record_no": 1, "entity": "User", "id": "b1"}]
    )
    tables = store.table("duty_log"), store.table("driver")

    def get_table_shapes():
        return [(table.read().count(), len(table.read().columns)) for table in tables]

    refresh_duty_and_drivers(*tables, NOW, logs_df, registry_df)
    assert get_table_shapes() == [(1, 19), (1, 8)]
    refresh_duty_and_drivers(*tables, NOW, registry=registry_df.limit(0))
    assert get_table_shapes() == [(1, 19), (0, 8)]
    refresh_duty_logs(logs_df, tables[0], NOW + timedelta(days=5))
    assert get_table_shapes() == [(0, 19), (0, 8)]


def test_driver_refresh_loads_valid_rows_and_quarantines_rejects(spark, store):
    license_numbers = ["x" * 256, "x" * 255, "again"]
    users = [
        {"record_no": n, "entity": "User", "id": "b1", "license_number": text}
        for n, text in enumerate(license_numbers)
    ]
    refresh_driver_table(
        create_df(spark, FLEET_REGISTRY_SCHEMA, users),
        store.table("driver"),
        store.table("rejects"),
    )
    assert values(store.table("driver").read(), "license_number") == ["x" * 255]
    assert rows(store.table("rejects").read(), "record_no", "reject_reason") == [
        (0, "too_long"),
        (2, "duplicate_id"),
    ]


def test_telematics_extract_can_exclude_users_and_devices(spark, store):
    data_dir = sample_dir("sf0.001")
    feed_dfs = [
        read_feed(spark, data_dir, feed)
        for feed in ("fleet_events", "fleet_registry", "device_status")
    ]
    row_counts = dict(
        rows(
            extract_telematics(*feed_dfs, store, 7, NOW, with_registry=False),
            "table_name",
            "row_count",
        )
    )
    assert set(row_counts) == {
        "Trip",
        "DVIRLog",
        "ExceptionEvent",
        "DutyStatusViolation",
        STATUS_ENTITY,
    }
    assert (
        spark.read.json(store.table(STATUS_EXPORT).snapshot().locations).count()
        == row_counts[STATUS_ENTITY]
        > 0
    )
    trips_df = store.table("Trip").read()
    assert trips_df.select("_index").distinct().count() == row_counts["Trip"]
    assert all(
        ended_at.endswith("+00:00")
        for ended_at in values(trips_df, "detail.ended_at")
        if ended_at
    )


def test_rerun_loads_only_new_grading_files(store, tmp_path):
    input_dir = tmp_path / "grading"
    table = store.table("grading")
    rejects = store.table("rejects")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "any header\n2024-04-01,F,L1,1,1,1,1\n2024-04-01,F,L2,1,many,1,1\n"
    )
    (input_dir / "b.csv").write_text("any header\nshort,line\n")
    load_csv_files(str(input_dir), table, rejects)
    (input_dir / "_c 100%.csv").write_text("any header\n2024-04-01,F,L1,1,1,1,1\n")
    load_csv_files(str(input_dir), table, rejects)
    with stopping_at_publish(1):
        load_csv_files(str(input_dir), table, rejects)

    assert rows(table.read(), "kill_date", "load_no") == [(date(2024, 4, 1), "L1")] * 2
    expected = [
        (2, "short,line", "field_count"),
        (3, "2024-04-01,F,L2,1,many,1,1", "bad_value"),
    ]
    assert rows(rejects.read(), "line_no", "line_text", "reject_reason") == expected


def test_csv_load_skips_lines_from_already_loaded_files(spark, store):
    table = store.table("grading")
    rejects = store.table("rejects")
    for file_names in (["a"], ["a", "b"]):
        lines_df = create_df(
            spark,
            BOARD_LINES_SCHEMA,
            [(name, 2, f"{name},1", NOW) for name in file_names],
        )
        load_csv_positional(lines_df, table, rejects, "name string, birds int")
    assert values(table.read(), "name") == ["a", "b"]


def test_promotion_creates_independent_copy_of_test_table(spark, store):
    test_table = store.table("test")
    prod_table = store.table("production")
    test_table.create(
        create_df(spark, "actual_tractor int, load_no string", [(412, "L1")])
    )
    pending_df = create_df(
        spark, "ACTUAL_TRACTOR string, load_no string", [("412A", "L2")]
    )
    with stopping_at_publish(2), pytest.raises(SimulatedCrash):
        promote_grading_table(test_table, prod_table, pending_df)
    with stopping_at_publish(3):
        promote_grading_table(test_table, prod_table, pending_df)
    assert (rows(test_table.read()), rows(prod_table.read())) == (
        [("L1", "412")],
        [("L1", "412"), ("L2", "412A")],
    )
    with stopping_at_publish(1), pytest.raises(FileExistsError):
        promote_grading_table(test_table, prod_table, pending_df)


def test_newer_inspection_replaces_defects_and_stale_version_is_ignored(spark, store):
    def make_event(entity, event_id, day, *components):
        defects = [component and {"component": component} for component in components]
        return {
            "entity": entity,
            "id": event_id,
            "_synced": parse_timestamp(f"2024-11-0{day}"),
            "detail": {"defects": defects},
        }

    first_batch = [
        make_event("DVIRLog", "a", 2, "horn", "tyre"),
        make_event("DVIRLog", "b", 3, "lamp"),
        make_event("Zone", "a", 2),
    ]
    second_batch = [
        make_event("DVIRLog", "a", 4, None, "brake"),
        make_event("DVIRLog", "b", 1),
        make_event("Trip", "a", 1, "x"),
    ]
    sync_fleet_events(create_df(spark, FLEET_EVENTS_SCHEMA, first_batch), store)
    paths_before = set(store.table("DVIRLog").snapshot().paths)
    with stopping_at_publish(1), pytest.raises(SimulatedCrash):
        sync_fleet_events(create_df(spark, FLEET_EVENTS_SCHEMA, second_batch), store)
    for events in (second_batch * 2, first_batch + second_batch):
        sync_fleet_events(create_df(spark, FLEET_EVENTS_SCHEMA, events), store)
        actual = rows(
            read_records_with_defects(store), "entity", "id", "defect_no", "component"
        )
        assert actual == [
            ("DVIRLog", "a", 2, "brake"),
            ("DVIRLog", "b", 1, "lamp"),
            ("Trip", "a", 0, None),
        ]
    assert [
        path[-10:]
        for path in paths_before.intersection(store.table("DVIRLog").snapshot().paths)
    ] == ["2024-11-03"]
