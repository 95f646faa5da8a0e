"""Tests that streaming output is independent of input file boundaries, arrival order and restarts."""

import random
from datetime import date, timedelta

import pytest
from feedyard.plans.fleet.devices import with_device_id
from feedyard.plans.maintenance import migrate_table
from feedyard.plans.timeoff.staging import read_feeds
from feedyard.sources.feeds import (
    DEVICE_STATUS_SCHEMA,
    DUTY_LOGS_SCHEMA,
    PROFILE_LOG_SCHEMA,
    SCHEMAS,
    TIMEOFF_STAGING_SCHEMA,
    read_feed,
)
from feedyard.sources.store import PARTITION_BY_SYNC_DAY
from feedyard.streaming import ingest, sync, views
from feedyard.streaming.increments import FileStream
from tests.support import (
    parse_timestamp,
    create_df,
    rows,
    sample_dir,
    values,
    write_parquet,
)


def follow_positions(source, store):
    registry_df = read_feed(store.spark, sample_dir("sf0.001"), "fleet_registry")
    return views.follow_device_positions(source, registry_df, store.table("result"))


def with_tables(job, *table_names):
    return lambda source, store: job(source, *map(store.table, table_names))


def result(store):
    return store.table("result").read()


# Query name -> (input feed, job launcher taking a source and a store, output reader).
JOBS = {
    "stream_ingest_staging": ("timeoff_staging", ingest.ingest_timeoff, read_feeds),
    "stream_ingest_grading_csv": (
        "board_lines",
        with_tables(ingest.ingest_grading_lines, "result", "bad"),
        result,
    ),
    "stream_latest_groups": (
        "group_log",
        with_tables(views.follow_groups, "result"),
        result,
    ),
    "stream_latest_timeoff_batch": (
        "timeoff_staging",
        views.follow_timeoff_batches,
        read_feeds,
    ),
    "stream_device_positions": ("device_status", follow_positions, result),
    "stream_exception_counts": (
        "fleet_events",
        with_tables(views.follow_exception_counts, "result"),
        result,
    ),
    "stream_profile_sync": (
        "profile_log",
        with_tables(sync.follow_profiles, "result"),
        result,
    ),
    "stream_duty_log_upsert": (
        "duty_logs",
        with_tables(sync.follow_duty_logs, "result"),
        result,
    ),
    "stream_timeoff_sync": (
        "timeoff_staging",
        with_tables(sync.follow_timeoff, "result", "report"),
        result,
    ),
    "stream_device_snapshot": (
        "device_status",
        with_tables(sync.follow_device_snapshots, "staging", "result"),
        lambda store: with_device_id(result(store)),
    ),
}


@pytest.fixture
def source(tmp_path, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "in").mkdir()
    return FileStream(str(tmp_path / "in"), str(tmp_path / "checkpoint"), max_files=1)


def delete_last_commit(tmp_path):
    """Delete the latest checkpoint commit to simulate a crash right after the job wrote its tables."""
    commits_dir = tmp_path / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def test_only_newer_version_restores_deleted_profile(store, source, tmp_path):
    table = store.table("profile")
    for day, deleted, expected in [
        (1, False, ["a"]),
        (3, True, []),
        (2, False, []),
        (4, False, ["a"]),
    ]:
        version = {
            "id": "a",
            "_synced": parse_timestamp(f"2024-11-0{day}"),
            "_index": 1,
            "_deleted": deleted,
        }
        write_parquet(tmp_path / "in" / f"{day}.parquet", PROFILE_LOG_SCHEMA, [version])
        sync.follow_profiles(source, table).awaitTermination()
        assert values(table.read(), "id") == expected


def test_duty_log_upsert_rewrites_only_affected_date_partitions(
    store, source, tmp_path
):
    table, paths_before = store.table("logs"), set()
    steps = [
        ([("a", "1", 1), ("b", "1", 2), ("c", "1", 2)], [1, 2]),
        ([("d", "1", 3)], [3]),
        ([("b", "2", 3)], [2, 3]),
        ([("d", "0", 3)], [3]),
    ]
    for i, (records, expected_days) in enumerate(steps):
        logs = [
            {
                "id": log_id,
                "log_version": version,
                "date_time": parse_timestamp(f"2024-11-0{day}"),
            }
            for log_id, version, day in records
        ]
        write_parquet(tmp_path / "in" / f"{i}.parquet", DUTY_LOGS_SCHEMA, logs)
        sync.follow_duty_logs(source, table).awaitTermination()
        assert (
            sorted(int(path[-1]) for path in set(table.snapshot().paths) - paths_before)
            == expected_days
        )
        paths_before = set(table.snapshot().paths)
    actual_df = table.read().selectExpr(
        "log_id", "log_version", "day(log_datetime_utc)"
    )
    assert rows(actual_df) == [
        ("a", "1", 1),
        ("b", "2", 3),
        ("c", "1", 2),
        ("d", "1", 3),
    ]


def test_stream_upserts_into_preexisting_table(spark, store, source, tmp_path):
    table = store.table("profile", partition_by=PARTITION_BY_SYNC_DAY)
    existing_rows = [
        {
            "id": key,
            "_synced": parse_timestamp("2024-01-01"),
            "_index": 1,
            "_deleted": False,
        }
        for key in "ab"
    ]
    table.create(create_df(spark, PROFILE_LOG_SCHEMA, existing_rows))
    write_parquet(
        tmp_path / "in/a.parquet",
        PROFILE_LOG_SCHEMA,
        [existing_rows[0] | {"_synced": parse_timestamp("2024-11-01"), "_index": 2}],
    )
    sync.follow_profiles(source, table).awaitTermination()
    assert rows(table.read(), "id", "_index") == [("a", 2), ("b", 1)]


def test_late_exception_event_rewrites_only_its_date_partition(store, source, tmp_path):
    counts_table = store.table("counts")
    paths_per_run = []
    base_event = {"entity": "ExceptionEvent", "rule_id": "custom1", "driver": "{}"}
    for i, records in enumerate([[("a", 1), ("b", 2)], [("a", 1), ("c", 1)]]):
        events = [
            {
                **base_event,
                "id": event_id,
                "date_time": parse_timestamp(f"2024-11-0{day}"),
            }
            for event_id, day in records
        ]
        write_parquet(tmp_path / "in" / f"{i}.parquet", SCHEMAS["fleet_events"], events)
        views.follow_exception_counts(source, counts_table).awaitTermination()
        paths_per_run.append(set(counts_table.snapshot().paths))
    assert [path[-10:] for path in paths_per_run[0] & paths_per_run[1]] == [
        "2024-11-02"
    ]
    assert rows(counts_table.read().selectExpr("day(hour_start)", "event_count")) == [
        (1, 2),
        (2, 1),
    ]


def test_timeoff_file_with_schema_drift_is_ingested_exactly_once(
    store, source, tmp_path
):
    write_parquet(
        tmp_path / "in/a.parquet",
        "FEED string, _batch int, leave_start string",
        [("full", 1, "2024-12-01")],
    )
    ingest.ingest_timeoff(source, store).awaitTermination()
    delete_last_commit(tmp_path)
    ingest.ingest_timeoff(source, store).awaitTermination()
    assert rows(read_feeds(store), "feed", "_batch", "leave_start") == [
        ("full", 1, date(2024, 12, 1))
    ]


def test_table_schema_can_be_migrated_between_stream_runs(store, source, tmp_path):
    table = store.table("staging")
    write_parquet(tmp_path / "in/a.parquet", "id long, day string", [(1, "2024-12-01")])
    ingest.ingest_files(source, table, "id long, day string").awaitTermination()
    delete_last_commit(tmp_path)
    migrate_table(table, add={"note": "string"}, retype={"day": "date"})

    write_parquet(tmp_path / "in/b.parquet", "id int, day string", [(2, "2024-12-02")])
    write_parquet(
        tmp_path / "in/c.parquet",
        "ID long, DAY date, NOTE string",
        [(3, date(2024, 12, 3), "n")],
    )
    ingest.ingest_files(source, table).awaitTermination()
    assert rows(table.read()) == [
        (n, note, date(2024, 12, n)) for n, note in [(1, None), (2, None), (3, "n")]
    ]


def test_newer_snapshot_overwrites_table_and_prunes_staging(store, source, tmp_path):
    staging = store.table("staging")
    table = store.table("status")
    for i, (batches, expected) in enumerate([([1], [1]), ([None, 2], [2]), ([1], [2])]):
        write_parquet(
            tmp_path / "in" / f"{i}.parquet",
            DEVICE_STATUS_SCHEMA,
            [{"_batch": batch} for batch in batches],
        )
        sync.follow_device_snapshots(source, staging, table).awaitTermination()
        assert values(table.read(), "_batch") == expected
    assert values(staging.read(), "_batch") == [2, None]


def test_timeoff_soft_deletes_use_only_latest_full_report(store, source, tmp_path):
    table = store.table("requests")
    report = store.table("report")
    steps = [
        (("recent", 1, "a"), [("a", True)]),
        (("full", 2, "a"), [("a", False)]),
        (("full", 4, "b"), [("a", True)]),
        (("full", 3, "a"), [("a", True)]),
        (("recent", 0, "b"), [("a", True), ("b", False)]),
    ]
    for i, ((feed, batch, key), expected) in enumerate(steps):
        row = {
            "feed": feed,
            "_batch": batch,
            "record_id": key,
            "date_submitted": "2024-06-01 09:00 AM",
        }
        write_parquet(tmp_path / "in" / f"{i}.parquet", TIMEOFF_STAGING_SCHEMA, [row])
        paths_before = table.snapshot(TIMEOFF_STAGING_SCHEMA).paths
        sync.follow_timeoff(source, table, report).awaitTermination()
        assert rows(table.read(), "record_id", "record_deleted") == expected
        assert (table.snapshot().paths == paths_before) == (
            (feed, batch) == ("full", 3)
        )
    assert rows(report.read()) == [("b", 4)]


def test_long_running_ingest_matches_columns_by_name(store, source, tmp_path):
    polling_source = FileStream(
        source.path, source.checkpoint, every=timedelta(milliseconds=200)
    )
    write_parquet(tmp_path / "in" / "a.parquet", "EXTRA int, ID long", [(0, 1)])
    query = ingest.ingest_files(
        polling_source, store.table("t"), "id long, note string"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and rows(store.table("t").read()) == [(1, None)]
    finally:
        query.stop()


def test_streams_sharing_a_sink_track_progress_independently(store, tmp_path):
    table = store.table("t")
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text(f'any header\n"{name}, ""quoted"""\n')
        source = FileStream(
            str(tmp_path / f"{name}.csv"), str(tmp_path / f"checkpoint {name}")
        )
        ingest.ingest_files(source, table, "text string", "csv").awaitTermination()
    assert values(table.read(), "text") == ['a, "quoted"', 'b, "quoted"']


def test_csv_ingest_quarantines_malformed_lines_and_is_idempotent(
    store, source, tmp_path
):
    table = store.table("grading")
    quarantine = store.table("quarantine")
    (tmp_path / "in" / "a 1.csv").write_text("Day,Birds\n2024-04-01,5\nsoon,5\n")
    for _ in range(2):
        ingest.ingest_csv_files(
            source, table, quarantine, "day date, birds int"
        ).awaitTermination()
    assert rows(table.read(), "day", "birds") == [(date(2024, 4, 1), 5)]
    assert rows(quarantine.read(), "line_no", "line_text", "reject_reason") == [
        (3, "soon,5", "bad_value")
    ]


@pytest.mark.parametrize("name", ["_b.parquet", ".b.parquet"])
def test_hidden_data_file_fails_stream_until_renamed(store, source, tmp_path, name):
    table = store.table("numbers")
    input_dir = tmp_path / "in"
    write_parquet(input_dir / "a.parquet", "n long", [(1,)])
    write_parquet(input_dir / name, "n long", [(2,)])
    for ignored_file in ("_SUCCESS", "._a.parquet", ".c.parquet.tmp"):
        (input_dir / ignored_file).touch()
    for invalid_source in (
        source,
        FileStream(str(input_dir / name), source.checkpoint),
    ):
        with pytest.raises(OSError, match=name):
            ingest.ingest_files(invalid_source, table, "n long")

    (input_dir / name).rename(input_dir / "b.parquet")
    ingest.ingest_files(source, table, "n long").awaitTermination()
    assert values(table.read(), "n") == [1, 2]
