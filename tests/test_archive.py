"""Tests for telematics readings partitioned by day, in the archive and in landed JSON feeds."""

import re
from datetime import date

import pytest

from feedyard.operators.filters import TimeRange
from feedyard.plans.telematics.archive import (
    DUTY_LOG,
    archive_batch,
    archive_inventory,
    compact_archive,
    archive_by_day,
    get_lookback_period,
    read_archive_window,
)
from feedyard.sources.feeds import DUTY_LOGS_SCHEMA, FLEET_EVENTS_SCHEMA
from feedyard.sources.json_files import read_entity_feed, write_entity_feed
from feedyard.sources.store import partition_of
from tests.support import (
    SimulatedCrash,
    parse_timestamp,
    final_plan,
    create_df,
    rows,
    stopping_at_publish,
    values,
)

NOW = parse_timestamp("2024-11-04")
READING_SCHEMA = "id string, date_time timestamp_ntz"
TIMES = {
    "old": "2024-10-01",
    "just before": "2024-10-30 23:59:59.999999",
    "first": "2024-10-31",
    "evening": "2024-11-03 23:30",
    "now": "2024-11-04",
    "ahead": "2024-12-24",
}


def create_readings_df(spark, **days):
    return create_df(
        spark,
        READING_SCHEMA,
        [
            (reading_id, day and parse_timestamp(f"2024-11-0{day}"))
            for reading_id, day in days.items()
        ],
    )


def get_scanned_days(df):
    return sorted({re.search(r"=([^/]*)/[^/]*$", path)[1] for path in df.inputFiles()})


def test_retry_overwrites_batch_before_and_after_compaction(spark, store):
    def ingest_batch(batch_id, **days):
        archive_by_day({"Trip": create_readings_df(spark, **days)}, store, batch_id)

    ingest_batch(1, a=1, b=2, c=3, undated=None)
    ingest_batch(2, lost=1)
    ingest_batch(2, d=2, e=4, timeless=None)
    ingest_batch(12, f=3)
    compact_archive(store)
    compacted_snapshot = store.table("Trip").snapshot()
    assert len(compacted_snapshot.rows.inputFiles()) == 5
    with stopping_at_publish(1):
        compact_archive(store)

    ingest_batch(2, d=2, g=5)
    expected = [
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("d", 2),
        ("f", 12),
        ("g", 2),
        ("undated", 1),
    ]
    assert rows(store.table("Trip").read(), "id", "_batch") == expected
    unchanged_paths = set(compacted_snapshot.paths) & set(
        store.table("Trip").snapshot().paths
    )
    assert sorted(map(partition_of, unchanged_paths)) == ["2024-11-01", "2024-11-03"]

    compact_archive(store)
    ingest_batch(1)
    assert values(store.table("Trip").read(), "id") == ["d", "f", "g"]


def test_crash_during_ingestion_or_compaction_does_not_lose_or_duplicate_rows(
    spark, store
):
    def ingest_batch(batch_id):
        archive_by_day(
            dict.fromkeys(["Trip", "DVIRLog"], create_readings_df(spark, a=1)),
            store,
            batch_id,
        )

    def read_batch_ids():
        return [
            values(store.table(entity).read(), "_batch")
            for entity in ("Trip", "DVIRLog")
        ]

    ingest_batch(1)
    for job in (
        lambda: ingest_batch(2),
        lambda: compact_archive(store),
        lambda: ingest_batch(2),
    ):
        batch_ids_before = read_batch_ids()
        with stopping_at_publish(1), pytest.raises(SimulatedCrash):
            job()
        assert read_batch_ids() == batch_ids_before
        job()
        assert read_batch_ids() == [[1, 2]] * 2


def test_window_read_prunes_partitions_and_returns_all_fields(spark, store):
    readings = [
        {"id": name, "date_time": parse_timestamp(time), "driver": '"b1"'}
        for name, time in TIMES.items()
    ] + [{"id": "none"}]
    events = [
        {**row, "entity": entity, "detail": {"distance_km": 1.5}}
        for row in readings
        for entity in ("Trip", "Zone")
    ]
    archive_batch(
        create_df(spark, DUTY_LOGS_SCHEMA, readings),
        create_df(spark, FLEET_EVENTS_SCHEMA, events),
        store,
        7,
    )

    logs_df, trips_df = (
        read_archive_window(store, entity, get_lookback_period(entity, NOW))
        for entity in (DUTY_LOG, "Trip")
    )
    assert values(logs_df, "id") == ["ahead", "evening", "first", "now"]
    assert get_scanned_days(logs_df) == [
        "2024-10-31",
        "2024-11-03",
        "2024-11-04",
        "2024-12-24",
    ]
    trip_rows = rows(trips_df, "id", "driver", "detail.distance_km", "_batch")
    assert trip_rows == [("evening", '"b1"', 1.5, 7), ("now", '"b1"', 1.5, 7)]
    assert get_scanned_days(trips_df) == ["2024-11-03", "2024-11-04"]
    tz_aware_period = TimeRange(
        parse_timestamp("2024-10-31T01:00+02:00"),
        parse_timestamp("2024-10-30T19:00-05:00"),
    )
    assert values(read_archive_window(store, "Trip", tz_aware_period), "id") == [
        "first",
        "just before",
    ]

    inventory_rows = rows(
        archive_inventory(store, NOW).where(
            "entity = 'Trip' AND coalesce(day(event_day), 4) = 4"
        )
    )
    assert inventory_rows == [
        ("Trip", None, 7, 1, 1, 0),
        ("Trip", date(2024, 11, 4), 7, 1, 1, 1),
    ]


def test_json_feed_read_prunes_day_partitions_outside_window(spark, tmp_path, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    logs_df = create_df(
        spark,
        READING_SCHEMA,
        [
            *((name, parse_timestamp(time)) for name, time in TIMES.items()),
            ("none", None),
        ],
    )
    for batch_df in (logs_df, create_readings_df(spark, late=1)):
        write_entity_feed(batch_df, str(tmp_path), "Log", by_day=True)

    def read_logs(period):
        return read_entity_feed(
            spark, str(tmp_path), "Log", READING_SCHEMA, period=period
        )

    window_df = read_logs(
        TimeRange(parse_timestamp("2024-10-31"), parse_timestamp("2024-11-03 23:30"))
    )
    assert values(window_df, "id") == ["evening", "first", "late"]
    assert get_scanned_days(window_df) == ["2024-10-31", "2024-11-01", "2024-11-03"]
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2024-10-31[^]]*<= 2024-11-03",
        final_plan(window_df),
    )
    assert read_logs(TimeRange(parse_timestamp("2030-01-01"))).isEmpty()

    (tmp_path / "Log/_by hand.json").write_text(
        '{"id": "loose", "date_time": "2024-12-01T00:00:00.000000"}'
    )
    assert values(read_logs(TimeRange(parse_timestamp("2024-11-05"))), "id") == [
        "ahead",
        "loose",
    ]
    assert read_logs(None).count() == len(TIMES) + 3
