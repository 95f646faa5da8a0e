"""Tests for the time-off jobs, from raw report ingestion to reconciliation."""

import random
from datetime import date

import pytest

from feedyard.plans.hr.extract import extract_hr
from feedyard.plans.timeoff.recovery import recover_timeoff
from feedyard.plans.timeoff.replay import replay_timeoff
from feedyard.plans.timeoff.sync import (
    TIMEOFF_TABLE_SCHEMA,
    load_timeoff_report,
    migrate_timeoff_table,
    sync_timeoff,
)
from feedyard.sources.buckets import BucketSpec
from feedyard.sources.feeds import (
    API_PAGES_SCHEMA,
    TIMEOFF_REQUESTS_SCHEMA,
    TIMEOFF_STAGING_SCHEMA,
)
from feedyard.sources.store import Store
from tests.support import (
    SimulatedCrash,
    parse_timestamp,
    sort_records,
    create_df,
    make_report_page,
    rows,
    stopping_at_publish,
    values,
)

NOW = parse_timestamp("2024-11-04")
OLD = "2023-12-01 09:00 AM"
NEW = "2024-11-01 09:00 AM"
LABELS = [
    "GUID",
    "Date Submitted",
    "Date Updated",
    "Leave Start",
    "Days Off",
    "Cost Centre",
]
PAGES = [
    make_report_page(
        2,
        LABELS,
        [
            ["a", NEW, NEW, "2024-12-01", "2.5", "yard"],
            ["undated", NEW, "n/a", "2024-12-01"],
        ],
    ),
    make_report_page(
        1,
        LABELS,
        [["a", NEW, NEW, "2024-12-01", "1"], ["quiet", NEW, OLD, "2024-12-01"]],
    ),
    make_report_page(4, LABELS, [["b", NEW, NEW, "soon"]]),
    make_report_page(3, LABELS[:2], [["incomplete", NEW]]),
]


def make_request(record_id, batch, submitted=NEW, **fields):
    return {
        "record_id": record_id,
        "_batch": batch,
        "_index": 1,
        "date_submitted": submitted,
        **fields,
    }


def test_sync_upserts_soft_deletes_and_prunes_staging(spark, store):
    table, recent, full = map(store.table, ("requests", "recent", "full"))
    existing_rows = [
        make_request("back", 0, record_deleted=True),
        make_request("gone", 0),
        make_request("old", 0, OLD),
        make_request("cleared", 0, units="days"),
    ]
    recent_rows = [
        make_request("skipped", 1),
        make_request("cleared", 2),
        make_request("new", 2),
        make_request("unbatched", None),
    ]
    full_report_rows = [
        make_request("gone", 1),
        make_request("back", 2),
        make_request("cleared", 2),
        make_request("report only", 2),
    ]
    table.create(create_df(spark, TIMEOFF_TABLE_SCHEMA, existing_rows))
    recent.create(create_df(spark, TIMEOFF_REQUESTS_SCHEMA, recent_rows))
    full.create(create_df(spark, TIMEOFF_REQUESTS_SCHEMA, full_report_rows))

    with stopping_at_publish(3), pytest.raises(SimulatedCrash):
        sync_timeoff(table, recent, full)
    sync_timeoff(table, recent, full)
    expected_flags = [
        ("back", False),
        ("cleared", False),
        ("gone", True),
        ("new", True),
        ("old", None),
    ]
    assert rows(table.read(), "record_id", "record_deleted") == expected_flags
    assert values(table.read(), "units") == [None] * 5
    assert (values(recent.read(), "_batch"), values(full.read(), "_batch")) == (
        [2, 2, None],
        [2, 2, 2],
    )


def test_report_load_retries_do_not_lose_or_duplicate_rows(spark, store, tmp_path):
    landing = Store(spark, str(tmp_path / "landing"))
    recent, full, table = map(store.table, ("recent", "full", "requests"))

    def load_report():
        load_timeoff_report(
            create_df(spark, API_PAGES_SCHEMA, PAGES),
            landing,
            recent,
            full,
            table,
            5,
            NOW,
        )

    for crash_at in (2, 4, 4):
        with stopping_at_publish(crash_at), pytest.raises(SimulatedCrash):
            load_report()
    load_report()

    assert (
        recent.read().count(),
        full.read().count(),
        landing.table("timeoff_full").read().count(),
    ) == (3, 4, 4)
    expected = [("a", date(2024, 12, 1), 2.5, False), ("b", None, None, False)]
    assert (
        rows(table.read(), "guid", "leave_start", "days_off", "record_deleted")
        == expected
    )


def test_hr_extract_preserves_unmapped_cells_and_quarantines_incomplete_reports(
    spark, store
):
    receipt_df = extract_hr(create_df(spark, API_PAGES_SCHEMA, PAGES), store, 5, NOW)
    expected_counts = {
        "profiles": 0,
        "groups": 0,
        "timeoff_recent": 3,
        "timeoff_full": 4,
        "timeoff_rejected_reports": 1,
    }
    assert dict(rows(receipt_df, "table_name", "row_count")) == expected_counts
    assert values(
        store.table("timeoff_full").read().where("page_id = 2"), "other_cells"
    ) == [[("Cost Centre", "yard")]]
    rejected_rows = rows(
        store.table("timeoff_rejected_reports").read(), "missing_labels", "content"
    )
    assert rejected_rows == [(["Date Updated", "Leave Start"], [["incomplete", NEW]])]
    assert values(
        extract_hr(
            create_df(spark, API_PAGES_SCHEMA, PAGES), store, 6, NOW, ["groups"]
        ),
        "table_name",
    ) == ["groups"]


def test_feeds_in_same_batch_load_independently_and_drop_rows_only_when_capped(
    spark, store
):
    page = {
        "page_id": 9,
        "profiles": [{"id": f"p{n}"} for n in range(450)],
        "hr_groups": [{"id": "g"}],
    }

    def extract_feed(batch, feed, **options):
        receipt_df = extract_hr(
            create_df(spark, API_PAGES_SCHEMA, [page, *PAGES]),
            store,
            batch,
            NOW,
            [feed],
            **options,
        )
        return rows(
            receipt_df.where(f"table_name = '{feed}'"), "row_count", "rows_lost"
        )

    assert (extract_feed(1, "groups"), extract_feed(1, "profiles")) == (
        [(1, 0)],
        [(450, 0)],
    )
    assert store.table("groups").read().count() == 1
    assert extract_feed(2, "profiles", max_profiles=400) == [(400, 50)]
    assert extract_feed(2, "timeoff_recent", recent_days=400) == [(4, 0)]


def test_recovery_is_idempotent_after_crash(spark, store, tmp_path):
    recent, full, table = map(store.table, ("recent", "full", "requests"))
    last_sync = parse_timestamp("2023-11-30 12:00")
    existing_rows = [
        make_request(
            f"quiet | {NEW} | 2024-12-01", 0, date_updated="before", _synced=last_sync
        ),
        make_request("gone", 0),
    ]
    table.create(create_df(spark, TIMEOFF_TABLE_SCHEMA, existing_rows))

    def recover():
        landing = Store(spark, str(tmp_path / "landing"))
        return recover_timeoff(
            create_df(spark, API_PAGES_SCHEMA, PAGES),
            landing,
            recent,
            full,
            table,
            5,
            NOW,
        )

    with stopping_at_publish(4), pytest.raises(SimulatedCrash):
        recover()
    for _ in range(2):
        assert rows(recover().drop("record_id")) == [
            ("insert", NEW, None, False, 340),
            ("insert", NEW, None, False, 340),
            ("update", OLD, "before", True, 340),
        ]
    expected = [
        ("a", NEW, False),
        ("b", NEW, False),
        ("quiet", OLD, False),
        (None, None, True),
    ]
    assert rows(table.read(), "guid", "date_updated", "record_deleted") == expected


def test_replay_commits_each_batch_by_default(spark, store):
    staged_df = create_df(
        spark,
        TIMEOFF_STAGING_SCHEMA,
        [make_request("a", batch, feed="recent") for batch in (1, 2)],
    )
    with stopping_at_publish(2), pytest.raises(SimulatedCrash):
        replay_timeoff(staged_df, store.table("requests"), store.table("audit"))
    assert values(store.table("audit").read(), "_batch") == [1]


def test_replay_rewrites_only_buckets_with_changed_requests(spark, store):
    table = store.table(
        "requests", partition_by=BucketSpec(("record_id",), 8).expression
    )
    table.create(
        create_df(
            spark,
            TIMEOFF_TABLE_SCHEMA,
            [make_request(f"r{key}", 0, record_deleted=False) for key in range(100)],
        )
    )
    staged_rows = [
        make_request(f"r{key}", batch, feed="full")
        for batch in (1, 2)
        for key in range(1, 101)
    ]
    staged_rows.append(make_request("r100", 1, feed="recent"))
    paths_before = set(table.snapshot().paths)
    replay_timeoff(
        create_df(spark, TIMEOFF_STAGING_SCHEMA, staged_rows),
        table,
        store.table("audit"),
    )

    assert (
        len(paths_before) == 8 and len(paths_before & set(table.snapshot().paths)) >= 6
    )
    assert rows(table.read(), "record_id", "record_deleted") == sort_records(
        (f"r{key}", key == 0) for key in range(101)
    )
    assert rows(store.table("audit").read()) == [
        (1, 101, 1, 1, 1, 0),
        (2, 101, 1, 0, 0, 0),
    ]


def reference_sync(staged_rows, table):
    """Sync each batch in place into a ``{record_id: (date_submitted, record_deleted)}`` dict and return the audit rows."""
    audit_rows = []
    latest_by_feed = {"recent": [], "full": []}
    for batch in sorted({row["_batch"] for row in staged_rows} - {None}):
        for feed in latest_by_feed:
            latest_by_feed[feed] = [
                row
                for row in staged_rows
                if (row["feed"], row["_batch"]) == (feed, batch)
            ] or latest_by_feed[feed]
        count_before = len(table)
        deleted_before = {key for key, (_, is_deleted) in table.items() if is_deleted}
        for row in latest_by_feed["recent"]:
            table[row["record_id"]] = (
                row["date_submitted"],
                table.get(row["record_id"], (None, None))[1],
            )
        for key, (submitted, _) in table.items():
            if submitted == NEW:
                table[key] = (
                    submitted,
                    all(row["record_id"] != key for row in latest_by_feed["full"]),
                )
        deleted_after = {key for key, (_, is_deleted) in table.items() if is_deleted}
        newly_deleted = deleted_after - deleted_before
        restored = deleted_before - deleted_after
        audit_rows.append(
            (
                batch,
                len(table),
                len(deleted_after),
                len(table) - count_before,
                len(newly_deleted),
                len(restored),
            )
        )
    return audit_rows


@pytest.mark.parametrize("batches_per_pass", [1, 3])
def test_resumed_replay_matches_sequential_batch_syncs(spark, store, batches_per_pass):
    rng = random.Random(batches_per_pass)
    extracts = [
        ("recent", 1),
        ("full", 2),
        ("recent", 3),
        ("full", 3),
        ("other", 4),
        ("recent", 5),
        ("full", None),
    ]
    staged_rows = [
        make_request(
            f"r{rng.randrange(30)}",
            batch,
            rng.choice([NEW, NEW, OLD, None]),
            feed=feed,
            _index=index,
        )
        for feed, batch in extracts
        for index in range(20)
    ]
    table = store.table("requests")
    audit = store.table("audit")
    table.create(
        create_df(
            spark,
            TIMEOFF_TABLE_SCHEMA,
            [make_request("r0", 0), make_request("r1", 0, OLD, record_deleted=True)],
        )
    )

    with stopping_at_publish(2), pytest.raises(SimulatedCrash):
        replay_timeoff(
            create_df(spark, TIMEOFF_STAGING_SCHEMA, staged_rows),
            table,
            audit,
            batches_per_pass,
        )
    assert audit.read().count() == batches_per_pass
    replay_timeoff(
        create_df(spark, TIMEOFF_STAGING_SCHEMA, staged_rows),
        table,
        audit,
        batches_per_pass=12,
    )

    expected = {"r0": (NEW, None), "r1": (OLD, True)}
    assert rows(audit.read()) == reference_sync(staged_rows, expected)
    actual = rows(table.read(), "record_id", "date_submitted", "record_deleted")
    assert actual == sort_records((key, *state) for key, state in expected.items())


def test_strict_migration_fails_on_invalid_date_and_leaves_table_unchanged(
    spark, store
):
    table = store.table("requests")
    report = store.table("report")
    table.create(
        create_df(
            spark,
            "leave_start string, leave_end string, guid string",
            [("2024-12-01", "soon", "a")],
        )
    )
    with pytest.raises(Exception, match="no date: soon"):
        migrate_timeoff_table(table, report)
    assert (rows(table.read()), rows(report.read())) == (
        [("2024-12-01", "soon", "a")],
        [("leave_end", "soon", 1)],
    )
    migrate_timeoff_table(table, report, strict=False)
    assert rows(table.read()) == [("a", None, date(2024, 12, 1), None)]
