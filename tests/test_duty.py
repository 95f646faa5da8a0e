"""Tests for duty hours and hours-of-service limits."""

import random
from collections import Counter
from datetime import UTC, date, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo

from feedyard.plans.duty.hours import compute_daily_duty_hours
from feedyard.plans.duty.limits import compare_with_reported, find_limit_breaches
from feedyard.sources.feeds import DUTY_LOGS_SCHEMA, FLEET_EVENTS_SCHEMA
from tests.support import parse_timestamp, sort_records, create_df, rows

QUARTER_HOUR = timedelta(minutes=15)


def make_driver_logs(driver_id, status_changes, **overrides):
    defaults = {
        "driver": f'"{driver_id}"',
        "event_type": 1,
        "log_state": "Active",
        "log_version": "1",
    }
    return [
        {
            **defaults,
            "id": f"{driver_id}-{n:03}",
            "date_time": timestamp,
            "status": status,
            **overrides,
        }
        for n, (timestamp, status) in enumerate(status_changes)
    ]


def test_daily_hours_account_for_dst_transitions(spark):
    dst_end = [
        (parse_timestamp("2024-11-03 03:00"), "D"),
        (parse_timestamp("2024-11-03 05:00"), "SB"),
        (parse_timestamp("2024-11-04 05:00"), "ON"),
    ]
    dst_start = [
        (parse_timestamp("2024-03-10 05:00"), "ON"),
        (parse_timestamp("2024-03-11 04:00"), "PC"),
        (parse_timestamp("2024-03-12 04:00"), "D"),
    ]
    assert rows(
        compute_daily_duty_hours(
            create_df(
                spark,
                DUTY_LOGS_SCHEMA,
                make_driver_logs("a", dst_end) + make_driver_logs("s", dst_start),
            )
        )
    ) == [
        ("a", date(2024, 11, 2), 1.0, 0.0, 0.0),
        ("a", date(2024, 11, 3), 1.0, 0.0, 24.0),
        ("s", date(2024, 3, 10), 0.0, 23.0, 0.0),
    ]


def reference_breaches(status_changes):
    """Compute one driver's breaches in 15-minute steps, tracking driving, elapsed shift and cycle hours."""
    max_breach_hours, rest_hours = {}, float("inf")
    for (timestamp, status), (end, _) in pairwise(status_changes):
        while timestamp < end:
            day = (
                timestamp.replace(tzinfo=UTC)
                .astimezone(ZoneInfo("America/Toronto"))
                .date()
            )
            step_start = timestamp
            timestamp = timestamp + QUARTER_HOUR
            if status not in ("D", "ON"):
                rest_hours += 0.25
                continue
            if rest_hours >= 8:
                shift_start, driving_hours = step_start, 0
            if rest_hours >= 36:
                duty_hours_by_day = Counter()
            rest_hours = 0
            duty_hours_by_day[day] += 0.25
            if status == "D":
                driving_hours += 0.25
                cycle_hours = sum(
                    duty_hours_by_day[day - timedelta(days=offset)]
                    for offset in range(7)
                )
                elapsed_hours = (timestamp - shift_start) / timedelta(hours=1)
                for category, hours, limit in (
                    ("Driving", driving_hours, 13),
                    ("Rest", elapsed_hours, 16),
                    ("Cycle", cycle_hours, 70),
                ):
                    if hours > limit:
                        max_breach_hours[day, category] = max(
                            hours, max_breach_hours.get((day, category), 0)
                        )
    return max_breach_hours


def test_breaches_match_reference_implementation(spark):
    rng, logs, expected = random.Random(0), [], []
    for driver_id in "abcd":
        timestamp, status_changes = parse_timestamp("2024-10-22"), []
        for status in rng.choices(
            ["D", "ON", "OFF", "SB", None], [8, 5, 3, 1, 1], k=150
        ):
            status_changes.append((timestamp, status))
            step_counts = (
                [0, 1, 2, 9, 17, 30]
                if status in ("D", "ON")
                else [1, 31, 32, 32, 40, 40, 143, 144]
            )
            timestamp += rng.choice(step_counts) * QUARTER_HOUR
        logs += make_driver_logs(driver_id, status_changes) + make_driver_logs(
            driver_id, status_changes[:20], log_version="0", status="D"
        )
        expected += [
            (driver_id, *key, hours)
            for key, hours in reference_breaches(status_changes).items()
        ]
    logs += make_driver_logs("UnknownDriverId", status_changes) + make_driver_logs(
        "undated", [(None, "D")]
    )

    assert {category for _, _, category, _ in expected} == {"Driving", "Rest", "Cycle"}
    breaches_df = find_limit_breaches(create_df(spark, DUTY_LOGS_SCHEMA, logs))
    assert rows(
        breaches_df, "driver_id", "local_day", "category", "measured_hours"
    ) == sort_records(expected)


def test_breaches_are_reconciled_with_reported_violations(spark):
    logs = make_driver_logs(
        "a",
        [
            (parse_timestamp("2024-10-22 05:00"), "D"),
            (parse_timestamp("2024-10-22 22:00"), "OFF"),
        ],
    )
    base_event = {
        "entity": "DutyStatusViolation",
        "driver": '{"id":"a"}',
        "date_time": parse_timestamp("2024-10-23 01:00"),
    }
    events = [
        {
            **base_event,
            "id": "v1",
            "_synced": parse_timestamp("2024-10-23"),
            "detail": {"category": "Rest"},
        },
        {
            **base_event,
            "id": "v1",
            "_synced": parse_timestamp("2024-10-24"),
            "detail": {"category": "Driving"},
        },
        {
            **base_event,
            "id": "v2",
            "_synced": parse_timestamp("2024-10-24"),
            "detail": {"category": "Cycle"},
        },
    ]
    comparison_df = compare_with_reported(
        find_limit_breaches(create_df(spark, DUTY_LOGS_SCHEMA, logs)),
        create_df(spark, FLEET_EVENTS_SCHEMA, events),
    )
    assert rows(
        comparison_df, "category", "measured_hours", "reported_count", "finding"
    ) == [
        ("Cycle", None, 1, "unconfirmed"),
        ("Driving", 17.0, 1, "confirmed"),
        ("Rest", 17.0, 0, "unreported"),
    ]


def test_breaches_from_shared_accounts_and_stale_spans_are_flagged_doubtful(spark):
    long_shift = [
        (parse_timestamp("2024-10-22 05:00"), "D"),
        (parse_timestamp("2024-10-22 19:00"), "OFF"),
    ]
    stale_span = [
        (parse_timestamp("2024-10-18 05:00"), "D"),
        (parse_timestamp("2024-10-19 06:00"), "OFF"),
    ]
    logs_df = create_df(
        spark,
        DUTY_LOGS_SCHEMA,
        make_driver_logs("b1", long_shift)
        + make_driver_logs("a", stale_span + long_shift),
    )
    comparison_df = compare_with_reported(
        find_limit_breaches(logs_df), create_df(spark, FLEET_EVENTS_SCHEMA, [])
    )
    assert rows(
        comparison_df.where("category = 'Driving'"),
        "driver_id",
        "measured_hours",
        "doubt",
        "finding",
    ) == [
        ("a", 14.0, None, "unreported"),
        ("a", 23.0, "stale_span", "doubtful"),
        ("a", 25.0, "stale_span", "doubtful"),
        ("b1", 14.0, "shared_account", "doubtful"),
    ]
