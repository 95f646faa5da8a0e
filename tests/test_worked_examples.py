"""Test report queries on small datasets with hand-computed expected results. All people and records are fictional."""

from datetime import date

import pytest

from feedyard.catalog import get_builtin_queries
from tests.support import (
    parse_timestamp,
    sort_records,
    make_report_page,
    rows,
    write_feeds,
)

MON, TUE, WED, THU = (parse_timestamp(f"2024-10-{day}") for day in (28, 29, 30, 31))
EARLY = parse_timestamp("2024-10-01")
WINDOW_START = parse_timestamp("2024-10-21")
AS_OF = parse_timestamp("2024-11-04")
JUST_BEFORE = parse_timestamp("2024-10-20 23:59:59.999999")
JUST_AFTER = parse_timestamp("2024-11-04 00:00:00.000001")
KNOWN_DRIVER_REF = '{"id":"u1"}'


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **feeds: rows(
        get_builtin_queries()[query_name](spark, write_feeds(tmp_path, **feeds))
    )


def make_version(key, synced=MON, index=1, deleted=False, **fields):
    return {
        "id": key,
        "_synced": synced,
        "_index": index,
        "_deleted": deleted,
        **fields,
    }


def make_staged_row(key, batch, index=1, feed="full", **fields):
    return {
        "record_id": key,
        "feed": feed,
        "_batch": batch,
        "_index": index,
        "_synced": MON,
        **fields,
    }


def make_registry_row(record_no, entity, key, **fields):
    return {"record_no": record_no, "entity": entity, "id": key, **fields}


def make_event(entity, key, driver=KNOWN_DRIVER_REF, time=MON, synced=MON, **fields):
    return {
        "entity": entity,
        "id": key,
        "driver": driver,
        "date_time": time,
        "_synced": synced,
        **fields,
    }


def make_duty_log(
    key, log_version="1", driver=KNOWN_DRIVER_REF, time=MON, synced=MON, **fields
):
    return {
        "id": key,
        "log_version": log_version,
        "driver": driver,
        "date_time": time,
        "_synced": synced,
        **fields,
    }


def make_device_status(device_id, batch, index=1, synced=MON, **fields):
    return {
        "device": device_id and {"id": device_id},
        "_batch": batch,
        "_index": index,
        "_synced": synced,
        **fields,
    }


def make_profile_groups(*memberships):
    return [
        {"profile_id": profile_id, "group_id": group_id, "_synced": MON}
        for profile_id, group_id in memberships
    ]


def make_board_lines(path, *lines):
    return [(path, line_no, line, MON) for line_no, line in enumerate(lines, 1)]


STAFFING_FEEDS = {
    "profile_log": [
        make_version("a", user_status="inactive"),
        make_version("a", index=2, user_status="active"),
        make_version("b", user_status="Active"),
        make_version("c", user_status="inactive"),
        make_version("unsure", deleted=None),
        make_version("test-account"),
    ],
    "group_log": [
        make_version(
            "north", title="North", group_type_id="gt-location", member_count=5
        ),
        make_version("team", title="Crew", group_type_id="gt-team"),
        make_version("empty", member_count=1),
        make_version("closed", group_type_id="gt-location"),
        make_version("closed", TUE, deleted=True),
    ],
    "profile_groups": make_profile_groups(
        *[
            (profile_id, "north")
            for profile_id in ("a", "a", "b", "unsure", "test-account", None)
        ],
        ("c", "team"),
        ("c", "closed"),
    ),
}


def test_staff_view_has_one_row_per_profile_and_current_location(run):
    assert [row[:4] for row in run("staff_view_build", **STAFFING_FEEDS)] == [
        ("a", "north", "North", True),
        ("b", "north", "North", None),
        ("c", None, None, False),
    ]


def test_headcounts_count_distinct_current_profiles(run):
    expected = [
        ("empty", None, 1, 0, 0, -1),
        ("north", "North", 5, 2, 1, -3),
        ("team", "Crew", None, 1, 0, None),
    ]
    assert run("group_headcount_check", **STAFFING_FEEDS) == expected


def test_sync_preview_lists_only_changed_profiles(run):
    initial_versions = [
        make_version(key, EARLY, email="old")
        for key in ("same", "cleared", "left", "quiet")
    ]
    incoming_versions = [
        make_version("same", email="old"),
        make_version("cleared"),
        make_version("left", deleted=True),
        make_version("new"),
    ]
    assert run(
        "profile_sync_preview",
        profile_log=[
            *initial_versions,
            *incoming_versions,
            make_version(None),
            make_version("test-account"),
        ],
    ) == [
        ("cleared", "update", ["email"]),
        ("left", "delete", []),
        ("new", "insert", []),
    ]


def test_change_history_starts_new_period_when_tracked_column_changes(run):
    versions = [
        make_version("a", job_id="lost"),
        make_version("a", index=2),
        make_version("a", TUE, bio="untracked"),
    ]
    versions += [
        make_version("a", WED, deleted=True),
        make_version("a", THU),
        make_version(None),
        make_version("test-account"),
    ]
    assert [row[:5] for row in run("profile_change_history", profile_log=versions)] == [
        ("a", MON, WED, False, None),
        ("a", WED, THU, True, None),
        ("a", THU, None, False, None),
    ]


def test_unconvertible_cells_are_counted_only_for_staged_rows(run):
    headers = ["GUID", "Date Submitted", "Date Updated", "Leave Start", "Days Off"]
    updated_at = "2024-1-1 9:00 AM"
    report_rows = [
        ["a", "", updated_at, "soon", "half"],
        ["b", "", updated_at, "soon"],
        ["never staged", "", "n/a", "soon", "x"],
    ]
    pages = [
        make_report_page(1, headers, report_rows),
        make_report_page(2, headers[1:], [["", updated_at, "soon"]]),
    ]
    assert run("timeoff_unconvertible_cells", api_pages=pages) == [
        ("days_off", "half", 1),
        ("leave_start", "soon", 2),
    ]


def test_report_diff_compares_consecutive_full_reports(run):
    staged_rows = [
        make_staged_row("back", 1),
        make_staged_row("back", 9),
        make_staged_row("ignored", None),
        make_staged_row("ignored", 7, feed="recent"),
    ]
    staged_rows += [
        make_staged_row("a", 1, 2),
        make_staged_row("a", 5, 2, approved=False),
        make_staged_row("a", 5, 3, units="uncompared"),
    ]
    staged_rows.append(make_staged_row("a", 9, 2, approved=True, manager_notes=""))
    assert run("timeoff_report_diff", timeoff_staging=staged_rows) == [
        (5, "back", "removed", []),
        (9, "a", "changed", ["approved", "manager_notes"]),
        (9, "back", "added", []),
    ]


def test_detects_missed_updates_from_skipped_batches(run):
    initial_rows = [
        make_staged_row("stale", 1),
        make_staged_row("same", 1, 2),
        make_staged_row("merged", 1, 3),
    ]
    recent_rows = [
        make_staged_row("skipped", 2, feed="recent"),
        make_staged_row("merged", 3, feed="recent", date_updated="x"),
    ]
    latest_full_rows = [
        make_staged_row(key, 4, n, date_updated="x")
        for n, key in enumerate(["stale", "merged", "skipped"])
    ]
    assert run(
        "timeoff_missed_updates",
        timeoff_staging=[
            *initial_rows,
            *recent_rows,
            *latest_full_rows,
            make_staged_row("same", 4, 9),
        ],
    ) == [
        ("skipped", "missing", None, None, "x"),
        ("stale", "stale", 1, None, "x"),
    ]


def test_distinguishes_replayed_rows_from_key_collisions(run):
    colliding_rows = [
        make_staged_row("b", 1, n, leave_type=leave_type)
        for n, leave_type in enumerate(["sick", "Vacation", None], 2)
    ]
    other_rows = [
        make_staged_row("a", 1, feed="recent"),
        make_staged_row("c", None),
        make_staged_row("c", None),
    ]
    assert run(
        "timeoff_key_collisions",
        timeoff_staging=[make_staged_row("a", 1)] * 2
        + colliding_rows
        + colliding_rows[:1]
        + other_rows,
    ) == [
        ("full", 1, "a", 2, 1, 1, [], "replayed"),
        ("full", 1, "b", 4, 3, 4, ["Vacation", "sick"], "collision"),
    ]


def test_staging_stats_include_duplicates_and_null_batch_rows(run):
    staged_rows = [
        make_staged_row("a", 1),
        make_staged_row("a", 1),
        make_staged_row("a", 7),
        make_staged_row("a", None, _synced=EARLY),
    ]
    assert run(
        "staging_stats",
        timeoff_staging=staged_rows,
        device_status=[make_device_status("d", None)],
    ) == [
        ("device_status", 1, 0, None, MON),
        ("group_log", 0, 0, None, None),
        ("timeoff_full", 4, 2, 7, EARLY),
        ("timeoff_recent", 0, 0, None, None),
    ]


def test_flags_batches_below_80_percent_of_previous_row_count(run):
    staged_rows = [
        make_staged_row("a", batch, n)
        for batch, size in ((1, 5), (3, 4), (4, 3), (None, 1))
        for n in range(size)
    ]
    actual = [
        row[1:] for row in run("staging_batch_volumes", timeoff_staging=staged_rows)
    ]
    assert actual == [(1, 5, None, False), (3, 4, 5, False), (4, 3, 4, True)]


def test_feed_freshness_truncates_age_toward_zero(run):
    before_as_of = parse_timestamp("2024-11-03 23:59:58.1")
    after_as_of = parse_timestamp("2024-11-04 00:00:01.9")
    actual = run(
        "feed_freshness",
        profile_log=[make_version("a"), make_version(None, before_as_of)],
        group_log=[make_version("g", after_as_of)],
    )
    assert [row for row in actual if row[1]] == [
        ("group_log", after_as_of, -1),
        ("profile_log", before_as_of, 1),
    ]
    assert [row[1:] for row in actual if not row[1]] == [(None, None)] * 5


def test_contact_audit_reports_first_applicable_finding(run):
    def make_contact(name, *guids, key="GUID"):
        return {
            "resource_name": name,
            "user_defined": [{"key": key, "value": guid} for guid in guids],
        }

    first_page_contacts = [
        make_contact("merged", "a-Exec"),
        make_contact("ok", "b-Exec", "x"),
        make_contact("unwanted", "b-Standard"),
    ]
    second_page_contacts = [
        make_contact("duplicate", "b-Exec"),
        make_contact("merged", "a-Standard", "a-Exec"),
        make_contact("untagged", None),
    ]
    pages = [
        {"page_id": 2, "connections": second_page_contacts},
        {"page_id": 1, "connections": first_page_contacts},
    ]
    pages.append(
        {"page_id": 0, "connections": [make_contact("untagged", "a-Exec", key="guid")]}
    )
    staff = [
        {"row_no": 1, "id": "a", "active_employee": True},
        {"row_no": 2, "id": "b", "active_employee": False},
    ]
    guid_counts = {"duplicate": 1, "merged": 2, "ok": 2, "untagged": 0, "unwanted": 1}
    assert run("contact_directory_audit", api_pages=pages, staff_rows=staff) == [
        (name, count, name) for name, count in guid_counts.items()
    ]


def test_family_json_must_be_single_complete_array_of_objects(run):
    valid_cases = {
        '[{"person":"P","type":"T","n":1,"n":2}]': [{"person": "P", "type": "T"}],
        ' [{"type": 7, "person": "\\u00e9"}, {}]': [
            {"person": "é", "type": None},
            {"person": None, "type": None},
        ],
        "[]": [],
        None: None,
    }
    invalid_cases = [
        "",
        "[{}",
        "{}",
        '{"n":1,"n":2}',
        '[{"n":1,"n":2},null]',
        '[{"n":1,"n":2},7]',
        '[],"end of the JSON text"',
    ]
    staff = [
        {"row_no": n, "family_info": text}
        for n, text in enumerate([*valid_cases, *invalid_cases])
    ]
    expected = [(family, None) for family in valid_cases.values()] + [
        (None, text) for text in invalid_cases
    ]
    assert run("parse_family_json", staff_rows=staff) == sort_records(
        (n, None, *row) for n, row in enumerate(expected)
    )


def test_violations_require_registered_user_and_time_within_inclusive_window(run):
    event_times = [("first", WINDOW_START)] * 2 + [
        ("early", JUST_BEFORE),
        ("late", JUST_AFTER),
        ("x", None),
    ]
    events = [
        make_event("DutyStatusViolation", key, time=time) for key, time in event_times
    ]
    events += [
        make_event("DutyStatusViolation", "bare", '"u1"', AS_OF),
        make_event("DutyStatusViolation", "x2", '{"id":"d1"}'),
    ]
    registry = [
        make_registry_row(1, "User", "u1"),
        make_registry_row(2, "User", "u1"),
        make_registry_row(3, "Device", "d1"),
    ]
    actual = run(
        "violations_for_users",
        fleet_events=[*events, make_event("Trip", "trip")],
        fleet_registry=registry,
    )
    assert [row[:2] for row in actual] == [
        ("bare", "u1"),
        ("first", "u1"),
        ("first", "u1"),
    ]


def test_exception_events_require_monitored_rule_and_driver_object(run):
    driver_refs = {
        "anonymous": "{}",
        "repeated": '{"id":"b2","k":1,"k":1}',
        "bare": '"u1"',
        "none": None,
    }
    driver_refs["unknown"] = '{"id":"UnknownDriverId"}'
    events = [
        make_event("ExceptionEvent", key, driver, WINDOW_START, rule_id="custom1")
        for key, driver in driver_refs.items()
    ]
    events.append(
        make_event(
            "ExceptionEvent",
            "future",
            time=JUST_AFTER,
            rule_id="custom2",
            device='"d1"',
        )
    )
    events.append(
        make_event("ExceptionEvent", "early", time=JUST_BEFORE, rule_id="custom2")
    )
    events.append(make_event("ExceptionEvent", "case", rule_id="Custom1"))
    assert [
        row[:4] for row in run("exception_events_for_rules", fleet_events=events)
    ] == [
        ("anonymous", "custom1", None, None),
        ("future", "custom2", "u1", "d1"),
        ("repeated", "custom1", "b2", None),
    ]


def test_scorecard_uses_latest_version_of_each_event(run):
    events = [
        make_event("Trip", "a", '"replaced"', detail={"distance_km": 999.0}),
        make_event("Trip", "a", synced=TUE, detail={"distance_km": 50.0}),
        make_event("Trip", "b", time=None),
        make_event("Trip", "c", '"UnknownDriverId"'),
        make_event("ExceptionEvent", "a", '"u1"', rule_id="custom1"),
        make_event("ExceptionEvent", "b", '"u2"', rule_id="unwatched"),
        make_event("DutyStatusViolation", "a"),
        make_event("DVIRLog", "a", detail={"defects": [{}, {}], "distance_km": 1.0}),
    ]
    expected = [("u1", 2, 50.0, 1, 1, 2, 2.0), ("u2", 0, 0.0, 0, 0, 0, None)]
    assert run("driver_safety_scorecard", fleet_events=events) == expected


def test_record_is_missed_when_first_sync_lag_exceeds_lookback(run):
    events = [
        make_event("Trip", "just in", synced=parse_timestamp("2024-10-28 04:00")),
        make_event("Trip", "just in", synced=THU),
    ]
    events += [
        make_event("Trip", "late", synced=parse_timestamp("2024-10-28 04:00:00.5")),
        make_event("Trip", "undated", time=None),
    ]
    logs = [
        make_duty_log("a", time=parse_timestamp("2024-10-28 00:00:00.5")),
        make_duty_log("a", "2", time=EARLY),
        make_duty_log("b", time=TUE, synced=WED),
    ]
    assert run(
        "lookback_miss_audit",
        fleet_events=[*events, make_event("Trip", "undated", synced=THU)],
        duty_logs=logs,
    ) == [
        ("DutyStatusLog", MON.date(), 1, 0, -1),
        ("DutyStatusLog", TUE.date(), 1, 0, 86_400),
        ("Trip", MON.date(), 2, 1, 14_400),
    ]


def test_duty_logs_join_latest_registry_names_by_entity_type(run):
    logs = [
        make_duty_log("a", "2", device='"u1"', status="D"),
        make_duty_log("a", synced=THU, status="ON"),
        make_duty_log("b", driver='"u2"'),
    ]
    registry = [
        make_registry_row(1, "User", "u1", first_name="Old"),
        make_registry_row(4, "User", "u2", first_name="Bo", employee_no=" e"),
    ]
    registry += [
        make_registry_row(2, "User", "u1", first_name="Ada", last_name="Orr"),
        make_registry_row(3, "Device", "u1", name="Unit"),
    ]
    assert run(
        "duty_logs_with_names",
        duty_logs=[*logs, make_duty_log("c", driver=None)],
        fleet_registry=registry,
    ) == [
        ("a", MON, "D", "u1", "Ada Orr", None, "u1", "Unit"),
        ("b", MON, None, "u2", None, " e", None, None),
        ("c", MON, *[None] * 6),
    ]


def test_driving_during_leave_matches_on_local_date_across_months(run):
    start, end = date(2024, 9, 30), date(2024, 11, 1)
    boundary_times = [
        parse_timestamp(text)
        for text in (
            "2024-09-30 03:59",
            "2024-09-30 04:00",
            "2024-11-02 03:59",
            "2024-11-02 04:00",
        )
    ]
    logs = [
        make_duty_log(str(n), time=time, status="D", log_state="Active")
        for n, time in enumerate([*boundary_times, MON])
    ]
    logs += [
        make_duty_log("edited", status="D", log_state="Active"),
        make_duty_log("edited", "2", status="D", log_state="Inactive"),
    ]
    leave = {"guid": "E1 ", "approved": True, "leave_start": start, "leave_end": end}
    requests = [
        make_staged_row("a", 1, **leave),
        make_staged_row("pending", 1, 2, **leave | {"approved": None}),
    ]
    requests.append(
        make_staged_row(
            "reversed", 1, 3, **leave | {"leave_start": end, "leave_end": start}
        )
    )
    registry = [make_registry_row(1, "User", "u1", employee_no=" e1")]
    actual = run(
        "driving_during_leave",
        timeoff_staging=requests,
        fleet_registry=registry,
        duty_logs=logs,
    )
    assert actual == [("a", "u1", start, end, 3, boundary_times[1], boundary_times[2])]


def test_offline_period_spans_missing_status_but_ends_at_null_status(run):
    readings = [
        (1, 1, False),
        (3, 1, True),
        (3, 2, False),
        (4, 1, None),
        (5, 1, False),
        (None, 1, True),
    ]
    status_rows = [
        make_device_status("d", batch, index, is_device_communicating=online)
        for batch, index, online in readings
    ]
    status_rows.append(make_device_status(None, 2, is_device_communicating=False))
    assert run("device_offline_spells", device_status=status_rows) == [
        ("d", 1, 3, 2, False),
        ("d", 5, 5, 1, True),
    ]


def test_drivers_match_lowest_current_profile_id_by_employee_number(run):
    employee_numbers = [
        ("u1", "replaced"),
        ("u1", " e1"),
        ("u2", " "),
        ("u3", "gone"),
        ("u4", "E2"),
    ]
    registry = [
        make_registry_row(n, "User", user_id, employee_no=employee_no)
        for n, (user_id, employee_no) in enumerate(employee_numbers)
    ]
    profiles = [
        make_version("E1", user_status="active"),
        make_version("e1", index=2),
        make_version("e2", index=3),
    ]
    profiles += [make_version("gone", index=4, deleted=True), make_version("", index=5)]
    assert run(
        "driver_hr_reconciliation", fleet_registry=registry, profile_log=profiles
    ) == [
        ("u1", " e1", None, "E1", "active", "ok"),
        ("u2", " ", None, None, None, "no_number"),
        ("u3", "gone", None, None, None, "no_profile"),
        ("u4", "E2", None, "e2", None, "not_active"),
    ]


GRADING_LINES = make_board_lines(
    "grading/a.csv",
    "2024-04-29,a header that looks like a record,L0,1,1,1,1",
    "2024-04-29,Elm,L1,1,100,1,90",
    "2024-04-29,Elm,L1,1,100,1,90",
    '2024-04-29," Elm",L2,1,300,1,70',
    "2024-04-30,Elm,L3,1,,1,10",
    "2024-05-01,Elm,L4,1,0,1,50",
    "2024-04-29,,,1,1,1,",
    "2024-04-29,Elm,L5,1,many,1,1",
)


def test_grading_summary_weights_deduplicated_results_by_bird_count(run):
    assert run("farm_grading_summary", board_lines=GRADING_LINES) == [
        ("Elm", date(2024, 4, 1), 3, 400, 75.0, 10.0),
        ("Elm", date(2024, 5, 1), 1, 0, None, 50.0),
    ]


def test_grading_on_date_preserves_duplicates_and_nulls(run):
    actual = run(
        "grading_on_date",
        board_lines=GRADING_LINES
        + make_board_lines("load/a.csv", "h", "2024-04-29,Oak,L9,1,1,1,1"),
    )
    assert [row[1:] for row in actual] == [
        (" Elm", 70.0),
        ("Elm", 90.0),
        ("Elm", 90.0),
        (None, None),
    ]


def test_load_grading_reconciliation_reports_first_applicable_finding(run):
    load_lines = make_board_lines(
        "load/a.csv",
        "bird_count,load_no,load_no",
        "100,L1,x",
        "299,L2",
        "7,L3",
        "-1,L5",
        "1,",
    )
    ignored_lines = make_board_lines("load/b.CSV", "load_no", "L4")
    assert run(
        "load_grading_reconciliation",
        board_lines=GRADING_LINES + load_lines + ignored_lines,
    ) == [
        ("L1", 1, 2, 100, 100, "repeated"),
        ("L2", 1, 1, 299, 300, "birds_differ"),
        ("L3", 1, 1, 7, None, "ok"),
        ("L4", 0, 1, None, 0, "no_load"),
        ("L5", 1, 0, None, None, "ungraded"),
    ]


def test_latest_sync_keeps_all_rows_tied_at_global_max_timestamp(run):
    status_rows = [
        make_device_status("early", 9),
        make_device_status("a", 9, 2, TUE),
        make_device_status("a", 9, 2, TUE),
        make_device_status(None, None, 3, TUE),
    ]
    actual = run("device_status_latest_sync", device_status=status_rows)
    assert [row[:4] for row in actual] == [
        (9, 2, TUE, "a"),
        (9, 2, TUE, "a"),
        (None, 3, TUE, None),
    ]


def test_overlapping_leaves_count_once_per_employee_and_location(run):
    leave_periods = [
        ("a", MON, TUE),
        ("a", TUE, TUE),
        ("b", TUE, TUE),
        ("b", THU, WED),
        ("left", MON, MON),
    ]
    requests = [
        make_staged_row(
            str(n),
            1,
            n,
            guid=guid,
            approved=True,
            leave_start=start.date(),
            leave_end=end.date(),
        )
        for n, (guid, start, end) in enumerate(leave_periods)
    ]
    staff_locations = [
        ("a", "North"),
        ("a", "North"),
        ("a", ""),
        ("b", None),
        ("left", None),
        (None, None),
    ]
    staff = [
        {
            "row_no": n,
            "id": key,
            "group_name": location,
            "active_employee": key != "left",
        }
        for n, (key, location) in enumerate(staff_locations)
    ]
    assert run("leave_calendar", timeoff_staging=requests, staff_rows=staff) == [
        ("North", MON.date(), 1, 1, 1.0),
        ("North", TUE.date(), 1, 1, 1.0),
        (None, MON.date(), 1, 2, 0.5),
        (None, TUE.date(), 2, 2, 1.0),
    ]
