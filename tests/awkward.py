"""Sample feeds extended with edge-case rows. All added values are synthetic test data."""

import random
from datetime import datetime
from pathlib import Path

from feedyard.sources.feeds import SCHEMAS
from tests.support import read_feed_records, write_feeds

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'say "hi", then',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "back\\slash\\",
    "NULL",
    "İß😀",
    "#x",
]
EDGE_CASE_REFS = [
    ' { "x": {"id": "b2"}, "id": "b1" } ',
    '{"x": {"id": "b2"}}',
    '{"id": null}',
    '{"id":"b\\u0031"}',
    '{"id":""}',
    '{"ID":"b1"}',
    '{"id":"b1"',
    '{"id":"b1"} x',
    '{"id":"b1"}]',
    '"{\\"id\\":\\"b1\\"}"',
    ' "b1"',
    '["b1"]',
    "b1",
    "null",
    "7",
    "",
]
EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2024-03-31 02:30:00",
        "2024-10-21 00:00:00",
        "2024-10-31 00:00:00",
        "2024-11-03 04:00:00",
        "2024-11-03 05:30:00.000001",
        "2024-11-03 06:30:00.120",
        "2024-11-03 20:00:00",
        "2024-11-04 00:00:00",
        "2024-11-04 00:00:00.5",
    )
]
EDGE_CASE_CELLS = [
    "2024-10-25 12:00 AM",
    "2024-10-25 12:00 pm",
    "2024-11-1 \t9:5  aM",
    "2024-3-31 2:30 AM",
    "2024-02-30 01:00 AM",
    "2024-11-01 00:30 AM",
    "2024-11-01 13:05 PM",
    "2024-11-01 01:60 PM",
    "2024-11-01 01:05 PM\n",
    " 2024-11-01 01:05 PM",
    "2024-11-1",
    "2024-11-01 ",
    "2023-02-29",
    "",
]
EDGE_CASE_JSON = [
    '{"id": 7.0, "body_subtype": 5, "transmission_type": "\\u00e9", "has_mods_containers": true}',
    '{"id": "7", "body_subtype": {"a": 1}, "has_mods_containers": 1}',
    '{"id": -9223372036854775807, "body_subtype": ""} ',
    '{"id": 1, "body_subtype": "x"}}',
    '[{"id": 1, "body_subtype": "x", "person": "A", "type": 5}, {}]',
    '[{"person": "A"}, null]',
    '[{"person": "A"}] x',
    "[[]]",
    " [ ] ",
    "null",
    '"[]"',
]
EDGE_CASE_CSV_LINES = [
    "2024-04-29,,,,,,",
    '"2024-04-29"," A ""b"", c ","",007,"000000012",0,100',
    "2024-04-29,F,L1,1,1234567890,1,1.5",
    "2024-04-29,F,L1,1,1,1,1.",
    "2024-4-29,F,L1,1,1,1,1.5",
    "2024-04-31,F,L1,1,1,1,1.5",
    "2024-06-02,F,L1,1,999999999,999999999,1.5",
    "2024-04-29,F,L1,1, 1,1,1.5",
    "2024-04-29,F\\,L1,1,1,1,1.5,",
    "#only",
]
EDGE_CASES_BY_FIELD = {
    "driver": EDGE_CASE_REFS + EDGE_CASE_JSON,
    "device": EDGE_CASE_REFS,
    "specs": EDGE_CASE_JSON,
    "custom_fields": EDGE_CASE_JSON,
    "family_info": EDGE_CASE_JSON,
    "content": EDGE_CASE_CELLS,
    "dob": EDGE_CASE_CELLS,
    "date_submitted": ["2024-01-01", "2023-12-31 11:59 PM", "n/a"],
}

# Per feed: the column that gets a unique value in each added row, and the non-nullable columns.
FEED_RULES = {
    "duty_logs": ("log_version", {"id", "_synced"}),
    "fleet_events": ("_synced", {"id", "entity"}),
    "fleet_registry": ("record_no", {"id", "entity"}),
    "device_status": ("_index", {"_synced"}),
    "vehicles": ("id", set()),
    "api_pages": (
        "page_id",
        {"endpoint", "fetched_at", "id", "resource_name", "columns"},
    ),
    "timeoff_staging": ("_index", {"_synced", "feed", "record_id"}),
    "profile_log": ("_index", {"_synced"}),
    "group_log": ("_index", {"_synced", "id"}),
    "profile_groups": ("_synced", set()),
    "staff_rows": ("row_no", set()),
    "board_lines": ("line_no", {"file_path", "line_text", "landed_at"}),
    "typed_contacts": ("contact_no", {"resource_name"}),
}
FEEDS_WITH_DUPLICATES = (
    "duty_logs",
    "fleet_events",
    "device_status",
    "timeoff_staging",
    "profile_log",
    "group_log",
)


def write_edge_case_feeds(source_dir: str, output_dir: Path, seed: int = 0) -> str:
    """Write the feeds in ``source_dir``, each extended by a third with fuzzed copies of its rows."""
    rng = random.Random(seed)
    feeds = {feed: read_feed_records(source_dir, feed) for feed in SCHEMAS}
    for feed, (unique_column, non_null_fields) in FEED_RULES.items():
        fuzzed_rows = []
        for index, row in enumerate(
            rng.choices(feeds[feed], k=len(feeds[feed]) // 3), 1
        ):
            fuzzed_rows.append(
                _fuzz_value(row, "", non_null_fields, rng)
                | {unique_column: _make_unique_value(row[unique_column], index)}
            )
        feeds[feed] += fuzzed_rows + (
            fuzzed_rows[::5] if feed in FEEDS_WITH_DUPLICATES else []
        )
        if feed == "board_lines":
            for line in fuzzed_rows[::3]:
                line["line_text"] = rng.choice(EDGE_CASE_CSV_LINES)
        if feed in ("duty_logs", "fleet_events"):
            for record in (
                row for row in fuzzed_rows if row["driver"] in EDGE_CASE_JSON
            ):
                record["driver"] = None

    feeds["timeoff_staging"].append(
        feeds["timeoff_staging"][0] | {"feed": "ad hoc", "_batch": 1}
    )
    landed_at = feeds["board_lines"][0]["landed_at"]
    feeds["board_lines"] += [
        ("load/no_header.csv", 2, "L1,2024-04-29", landed_at),
        (
            "load/odd [1].csv",
            1,
            '"load_no",Notes,,load_no,notes,processing_date',
            landed_at,
        ),
        (
            "load/odd [1].csv",
            2,
            "first,upper,unnamed,second,lower,2024-04-29,extra",
            landed_at,
        ),
    ]
    return write_feeds(output_dir, **feeds)


def _make_unique_value(value: int | str | datetime, index: int) -> int | str | datetime:
    if isinstance(value, datetime):
        return value.replace(microsecond=index)
    return f"{value}{index:x}" if isinstance(value, str) else 10**12 + index


def _fuzz_value(
    value: object, field_name: str, non_null_fields: set[str], rng: random.Random
) -> object:
    """Recursively replace random fields with nulls or edge-case values."""
    if isinstance(value, dict):
        return {
            key: (
                item
                if key in non_null_fields
                else (
                    None
                    if rng.random() < 0.1
                    else _fuzz_value(item, key, non_null_fields, rng)
                )
            )
            for key, item in value.items()
        }
    if isinstance(value, list):
        return [_fuzz_value(item, field_name, non_null_fields, rng) for item in value]
    if isinstance(value, str) and rng.random() < (
        0.3 if field_name in EDGE_CASES_BY_FIELD else 0.1
    ):
        return rng.choice(EDGE_CASES_BY_FIELD.get(field_name, EDGE_CASE_TEXTS))
    if isinstance(value, datetime) and rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    return value
