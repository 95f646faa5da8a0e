"""Tests for reshaping, filtering, casting and validating rows."""

from datetime import UTC, date, timedelta

import pytest

from feedyard.operators.columns import (
    add_null_columns,
    conform_to_schema,
    cast_columns,
    find_cast_failures,
)
from feedyard.operators.filters import filter_known_refs, filter_lookback_window
from feedyard.operators.reports import find_incomplete_reports, report_to_rows
from feedyard.operators.reshape import (
    collect_numbered_columns,
    temporals_to_iso,
    union_by_name,
    with_record_key,
)
from feedyard.operators.stats import count_rows_per_day
from feedyard.operators.validate import with_reject_reason
from feedyard.sources.feeds import API_PAGES_SCHEMA
from tests.support import parse_timestamp, create_df, make_report_page, rows, values


def test_timestamps_convert_to_iso_strings_at_any_depth(spark):
    schema = "`a.b` timestamp, day date, nested map<string, array<struct<at timestamp_ntz, n int>>>"
    nested = [
        ("x", [{"at": parse_timestamp("2024-11-03 00:00:00.120"), "n": 1}, None]),
        ("y", None),
    ]
    df = create_df(
        spark,
        schema,
        [
            (
                parse_timestamp("2024-11-03").replace(tzinfo=UTC),
                date(2024, 11, 3),
                nested,
            ),
            (None, None, None),
        ],
    )
    expected_nested = [
        ("x", [{"at": "2024-11-03T00:00:00.120000", "n": 1}, None]),
        ("y", None),
    ]
    assert rows(temporals_to_iso(df)) == [
        ("2024-11-03T00:00:00+00:00", date(2024, 11, 3), expected_nested),
        (None, None, None),
    ]


def test_union_by_name_fills_missing_columns_and_casts_conflicting_types_to_string(
    spark,
):
    first_df = create_df(spark, "n int, code int", [(1, 7)])
    second_df = create_df(spark, "code string, n double, z int", [("7A", 1.5, 0)])
    assert rows(union_by_name([first_df, second_df])) == [
        (1.0, "7", None),
        (1.5, "7A", 0),
    ]


def test_record_key_renders_nulls_as_none(spark):
    df = create_df(spark, "a string, b string, c date", [("g", None, date(2024, 2, 1))])
    assert values(with_record_key(df, df.columns), "record_id") == [
        "g | None | 2024-02-01"
    ]


def test_collect_numbered_columns_skips_empty_entries(spark):
    schema = ", ".join(
        f"who_{index} string, how_{index} array<string>" for index in (1, 2, 3)
    )
    df = create_df(
        spark, schema, [("Ann", ["Child", None, "Heir"], "", ["Spouse"], "Bo", None)]
    )
    result_df = collect_numbered_columns(
        df, 3, {"person": "who_{}", "type": "how_{}"}, "family"
    )
    assert values(result_df, "family") == [
        [{"person": "Ann", "type": "Child,Heir"}, {"person": "Bo", "type": ""}]
    ]


def test_report_to_rows_maps_cells_to_columns_using_per_report_labels(spark):
    pages_df = create_df(
        spark,
        API_PAGES_SCHEMA,
        [
            make_report_page(
                1,
                ["Days Off", "A", "Days Off"],
                [["x", "1", "2", "extra"], ["x", "3"], None],
            ),
            make_report_page(2, ["days off", None, "Row No"], [["4", "unnamed", "5"]]),
            {"page_id": 3},
        ],
    )
    result_df = report_to_rows(pages_df)
    assert result_df.columns == [
        "page_id",
        "report_no",
        "row_no",
        "a",
        "days_off",
        "row_no_",
        "days_off_",
    ]
    assert rows(result_df) == [
        (1, 1, 1, "1", "2", None, None),
        (1, 1, 2, "3", None, None, None),
        (1, 1, 3, None, None, None, None),
        (2, 1, 1, None, None, "5", "4"),
    ]
    mapped_df = report_to_rows(pages_df, {"A": "a"}, required=["A"], others="others")
    assert rows(mapped_df, "a", "others") == [
        ("1", [("Days Off", "2")]),
        ("3", [("Days Off", None)]),
        (None, [("Days Off", None)]),
    ]
    assert rows(
        find_incomplete_reports(pages_df, ["A"]),
        "page_id",
        "missing_labels",
        "row_count",
    ) == [(2, ["A"], 1)]


def test_lookback_window_bounds_are_inclusive(spark):
    now = parse_timestamp("2024-11-04")
    hour_offsets = [-5, -4, 0, 1]
    df = create_df(
        spark,
        "hours int, time timestamp_ntz",
        [*[(n, now + timedelta(hours=n)) for n in hour_offsets], (9, None)],
    )
    assert values(
        filter_lookback_window(df, "time", now, timedelta(hours=4)), "hours"
    ) == [-4, 0]
    assert values(
        filter_lookback_window(df, "time", now, timedelta(hours=4), bounded=False),
        "hours",
    ) == [-4, 0, 1]


def test_filter_known_refs_keeps_only_json_objects_without_sentinel_id(spark):
    refs_df = create_df(
        spark,
        "ref string",
        [('{"id":"u1"}',), ("{}",), ('"u1"',), ('{"id":"Nobody"}',), (None,)],
    )
    assert values(filter_known_refs(refs_df, "ref", "Nobody"), "ref") == [
        '{"id":"u1"}',
        "{}",
    ]


def test_daily_counts_sort_newest_first_and_report_zero_for_null_dates(spark):
    first_day = date(2024, 4, 1)
    second_day = date(2024, 4, 2)
    df = create_df(
        spark, "day date", [(first_day,), (None,), (second_day,), (first_day,)]
    )
    assert count_rows_per_day(df, "day").collect() == [
        (second_day, 1),
        (first_day, 2),
        (None, 0),
    ]


def test_conform_to_schema_matches_names_case_insensitively(spark):
    drifted_df = create_df(
        spark, "extra int, DAY string, N int", [(0, "2024-04-01", 5)]
    )
    assert rows(conform_to_schema(drifted_df, "n long, day date, absent string")) == [
        (5, date(2024, 4, 1), None)
    ]


def test_cast_column_moves_to_end_and_cast_failures_are_reported(spark):
    df = create_df(
        spark,
        "day string, n int",
        [("2024-04-01", 1), ("2024-4-1", 2), ("2024-4-1", 3), (None, 4)],
    )
    target_types = {"day": "date"}
    assert rows(cast_columns(df, target_types, strict=False)) == [
        (1, date(2024, 4, 1)),
        (2, None),
        (3, None),
        (4, None),
    ]
    assert rows(find_cast_failures(df, target_types)) == [("day", "2024-4-1", 2)]
    with pytest.raises(Exception, match="day holds a value that is no date: 2024-4-1"):
        cast_columns(df, target_types).collect()


def test_add_null_columns_rejects_existing_column(spark):
    with pytest.raises(ValueError, match="already has"):
        add_null_columns(create_df(spark, "flag boolean", []), {"FLAG": "boolean"})


def test_duplicate_key_check_ignores_rejected_rows(spark):
    records = [
        (1, "a", "long"),
        (2, "a", "😀😀😀"),
        (3, "a", "ok"),
        (4, None, "ok"),
        (5, "b", None),
    ]
    validated_df = with_reject_reason(
        create_df(spark, "n int, id string, name string", records),
        "id",
        "n",
        3,
        required=["name"],
    )
    expected = [
        (1, "too_long"),
        (2, None),
        (3, "duplicate_id"),
        (4, "missing_value"),
        (5, "missing_value"),
    ]
    assert rows(validated_df, "n", "reject_reason") == expected
