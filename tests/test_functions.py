"""Tests for column expressions, validated against Python's standard parsers and formatters."""

import csv
import io
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.functions.json_text import (
    get_typed_field,
    parse_json_variant,
    get_ref_type,
    extract_ref_id,
)
from feedyard.functions.text import split_csv_fields, csv_value, match_key, parse_strict
from feedyard.functions.times import (
    truncate_to_hour,
    format_iso_timestamp,
    format_local_time,
    parse_report_time,
)
from tests.support import parse_timestamp, create_df, rows


def evaluate(spark, type_name, inputs, expression):
    input_df = create_df(spark, f"value {type_name}", [(value,) for value in inputs])
    return dict(
        rows(input_df.select("value", expression(F.col("value")).alias("result")))
    )


def test_extract_ref_id_returns_top_level_id_or_string_value(spark):
    invalid_refs = [
        '{"id":"b1"',
        '{"id":"b1"} x',
        '"b1"]',
        '"a","b"',
        '["b1"]',
        "7",
        "null",
        "",
        None,
    ]
    expected = {
        '{"id":"b1"}': ["object", "b1"],
        ' {"groups": [{"id": "all"}], "id": "b\\u0031"}\n': ["object", "b1"],
        '{"owner": {"id": "b1"}}': ["object", None],
        "{}": ["object", None],
        '{"id":"b2","k":1,"k":1}': ["object", "b2"],
        '{"id":"b2","id":"b3","k":{"a":1,"a":2}}': ["object", "b3"],
        '{"id":"b2","k":1,"k":1}}': [None, None],
        "{'id':'b2'}": [None, None],
        '"b1"': ["string", "b1"],
        '"{\\"id\\":\\"b1\\"}"': ["string", '{"id":"b1"}'],
        **dict.fromkeys(invalid_refs, [None, None]),
    }
    assert (
        evaluate(
            spark,
            "string",
            expected,
            lambda ref: F.array(get_ref_type(ref), extract_ref_id(ref)),
        )
        == expected
    )


def test_get_typed_field_returns_null_on_type_mismatch(spark):
    expected = {
        '{"n": 7}': 7,
        '{"n": 7.0}': None,
        '{"n": "7"}': None,
        '{"N": 7}': None,
        f'{{"n": {2**63}}}': None,
    }
    expected |= {
        text.replace("{", '{"x": 1, "x": 2, '): value
        for text, value in expected.items()
    }
    actual = evaluate(
        spark,
        "string",
        expected,
        lambda text: get_typed_field(parse_json_variant(text, ["n"]), "n", "bigint"),
    )
    assert actual == expected


def test_match_key_trims_spaces_and_lowercases_only_ascii(spark):
    expected = {" Ab ": "ab", "\tÄB": "\tÄb", "  ": None, None: None}
    assert evaluate(spark, "string", expected, match_key) == expected


@pytest.mark.parametrize(
    ("type_name", "good", "bad"),
    [
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-09\n", "0000-01-01"],
        ),
        (
            "int",
            {"0412": 412, "999999999": 999999999},
            ["1234567890", "-1", " 1", "1.0"],
        ),
        ("double", {"12": 12.0, "0.50": 0.5}, ["1.", ".5", "1e3", "NaN"]),
    ],
)
def test_parse_strict_accepts_only_expected_format(spark, type_name, good, bad):
    expected = good | dict.fromkeys(bad)
    assert (
        evaluate(spark, "string", expected, lambda text: parse_strict(text, type_name))
        == expected
    )


@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=4), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
@example([['long "' * 20_000, "end"]])
def test_split_csv_fields_round_trips_csv_writer_output(spark, records):
    expected = {}
    for fields in records:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = [field or None for field in fields]
    assert (
        evaluate(
            spark,
            "string",
            expected,
            lambda line: F.transform(split_csv_fields(line), csv_value),
        )
        == expected
    )


def test_parse_report_time_uses_12_hour_format(spark):
    invalid = [
        "2024-06-03 13:05 PM",
        "2024-06-03 0:05 AM",
        "2024-02-30 1:05 AM",
        "2024-06-03 1:05AM",
        "n/a",
        None,
    ]
    expected = {
        "2024-6-3 9:05 am": parse_timestamp("2024-06-03 09:05"),
        "2024-06-03 12:05 AM": parse_timestamp("2024-06-03 00:05"),
        "2024-06-03\t12:5  Pm": parse_timestamp("2024-06-03 12:05"),
        "2024-03-31 02:30 AM": parse_timestamp("2024-03-31 02:30"),
        "2024-06-03 11:59 PM": parse_timestamp("2024-06-03 23:59"),
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, "string", expected, parse_report_time) == expected


@given(
    st.lists(
        st.datetimes(datetime(1950, 1, 1), datetime(2035, 1, 1)),
        min_size=20,
        max_size=40,
    )
)
@example(
    [
        parse_timestamp("2024-11-03 05:30"),
        parse_timestamp("2024-11-03 06:30"),
        parse_timestamp("2024-03-10 07:00"),
        parse_timestamp("2024-03-31 02:30:00.120"),
    ]
)
def test_timestamp_formatting_matches_python(spark, timestamps):
    time_zone = "America/Toronto"
    expected = {
        timestamp: [
            timestamp.replace(tzinfo=UTC)
            .astimezone(ZoneInfo(time_zone))
            .strftime("%Y-%m-%d %I:%M:%S %p"),
            timestamp.isoformat(),
            timestamp.strftime("%Y-%m-%dT%H:00:00"),
        ]
        for timestamp in timestamps
    }

    def format_timestamps(column):
        return F.array(
            format_local_time(column, time_zone),
            format_iso_timestamp(column),
            format_iso_timestamp(truncate_to_hour(column)),
        )

    assert evaluate(spark, "timestamp_ntz", timestamps, format_timestamps) == expected
