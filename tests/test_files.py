"""Tests for reading, writing and converting landed files. All corrupt files in these tests are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedyard.sources import inputs
from feedyard.sources.csv_export import parquet_to_csv, refresh_csv_export
from feedyard.sources.csv_files import combine_csv_folder, read_csv_folder, write_csv
from feedyard.sources.csv_records import read_records
from feedyard.sources.json_files import (
    read_entity_feed,
    read_json_pages,
    write_entity_feed,
)
from feedyard.sources.parquet_files import load_by_name, load_new_files
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    parse_timestamp,
    sort_records,
    read_csv_output,
    create_df,
    rows,
    values,
    write_parquet,
)


@pytest.mark.parametrize(
    "local_limit", [32, 0], ids=["probed locally", "probed by executors"]
)
def test_csv_files_are_combined_by_header_name(
    spark, tmp_path, monkeypatch, local_limit
):
    monkeypatch.setattr(inputs, "LOCAL_PROBE_LIMIT", local_limit)
    input_dir = tmp_path / "in"
    (input_dir / "old.csv").mkdir(parents=True)
    (input_dir / "a.csv").write_text(
        '\ufeffid,name\r\n1," A, ""a"" "\r\n2\r\n', encoding="utf-8"
    )
    (input_dir / "b [1].csv").write_text("name,id,z,id\nB,3,z,second,extra\n")
    (input_dir / "header only.csv").write_text("late\n")
    (input_dir / "empty.csv").write_text("")
    for ignored_file in ("old.csv/c.csv", "D.CSV", "e.txt"):
        (input_dir / ignored_file).write_text("id\n9\n")

    combine_csv_folder(spark, str(input_dir), str(tmp_path / "out"), single_file=True)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    assert read_csv_output(tmp_path / "out") == [
        {"id": "1", "name": ' A, "a" ', "z": "", "late": ""},
        {"id": "2", "name": "", "z": "", "late": ""},
        {"id": "3", "name": "B", "z": "z", "late": ""},
    ]


def test_files_are_probed_on_any_hadoop_file_system(
    store, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(inputs, "LOCAL_PROBE_LIMIT", 0)
    set_conf({"fs.viewfs.mounttable.yard.link./in": (tmp_path / "in").as_uri()})
    write_parquet(tmp_path / "in/a.parquet", "ID int", [(1,)])
    write_parquet(tmp_path / "in/_b.parquet", "ID int", [(2,)])
    load_by_name("viewfs://yard/in", store.table("t"), "id long")
    assert rows(store.table("t").read()) == [(1,), (2,)]


def test_edge_case_text_round_trips_through_csv(spark, tmp_path):
    texts_df = create_df(
        spark,
        "n string, text string",
        [(str(n), text) for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
    write_csv(texts_df, str(tmp_path / "out"))
    assert read_csv_output(tmp_path / "out") == sort_records(
        {"n": str(n), "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    )
    round_trip_df = read_csv_folder(spark, str(tmp_path / "out"))
    assert rows(round_trip_df) == sort_records(
        (str(n), text or None) for n, text in enumerate(EDGE_CASE_TEXTS)
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "a.csv").write_text("".join(f"a{n}\n" for n in range(1, 301)))
    (tmp_path / "b.csv").write_text("\nb1\n\nb2")
    expected = [(n, f"a{n}") for n in range(1, 301)] + [(1, "b1"), (2, "b2")]
    with read_records(spark, str(tmp_path)) as lines_df:
        assert rows(lines_df, "line_no", "line_text") == sort_records(expected)


def test_parquet_files_with_schema_drift_load_by_column_name(store, tmp_path):
    write_parquet(
        tmp_path / "in/a.parquet",
        "DAY date, ID int, extra string",
        [(date(2024, 4, 1), 1, "x")],
    )
    write_parquet(
        tmp_path / "in/deeper/b.parquet",
        "id long, day string, note string",
        [(2, "2024-04-02", "n")],
    )
    table = store.table("t")
    load_by_name(str(tmp_path / "in"), table, "id long, day date, note string")
    load_by_name(str(tmp_path / "in/a.parquet"), table)
    assert rows(table.read()) == [
        (1, date(2024, 4, 1), None),
        (1, date(2024, 4, 1), None),
        (2, date(2024, 4, 2), "n"),
    ]

    (tmp_path / "in/broken.parquet").write_text("not Parquet")
    with pytest.raises(OSError, match="broken.parquet"):
        load_by_name(str(tmp_path / "in"), table)


def test_new_files_are_loaded_exactly_once(store, tmp_path, caplog):
    table = store.table("t")
    for file_no in (1, 1, 2):
        write_parquet(tmp_path / f"in/_{file_no}.parquet", "id long", [(file_no,)])
        load_new_files(str(tmp_path / "in"), table, "id long")
    assert values(table.read(), "id") == [1, 2]
    assert "executors could not" not in caplog.text


def test_corrupt_parquet_input_does_not_block_other_conversions(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "new/out"
    records_by_file = {
        "a b+c": [(1,)],
        "set.parquet/1": [(2,)],
        "set.parquet/2": [(3,)],
        "none": [],
        "torn": [(4,)],
    }
    for name, records in records_by_file.items():
        write_parquet(input_dir / f"{name}.parquet", "id long", records)
    timestamp = parse_timestamp("2024-03-31 02:30:00.000001")
    write_parquet(
        input_dir / "nested.parquet",
        "tags array<int>, time timestamp_ntz",
        [([1], timestamp)],
    )
    (input_dir / "broken.parquet").write_text("not Parquet")
    original_bytes = (input_dir / "torn.parquet").read_bytes()
    (input_dir / "torn.parquet").write_bytes(
        original_bytes[:4] + b"\xff" * 30 + original_bytes[34:]
    )

    status_rows = rows(parquet_to_csv(spark, str(input_dir), str(output_dir)))
    assert {
        name for name, converted, error in status_rows if error and not converted
    } == {"broken", "torn"}
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "a b+c.csv",
        "nested.csv",
        "none.csv",
        "set.csv",
    ]
    assert read_csv_output(output_dir / "a b+c.csv") == [{"id": "1"}]
    assert read_csv_output(output_dir / "set.csv") == [{"id": "2"}, {"id": "3"}]
    assert read_csv_output(output_dir / "nested.csv") == [
        {"tags": "[1]", "time": "2024-03-31T02:30:00.000001"}
    ]
    assert [
        part_file.read_text() for part_file in (output_dir / "none.csv").glob("*.csv")
    ] == ["id\n"]


def test_export_rerun_replaces_own_outputs_and_preserves_other_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    combined_dir = tmp_path / "all"
    for name in ("_hidden", "gone", "spoilt"):
        write_parquet(input_dir / f"{name}.parquet", "id long", [(1,)])
    refresh_csv_export(spark, str(input_dir), str(output_dir), str(combined_dir))

    write_parquet(
        input_dir / "_hidden.parquet", "id long, base_name string", [(2, "a\nb")]
    )
    write_parquet(input_dir / "taken.parquet", "id long", [(3,)])
    (input_dir / "gone.parquet").unlink()
    (input_dir / "spoilt.parquet").write_text("not Parquet")
    (output_dir / "notes.txt").write_text("mine")
    (output_dir / "taken.csv").write_text("id\n4\n")
    for _ in range(2):
        status_rows = rows(
            refresh_csv_export(
                spark, str(input_dir), str(output_dir), str(combined_dir)
            )
        )
        assert [(name, state, bool(error)) for name, state, error in status_rows] == [
            ("_hidden", "converted", False),
            ("gone", "no_input", False),
            ("spoilt", "failed", True),
            ("taken", "failed", True),
        ]
        actual = [
            (record["base_name"], record["id"], record["base_name_"])
            for record in read_csv_output(combined_dir)
        ]
        assert actual == [
            ("_hidden", "2", "a\nb"),
            ("gone", "1", ""),
            ("spoilt", "1", ""),
            ("taken", "4", ""),
        ]
    assert (output_dir / "notes.txt").read_text() == "mine"
    assert len(list((output_dir / "_replaced/_hidden.csv").iterdir())) == 2


def test_hidden_csv_files_and_whitespace_or_header_like_rows_are_preserved(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for name, text in {
        "a.csv": "id\n \n\nid\n",
        "_b.csv": "id\nb\n",
        ".c.csv": "\nid\nc",
        "_SUCCESS": "",
    }.items():
        (tmp_path / "in" / name).write_text(text)
    for _ in range(2):
        combine_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert values(read_csv_folder(spark, str(tmp_path / "out")), "id") == [
            " ",
            "b",
            "c",
            "id",
        ]


def test_json_pages_support_multiline_and_missing_record_arrays(spark, tmp_path):
    pages = [
        {"page_id": 1, "people": [{"id": "é"}, {"id": ""}]},
        {"page_id": 2},
        {"page_id": 3, "people": [{"id": "z"}]},
    ]
    for page in pages:
        (tmp_path / f"{page['page_id']}.json").write_text(json.dumps(page, indent=2))
    schema = "page_id long, people array<struct<id string>>"
    records_df = read_json_pages(
        spark, str(tmp_path), schema, ["people"], multiline=True
    )
    assert rows(records_df, "page_id", "entry_no", "people.id") == [
        (1, 1, "é"),
        (1, 2, ""),
        (3, 1, "z"),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_json_pages(spark, str(tmp_path), schema, ["people"]).collect()


def test_refs_are_written_as_json_values_and_read_back_as_strings(spark, tmp_path):
    schema = "n int, driver string, time timestamp_ntz"
    timestamp = parse_timestamp("2024-03-31 02:30:00.000001")
    logs_df = create_df(
        spark,
        schema,
        [
            (1, '{ "id": "b1" }', timestamp),
            (2, '"b1"', None),
            (3, "{", None),
            (4, None, None),
        ],
    )
    write_entity_feed(logs_df.coalesce(1), str(tmp_path), "Log")
    (part_file,) = (tmp_path / "Log").glob("*.json")
    written_records = [json.loads(line) for line in part_file.read_text().splitlines()]
    assert [record.get("driver") for record in written_records] == [
        {"id": "b1"},
        "b1",
        None,
        None,
    ]
    result_df = read_entity_feed(
        spark, str(tmp_path), "Log", schema, where=F.col("n") < 4
    )
    assert rows(result_df) == [
        (1, '{"id":"b1"}', timestamp),
        (2, '"b1"', None),
        (3, None, None),
    ]


def test_refs_allow_duplicate_json_keys_but_malformed_record_fails_read(
    spark, tmp_path
):
    duplicate_key_ref = '{"id":"b2","k":1,"k":1}'
    nested_ref = '{"x":{"k":1,"k":2},"id":"b3"}'
    lines = [
        f'{{"id":"a","driver":{duplicate_key_ref},"device":"b1"}}',
        f'{{"id":"b","device":{nested_ref}}}',
        '{"id":"c","driver":"7"}',
    ]
    schema = "id string, driver string, device string"
    (tmp_path / "Log").write_text("\n".join(lines))
    result_df = read_entity_feed(spark, str(tmp_path), "Log", schema)
    assert rows(result_df) == [
        ("a", duplicate_key_ref, '"b1"'),
        ("b", None, nested_ref),
        ("c", '"7"', None),
    ]

    # This record is intentionally truncated.
    (tmp_path / "Cut").write_text(lines[0][:-3])
    for predicate in (None, "id = 'z'"):
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            read_entity_feed(spark, str(tmp_path), "Cut", schema, predicate).collect()
