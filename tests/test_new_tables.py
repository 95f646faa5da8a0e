"""Tests for creating tables from files with schema inference. All corrupt files are synthetic."""

from datetime import UTC, date
from decimal import Decimal
from itertools import permutations

import pytest

from feedyard.operators.columns import to_struct_type
from feedyard.operators.inference import DEFAULT_CANDIDATE_TYPES, with_inferred_types
from feedyard.operators.schemas import merge_schemas
from feedyard.sources.csv_export import parquet_to_csv
from feedyard.sources.csv_files import read_csv_folder
from feedyard.sources.new_tables import table_from_csv_folder, table_from_parquet_folder
from feedyard.sources.parquet_files import read_dataset
from tests.support import (
    parse_timestamp,
    sort_records,
    read_csv_output,
    create_df,
    rows,
    write_parquet,
)

MAX_BIGINT = 2**63 - 1

# Each case is (two raw strings in a column, expected inferred type, expected parsed values).
TYPE_INFERENCE_CASES = [
    (("+5", "-007"), "bigint", (5, -7)),
    ((str(MAX_BIGINT), "N/A"), "bigint", (MAX_BIGINT, None)),
    ((str(MAX_BIGINT + 1), "1"), "double", (2.0**63, 1.0)),
    ((".5", "-2.E+3"), "double", (0.5, -2000.0)),
    (("TRUE", "fAlse"), "boolean", (True, False)),
    (("nan", None), "string", (None, None)),
    *[
        (("1", text), "string", ("1", text))
        for text in ("true", " 2", "2\n", "1,000", "2f", "0x1", "Infinity", "٣", "na")
    ],
    (("yes", "true"), "string", ("yes", "true")),
    (("2024-04-01", "None"), "string", ("2024-04-01", None)),
]


def test_infers_first_type_that_fits_all_values(spark):
    raw_values, expected_types, expected_values = zip(
        *TYPE_INFERENCE_CASES, strict=True
    )
    schema = ", ".join(f"`a.{n}` string" for n in range(len(raw_values)))
    typed_df = with_inferred_types(
        create_df(spark, schema, zip(*raw_values, strict=True))
    )
    assert tuple(dtype for _, dtype in typed_df.dtypes) == expected_types
    assert rows(typed_df) == sort_records(zip(*expected_values, strict=True))


def test_infers_dates_and_timestamps_when_requested(spark):
    records = [
        ("2024-02-29", "2024-03-31 02:30", "2024-02-29"),
        (None, "2024-04-01", "2023-02-29"),
    ]
    candidate_types = [*DEFAULT_CANDIDATE_TYPES, "date", "timestamp_ntz"]
    assert rows(
        with_inferred_types(
            create_df(spark, "a string, b string, c string", records), candidate_types
        )
    ) == [
        (None, parse_timestamp("2024-04-01"), "2023-02-29"),
        (date(2024, 2, 29), parse_timestamp("2024-03-31 02:30"), "2024-02-29"),
    ]


def test_last_row_of_last_file_widens_inferred_type(spark, store, tmp_path):
    folder = tmp_path / "in"
    table = store.table("loads")
    folder.mkdir()
    (folder / "a.csv").write_text(
        "tractor,weight,birds\n" + f"0412,0,{MAX_BIGINT}\n" * 20_000
    )
    assert read_csv_folder(spark, str(folder), infer_types=True).first() == (
        412,
        0,
        MAX_BIGINT,
    )
    table_from_csv_folder(str(folder), table)

    (folder / "y.csv").write_text("Birds\n")
    (folder / "z.csv").write_text("weight,tractor\n-0.0,NULL\n2.50,412\n2.5,412A\n")
    assert rows(table_from_csv_folder(str(folder), table)) == [
        ("Birds", "string", 20_003, 20_003, 0, None),
        ("birds", "bigint", 20_003, 3, 1, float(20_000 * MAX_BIGINT)),
        ("tractor", "string", 20_003, 1, 3, None),
        ("weight", "double", 20_003, 0, 2, 5.0),
    ]
    assert table.read().where("tractor = '0412'").count() == 20_000


def test_header_only_csv_creates_empty_table_with_string_columns(store, tmp_path):
    (tmp_path / "a.csv").write_text("a,,b\n")
    profile_df = table_from_csv_folder(str(tmp_path), store.table("t"))
    assert rows(profile_df) == [(name, "string", 0, 0, 0, None) for name in "ab"]


@pytest.mark.parametrize(
    ("types", "united"),
    [
        (["tinyint", "bigint", "int"], "bigint"),
        (["bigint", "float"], "double"),
        (["int", "decimal(5,2)"], "decimal(12,2)"),
        (["decimal(38,0)", "bigint", "void"], "decimal(38,0)"),
        (["date", "timestamp"], "timestamp_ntz"),
        (["int", "boolean", "string"], "string"),
        (
            ["array<struct<a:int>>", "array<struct<B:date,A:double>>"],
            "array<struct<b:date,a:double>>",
        ),
        (["map<int,int>", "map<bigint,string>"], "map<bigint,string>"),
        (["int", "boolean"], None),
        (["binary", "string"], None),
        (["array<int>", "string"], None),
        (["decimal(38,0)", "decimal(2,1)"], None),
    ],
)
def test_type_widening_is_order_independent(spark, types, united):
    for schemas in permutations(to_struct_type(f"X {dtype}") for dtype in types):
        if united:
            assert (
                merge_schemas(schemas, lower_case=True).simpleString()
                == f"struct<x:{united}>"
            )
        else:
            with pytest.raises(ValueError, match="no type holds x"):
                merge_schemas(schemas)


def test_read_dataset_merges_nested_fields_by_name_and_keeps_partition_columns(
    spark, tmp_path
):
    timestamp = parse_timestamp("2024-10-27 01:30")
    first_rows = [
        (
            {"id": 1, "tags": [{"k": "a"}]},
            timestamp.replace(tzinfo=UTC),
            Decimal("1.50"),
        )
    ]
    schema = (
        "Unit struct<id int, tags array<struct<k string>>>, t timestamp, n decimal(3,2)"
    )
    write_parquet(tmp_path / "a.parquet", schema, first_rows)
    second_rows = [
        ({"TAGS": [{"v": 2, "K": "b"}, None], "ID": "x"}, timestamp, 7),
        (None, None, None),
    ]
    schema = "unit struct<TAGS array<struct<v int, K string>>, ID string>, t timestamp_ntz, n int"
    write_parquet(tmp_path / "Site=a%2Fb+c/b.parquet", schema, second_rows)
    result_df = read_dataset(spark, str(tmp_path), lower_case=True)
    assert rows(result_df, "unit.id", "unit.tags", "t", "n", "site") == [
        ("1", [{"v": None, "k": "a"}], timestamp, Decimal("1.50"), None),
        ("x", [{"v": 2, "k": "b"}, None], timestamp, Decimal("7.00"), "a/b+c"),
        (None, None, None, None, "a/b+c"),
    ]
    assert result_df.where("unit IS NULL").count() == 1


def test_table_and_export_include_columns_from_all_part_files(store, tmp_path):
    write_parquet(tmp_path / "in/a.parquet", "ID int, CODE int", [(1, 5)])
    write_parquet(
        tmp_path / "in/deeper/_b.parquet",
        "id long, code string, late boolean",
        [(2, "x", True)],
    )
    write_parquet(tmp_path / "in/c.parquet", "remark string", [])
    table = store.table("t")
    table_from_parquet_folder(str(tmp_path / "in"), table, str(tmp_path / "export"))
    assert (
        table.read().schema.simpleString()
        == "struct<id:bigint,code:string,late:boolean,remark:string>"
    )
    assert rows(table.read()) == [(1, "5", None, None), (2, "x", True, None)]
    assert read_csv_output(tmp_path / "export") == [
        {"id": "1", "code": "5", "late": "", "remark": ""},
        {"id": "2", "code": "x", "late": "true", "remark": ""},
    ]
    with pytest.raises(FileExistsError):
        table_from_parquet_folder(str(tmp_path / "in"), table)


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ("unreadable", "cannot read"),
        ("torn", "FAILED_READ_FILE"),
        ("clashing", "no type holds id"),
    ],
)
def test_invalid_part_file_leaves_no_table_or_export(
    spark, store, tmp_path, fault, message
):
    folder = tmp_path / "in/set.parquet"
    bad_file = tmp_path / "in/set.parquet/z.parquet"
    write_parquet(folder / "a.parquet", "id long", [(1,)])
    write_parquet(
        bad_file,
        *(("id array<int>", [([2],)]) if fault == "clashing" else ("id long", [(2,)])),
    )
    valid_bytes = bad_file.read_bytes()
    bad_file.write_bytes(
        {
            "unreadable": b"not Parquet",
            "torn": valid_bytes[:4] + b"\xff" * 30 + valid_bytes[34:],
        }.get(fault, valid_bytes)
    )
    with pytest.raises(Exception, match=message):
        table_from_parquet_folder(
            str(folder), store.table("t"), str(tmp_path / "export")
        )
    assert not store.table("t").exists() and not (tmp_path / "export").exists()
    assert rows(
        parquet_to_csv(spark, str(folder.parent), str(tmp_path / "out")), "converted"
    ) == [(False,)]


def test_parquet_to_csv_merges_schemas_per_dataset(spark, tmp_path):
    for name in ("drifted.parquet/a", "plain.parquet/a", "dated.parquet/day=1/a"):
        write_parquet(tmp_path / f"in/{name}.parquet", "Id int", [(1,)])
    write_parquet(
        tmp_path / "in/drifted.parquet/b.parquet",
        "Id double, late string",
        [(2.5, "x")],
    )
    assert (
        rows(
            parquet_to_csv(spark, str(tmp_path / "in"), str(tmp_path / "out")),
            "converted",
        )
        == [(True,)] * 3
    )
    assert read_csv_output(tmp_path / "out/drifted.csv") == [
        {"Id": "1.0", "late": ""},
        {"Id": "2.5", "late": "x"},
    ]
    assert read_csv_output(tmp_path / "out/dated.csv") == [{"Id": "1", "day": "1"}]
    assert read_csv_output(tmp_path / "out/plain.csv") == [{"Id": "1"}]
