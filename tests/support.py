"""Helpers for building small inputs and comparing results."""

import csv
import itertools
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from feedyard.operators.columns import to_struct_type
from feedyard.sources.feeds import SCHEMAS, feed_path
from feedyard.sources.files import Files


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts whose missing keys become null."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in records
    ]
    assert all(row.keys() <= set(arrow_schema.names) for row in row_dicts)
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, records), to_struct_type(schema)
    )


def make_report_page(page_id: int, labels: Iterable[str | None], content: list) -> dict:
    """Build an API response page containing a single report."""
    return {
        "page_id": page_id,
        "reports": [
            {"columns": [{"label": label} for label in labels], "content": content}
        ],
    }


def write_parquet(path: Path, schema: str, records: Iterable[dict | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, records), path)


def write_feeds(data_dir: Path, **feeds: Iterable[dict | tuple]) -> str:
    """Write all raw feeds to ``data_dir`` and return its path. Omitted feeds are written as empty tables."""
    for feed, schema in SCHEMAS.items():
        write_parquet(Path(feed_path(str(data_dir), feed)), schema, feeds.pop(feed, []))
    assert not feeds
    return str(data_dir)


def read_feed_records(data_dir: str, feed: str) -> list[dict]:
    return pq.read_table(feed_path(data_dir, feed)).to_pylist()


def sort_records(records: Iterable) -> list:
    """Sort records deterministically for order-insensitive comparison."""
    return sorted(records, key=repr)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nested values as dicts and lists."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_records(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def values(df: DataFrame, column: str) -> list:
    return sort_records(value for (value,) in rows(df, column))


def read_csv_output(output_dir: Path) -> list[dict]:
    """Read the CSV part files in ``output_dir`` with Python's ``csv`` module and return the sorted records."""
    records = []
    for part_path in output_dir.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return sort_records(records)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for feed in SCHEMAS:
            path = feed_path(data_dir, feed)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query result, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    expected = run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    actual = df.toArrow()
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"\n{actual_row}\n{expected_row}"


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at_publish(number: int) -> Iterator[None]:
    """Crash a job on its ``number``-th commit, after the data files are written but before they are published."""
    commit_counter = itertools.count(1)
    original_update_text = Files.update_text

    def update_or_crash(
        files: Files, path: str, change: Callable[[str | None], str]
    ) -> None:
        if next(commit_counter) >= number:
            raise SimulatedCrash
        original_update_text(files, path, change)

    with mock.patch.object(Files, "update_text", update_or_crash):
        yield


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        floats = [value for value in row.values() if isinstance(value, float)]
        return (
            repr([isinstance(value, float) or value for value in row.values()]),
            floats,
        )

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
