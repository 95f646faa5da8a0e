"""Read and write CSV files. Quotes are escaped by doubling, whitespace is preserved, and empty fields are null."""

import codecs
import csv
import io
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from feedyard.functions.text import split_csv_fields, csv_value, named
from feedyard.functions.times import TIME_FORMATS
from feedyard.operators.inference import SOURCE_NAME, with_inferred_types
from feedyard.operators.lookup import lookup_join
from feedyard.operators.reshape import with_pushdown_barrier
from feedyard.session import temporary_folder
from feedyard.sources.csv_records import read_csv_records
from feedyard.sources.files import Files
from feedyard.sources.inputs import PathColumns, group_by_schema

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV with a header to a new directory, serializing nested values as JSON and binary values as base64.

    ``single_file`` sends all rows through one task, so use it only for small results.
    """

    def serialize_column(field: StructField) -> Column:
        if isinstance(field.dataType, (StructType, ArrayType, MapType, VariantType)):
            return F.to_json(named(field.name), TIME_FORMATS)
        return (
            F.base64(named(field.name))
            if isinstance(field.dataType, BinaryType)
            else named(field.name)
        )

    serialized_df = df.select(
        *[serialize_column(field).alias(field.name) for field in df.schema]
    )
    writer = (
        serialized_df.repartition(1) if single_file else serialized_df
    ).write.partitionBy(*partition_by)
    writer.options(**CSV_OPTIONS, **TIME_FORMATS, emptyValue="").csv(path)


def replace_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write a CSV dataset to a staging directory next to ``path``, then publish it, replacing any existing dataset."""
    fs = Files(df.sparkSession, path)
    target = fs.qualified(path)
    with csv_work_folder(fs, target.rsplit("/", 1)[0]) as staging_dir:
        write_csv(df, staging_dir, single_file=single_file)
        publish_dataset(fs, staging_dir, target)


@contextmanager
def csv_work_folder(files: Files, parent: str) -> Iterator[str]:
    """Yield a unique staging directory path under ``parent``. Anything left there is deleted on exit."""
    staging_dir = f"{parent}/_writing-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        files.remove(staging_dir)


def publish_dataset(files: Files, staged_path: str, target: str) -> None:
    """Move a staged dataset to ``target``, archiving any previous export under ``_replaced``.

    Raises ``FileExistsError`` if ``target`` exists and is not a previous export.
    """
    parent, name = target.rsplit("/", 1)
    if files.exists(target):
        if not files.is_folder(target) or not all(
            entry.name.startswith("part-") for entry in files.entries(target)
        ):
            raise FileExistsError(f"{target} holds files that no export wrote")
        archive_dir = f"{parent}/_replaced/{name}"
        files.make_folder(archive_dir)
        files.move(target, f"{archive_dir}/{uuid.uuid4().hex}")
    if not files.move(staged_path, target):
        raise OSError(f"cannot create {target}")


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    *,
    infer_types: bool = False,
    encoding: str = "utf-8",
    scratch: str | None = None,
) -> DataFrame:
    """Read a directory's top-level ``*.csv`` files with ``read_csv_files``, optionally inferring column types."""
    entries = Files(spark, folder).entries(folder)
    paths = [
        entry.path
        for entry in entries
        if entry.name.endswith(".csv") and not entry.is_folder
    ]
    raw_df = read_csv_files(spark, paths, encoding=encoding, scratch=scratch)
    return with_inferred_types(raw_df) if infer_types else raw_df


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    from_path: PathColumns | None = None,
    encoding: str = "utf-8",
    scratch: str | None = None,
) -> DataFrame:
    """Read CSV files as string columns, aligned by header name rather than by position as in Spark's reader.

    Every record after a file's header becomes a row. Records come from ``read_csv_records``, so they may span lines.
    ``from_path`` prepends columns derived from each row's source file path.
    """
    paths_by_header, errors = group_by_schema(
        spark, paths, partial(_read_header, encoding=encoding)
    )
    if errors:
        raise OSError(f"cannot read the headers of {errors}")
    headers = {
        path: names
        for header, file_paths in paths_by_header.items()
        if (names := json.loads(header))
        for path in file_paths
    }
    columns = _resolve_column_names(
        (name for header in paths_by_header for name in json.loads(header)),
        from_path or (),
    )
    if not columns:
        raise FileNotFoundError("there is no CSV file with a header")

    field_indices = [
        [names.index(name) if name in names else None for name in columns]
        for names in headers.values()
    ]
    index_lookup = pa.table(
        {
            "file_path": list(headers),
            "places": pa.array(field_indices, pa.list_(pa.int32())),
        }
    )
    records_df = read_csv_records(spark, list(headers), encoding, scratch).where(
        F.col("line_no") > 1
    )
    joined_df = lookup_join(
        records_df, spark.createDataFrame(index_lookup), ["file_path"]
    )

    def extract_column(index: int, header_name: str, column_name: str) -> Column:
        value = csv_value(F.get("fields", F.get("places", index)))
        return value.alias(
            column_name,
            metadata={} if column_name == header_name else {SOURCE_NAME: header_name},
        )

    path_columns = [
        derive(F.col("file_path")).alias(name)
        for name, derive in (from_path or {}).items()
    ]
    data_columns = [
        extract_column(index, *names) for index, names in enumerate(columns.items())
    ]
    return with_pushdown_barrier(
        joined_df, {"fields": split_csv_fields(F.col("line_text"))}
    ).select(*path_columns, *data_columns)


def combine_csv_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    single_file: bool = False,
    encoding: str = "utf-8",
) -> None:
    """Combine a directory of CSV files with differing headers into one UTF-8 dataset, replacing any existing one."""
    with temporary_folder(spark, "combining") as scratch:
        replace_csv(
            read_csv_folder(spark, folder, encoding=encoding, scratch=scratch),
            output,
            single_file=single_file,
        )


def _read_header(stream: BinaryIO, encoding: str) -> str:
    """Return the column names in a file's first record as a JSON array."""
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    with io.TextIOWrapper(stream, encoding, "replace", newline="") as text_stream:
        try:
            return json.dumps(next(filter(None, csv.reader(text_stream)), []))
        except csv.Error as error:
            raise OSError(f"the header does not end: {error}") from error


def _resolve_column_names(
    header_names: Iterable[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map header names to unique column names. Spark is case-insensitive, so names that collide get a suffix."""
    columns = {name: name for name in header_names if name}
    used_names = {name.lower() for name in reserved}
    for name in sorted(columns, reverse=True):
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns[name] = column
    return columns
