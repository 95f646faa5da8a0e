"""Export a directory of Parquet files to CSV. Inputs whose part files share schemas are converted in a single pass."""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.columns import create_empty_df
from feedyard.session import run_in_parallel, temporary_folder
from feedyard.sources.csv_files import (
    csv_work_folder,
    publish_dataset,
    read_csv_files,
    replace_csv,
    write_csv,
)
from feedyard.sources.files import FileEntry, Files
from feedyard.sources.inputs import summarize_error, group_by_schema
from feedyard.sources.listing import list_file_paths
from feedyard.sources.parquet_files import (
    discover_partition_keys,
    read_with_merged_schema,
    schema_fingerprint,
)

_PARQUET_SUFFIX = ".parquet"


class _ParquetInput(NamedTuple):
    """A Parquet file or dataset. ``parts`` maps the path of each part file to its schema fingerprint."""

    entry: FileEntry
    parts: Mapping[str, str]


def parquet_to_csv(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Convert each ``NAME.parquet`` file or dataset in a directory to a CSV dataset ``NAME.csv``.

    Schemas are merged across a dataset's part files, so every column is kept. A dataset with an unreadable part file or
    incompatible types fails to convert.

    Returns ``base_name``, ``converted`` and ``error`` for every input. A successful conversion replaces the previous
    output, which is archived under ``_replaced``. A failed one leaves the previous output intact and does not block
    other inputs. No other files are modified.
    """
    source_fs = Files(spark, folder)
    Files(spark, output).make_folder(output)
    inputs = [
        entry
        for entry in source_fs.entries(folder)
        if entry.name.endswith(_PARQUET_SUFFIX)
    ]

    paths_by_input = {
        entry: list_file_paths(spark, entry.path) if entry.is_folder else [entry.path]
        for entry in inputs
    }
    paths_by_schema, read_errors = group_by_schema(
        spark,
        [path for part_paths in paths_by_input.values() for path in part_paths],
        schema_fingerprint,
    )
    schema_by_path = {
        path: schema for schema, paths in paths_by_schema.items() for path in paths
    }

    errors, groups = {}, defaultdict(list)
    for entry, paths in paths_by_input.items():
        if failures := [
            f"{path}: {read_errors[path]}" for path in paths if path in read_errors
        ]:
            errors[entry] = failures[0]
        elif not paths:
            errors[entry] = "the data set holds no files"
        else:
            part_schemas = {path: schema_by_path[path] for path in paths}
            groups[
                frozenset(part_schemas.values()),
                *discover_partition_keys(paths, _path_depth(entry)),
            ].append(_ParquetInput(entry, part_schemas))
    for failures in run_in_parallel(
        spark, lambda group: _convert_or_isolate(spark, group, output), groups.values()
    ):
        errors.update(failures)

    status_columns = {
        "base_name": pa.array(
            [entry.name.removesuffix(_PARQUET_SUFFIX) for entry in inputs], pa.string()
        ),
        "converted": pa.array([entry not in errors for entry in inputs], pa.bool_()),
        "error": pa.array([errors.get(entry) for entry in inputs], pa.string()),
    }
    return spark.createDataFrame(pa.table(status_columns))


def refresh_csv_export(
    spark: SparkSession, folder: str, output: str, combined: str
) -> DataFrame:
    """Convert a Parquet directory to CSV, then rebuild a combined dataset of all outputs with a ``base_name`` column.

    Returns ``status`` and ``error`` for each base name. The status is ``converted``, ``failed`` (unreadable input) or
    ``no_input`` (the output's input no longer exists). In the last two cases the previous output is still included.
    """
    conversion_df = parquet_to_csv(spark, folder, output)
    fs = Files(spark, output)
    combined_path = Files(spark, combined).qualified(combined)
    outputs = [
        entry
        for entry in fs.entries(output)
        if entry.name.endswith(".csv") and entry.path != combined_path
    ]
    paths = [
        file.path
        for entry in outputs
        for file in fs.files_under(entry.path)
        if file.name.endswith(".csv")
    ]

    def extract_base_name(path: Column) -> Column:
        return F.regexp_replace(
            _path_segment_at_depth(outputs[0], path), r"\.csv\z", ""
        )

    with temporary_folder(spark, "combining") as scratch:
        combined_df = (
            read_csv_files(
                spark,
                paths,
                from_path={"base_name": extract_base_name},
                scratch=scratch,
            )
            if paths
            else None
        )
        replace_csv(
            (
                create_empty_df(spark, "base_name string")
                if combined_df is None
                else combined_df
            ),
            combined,
        )

    exported_names = pa.table(
        {
            "base_name": pa.array(
                [entry.name.removesuffix(".csv") for entry in outputs], pa.string()
            )
        }
    )
    status = (
        F.when(F.col("converted"), "converted")
        .when(~F.col("converted"), "failed")
        .otherwise("no_input")
    )
    joined_df = conversion_df.join(
        spark.createDataFrame(exported_names), "base_name", "full_outer"
    )
    return joined_df.select("base_name", status.alias("status"), "error")


def _convert_or_isolate(
    spark: SparkSession, inputs: Sequence[_ParquetInput], output: str
) -> dict[FileEntry, str]:
    """Convert inputs in one job, bisecting on failure to isolate inputs that have a valid footer but corrupt data."""
    try:
        return _convert(spark, inputs, output)
    except (PySparkException, Py4JJavaError, ValueError) as error:
        if len(inputs) == 1:
            return {inputs[0].entry: summarize_error(error)}
    middle = len(inputs) // 2
    return _convert_or_isolate(spark, inputs[:middle], output) | _convert_or_isolate(
        spark, inputs[middle:], output
    )


def _convert(
    spark: SparkSession, inputs: Sequence[_ParquetInput], output: str
) -> dict[FileEntry, str]:
    """Write all inputs in one pass, partitioned by source input, then publish each partition as its own dataset."""
    entries = [entry for entry, _ in inputs]
    paths_by_schema = defaultdict(list)
    output_fs = Files(spark, output)
    for path, schema in (part for _, parts in inputs for part in parts.items()):
        paths_by_schema[schema].append(path)
    path_columns = {
        "_input": lambda path: F.sha2(_path_segment_at_depth(entries[0], path), 256)
    }
    df = read_with_merged_schema(
        spark,
        list(paths_by_schema.values()),
        _path_depth(entries[0]),
        from_path=path_columns,
    )

    with csv_work_folder(output_fs, output) as staging_dir:
        write_csv(df, staging_dir, partition_by=["_input"])

        def publish_partition(entry: FileEntry) -> str | None:
            partition_dir = f"{staging_dir}/_input={hashlib.sha256(entry.name.encode()).hexdigest()}"
            if not output_fs.exists(partition_dir):
                write_csv(
                    create_empty_df(spark, df.drop("_input").schema), partition_dir
                )
            try:
                publish_dataset(
                    output_fs,
                    partition_dir,
                    f"{output}/{entry.name.removesuffix(_PARQUET_SUFFIX)}.csv",
                )
            except OSError as error:
                return str(error)
            return None

        errors = run_in_parallel(spark, publish_partition, entries)
    return {entry: error for entry, error in zip(entries, errors, strict=True) if error}


def _path_segment_at_depth(entry: FileEntry, path: Column) -> Column:
    """Return the segment of ``path`` at the same depth as ``entry``."""
    return F.split_part(path, F.lit("/"), F.lit(_path_depth(entry)))


def _path_depth(entry: FileEntry) -> int:
    return entry.path.count("/") + 1
