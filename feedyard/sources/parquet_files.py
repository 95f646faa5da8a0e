"""Load Parquet files with schema drift. Files that share a schema are read in a single scan."""

import hashlib
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard.operators.columns import (
    to_struct_type,
    conform_to_schema,
    create_empty_df,
)
from feedyard.operators.schemas import merge_schemas, align_columns_to_schema
from feedyard.session import run_in_parallel
from feedyard.sources.files import Files
from feedyard.sources.inputs import (
    PathColumns,
    InputFiles,
    group_by_schema,
    create_paths_df,
    percent_decode,
)
from feedyard.sources.landing import FILES_PER_LOAD, get_loaded_files, iter_new_files
from feedyard.sources.listing import list_file_paths
from feedyard.sources.store import Table

# Placeholder that Spark and Hive use in directory names for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_parquet_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    strict: bool = True,
    folder_column: str | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as ``schema``, matching columns by name with ``conform_to_schema``."""
    path_columns = source_folder_column(spark, path, folder_column, schema)
    return read_parquet_files(
        spark,
        list_file_paths(spark, path),
        schema,
        strict=strict,
        from_path=path_columns,
    )


def read_parquet_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    *,
    strict: bool = True,
    from_path: PathColumns | None = None,
) -> DataFrame:
    """Read the Parquet files at these fully qualified paths with their own schemas, then conform them to ``schema``.

    Columns in ``from_path`` are derived from each row's source file path instead.
    """
    scans = [
        df.withColumns(
            {name: derive(path_col) for name, derive in (from_path or {}).items()}
        )
        for df, path_col in _scan_file_groups(
            spark, group_parquet_by_schema(spark, paths)
        )
    ]
    return reduce(
        DataFrame.union,
        [conform_to_schema(df, schema, strict=strict) for df in scans],
        create_empty_df(spark, schema),
    )


def read_dataset(
    spark: SparkSession, directory: str, *, lower_case: bool = False
) -> DataFrame:
    """Recursively read a directory of Parquet files, merging their schemas. See ``read_with_merged_schema``."""
    depth = Files(spark, directory).qualified(directory).count("/") + 1
    if not (
        file_groups := group_parquet_by_schema(spark, list_file_paths(spark, directory))
    ):
        raise FileNotFoundError(f"{directory} holds no files")
    return read_with_merged_schema(spark, file_groups, depth, lower_case=lower_case)


def read_with_merged_schema(
    spark: SparkSession,
    file_groups: Sequence[Sequence[str]],
    depth: int,
    *,
    lower_case: bool = False,
    from_path: PathColumns | None = None,
) -> DataFrame:
    """Read files grouped by schema and union them under the schema produced by ``merge_schemas``.

    Empty files also contribute columns. Partition directories (``name=value``) after the first ``depth`` path segments
    become string columns, unless the files already contain them. ``from_path`` adds further path-derived columns.
    """
    scans = _scan_file_groups(spark, file_groups)
    schema = merge_schemas([df.schema for df, _ in scans], lower_case=lower_case)
    partition_keys = {
        unquote(key): key
        for key in discover_partition_keys(
            (path for paths in file_groups for path in paths), depth
        )
    }
    path_columns = {
        name.lower() if lower_case else name: partial(
            _extract_partition_value, key=key, depth=depth
        )
        for name, key in partition_keys.items()
        if name.lower() not in map(str.lower, schema.names)
    } | dict(from_path or {})
    aligned_dfs = [
        df.select(
            *align_columns_to_schema(df, schema),
            *[derive(path_col).alias(name) for name, derive in path_columns.items()],
        )
        for df, path_col in scans
    ]
    return reduce(DataFrame.union, aligned_dfs)


def load_by_name(
    path: str,
    table: Table,
    schema: str | None = None,
    partition_by: str | None = None,
    folder_column: str | None = None,
) -> None:
    """Append a Parquet file or directory to a table, matching column names case-insensitively.

    ``schema`` and ``partition_by`` apply only if the table does not exist yet. ``folder_column`` names the table
    column that records each row's source directory, relative to ``path``.
    """
    df = read_parquet_by_name(
        table.spark, path, table.snapshot(schema).schema, folder_column=folder_column
    )
    table.partitioned(partition_by).append(df)


def load_new_files(
    path: str,
    table: Table,
    schema: str | None = None,
    partition_by: str | None = None,
    folder_column: str | None = None,
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Incrementally append the Parquet files not yet loaded into a table, following the rules of ``load_by_name``.

    Loaded paths are tracked in the ``<name>_files`` table, which is committed atomically with the data. A backlog is
    loaded in batches of ``files_per_load``, so an interrupted run keeps its progress.
    """
    spark = table.spark
    target_schema = table.snapshot(schema).schema
    table = table.partitioned(partition_by)
    for new_paths in iter_new_files(path, table, files_per_load):
        df = read_parquet_files(
            spark,
            new_paths,
            target_schema,
            from_path=source_folder_column(spark, path, folder_column, target_schema),
        )
        tracking_change = get_loaded_files(table).table.appending(
            create_paths_df(spark, new_paths).coalesce(1)
        )
        table.store.publish([table.appending(df), tracking_change])
    if not table.exists():
        table.append(create_empty_df(spark, target_schema))


def source_folder_column(
    spark: SparkSession, root: str, column: str | None, schema: StructType | str
) -> PathColumns:
    """Define ``column``, if given, as each row's source directory relative to ``root`` (empty for the root itself)."""
    if column is None:
        return {}
    if column not in to_struct_type(schema).names:
        raise ValueError(f"the table has no column {column} for the folders")
    start_pos = F.lit(len(Files(spark, root).qualified(root).rstrip("/")) + 2)
    return {
        column: lambda path: F.regexp_extract(
            F.substr(path, start_pos), "(?s)^(.*)/", 1
        )
    }


def discover_partition_keys(paths: Iterable[str], depth: int) -> list[str]:
    """Return the raw, undecoded keys of the ``name=value`` directories after the first ``depth`` path segments."""
    segments = {segment for path in paths for segment in path.split("/")[depth:-1]}
    return sorted(
        {segment.partition("=")[0] for segment in segments if "=" in segment[1:]}
    )


def group_parquet_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[list[str]]:
    """Group file paths by schema. Raises ``OSError`` if any file cannot be read as Parquet."""
    paths_by_schema, errors = group_by_schema(spark, paths, schema_fingerprint)
    if errors:
        raise OSError(f"cannot read as Parquet: {errors}")
    return list(paths_by_schema.values())


def schema_fingerprint(stream: BinaryIO) -> str:
    return hashlib.sha256(
        pq.read_schema(stream).remove_metadata().serialize()
    ).hexdigest()


def _scan_file_groups(
    spark: SparkSession, file_groups: Iterable[Sequence[str]]
) -> list[tuple[DataFrame, Column]]:
    """Return a DataFrame and its source file path column for each group of files."""

    def scan_group(paths: Sequence[str]) -> tuple[DataFrame, Column]:
        input_files = InputFiles(spark, paths)
        return spark.read.parquet(*input_files.paths), input_files.origin()

    return run_in_parallel(spark, scan_group, file_groups)


def _extract_partition_value(path: Column, key: str, depth: int) -> Column:
    value = F.regexp_extract(path, rf"^(?:[^/]*/){{{depth},}}?\Q{key}\E=([^/]*)/", 1)
    return F.when(~value.isin("", _NULL_PARTITION), percent_decode(value))
