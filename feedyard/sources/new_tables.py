"""Create tables from directories of files using schema inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedyard.operators.inference import (
    NULL_STRINGS,
    DEFAULT_CANDIDATE_TYPES,
    profile_columns,
    with_inferred_types,
)
from feedyard.session import temporary_folder
from feedyard.sources.csv_files import read_csv_folder, replace_csv
from feedyard.sources.parquet_files import read_dataset
from feedyard.sources.store import Table


def table_from_csv_folder(
    folder: str,
    table: Table,
    types: Sequence[str] = DEFAULT_CANDIDATE_TYPES,
    null_texts: Sequence[str] = NULL_STRINGS,
    encoding: str = "utf-8",
) -> DataFrame:
    """Overwrite a table with a directory's CSV files, inferring column types, and return the column profile.

    Columns are aligned by header name. Each is cast to the first of ``types`` that fits all its values across all
    files, or remains a string if none does. ``types`` may also include ``date`` and ``timestamp_ntz``.
    """
    with temporary_folder(table.spark, "typing") as temp_dir:
        raw_df = read_csv_folder(
            table.spark, folder, encoding=encoding, scratch=temp_dir
        )
        table.replace(with_inferred_types(raw_df, types, null_texts))
    return profile_columns(table.read())


def table_from_parquet_folder(
    folder: str, table: Table, export: str | None = None
) -> None:
    """Create a table, and optionally a CSV export, from a Parquet dataset with schema drift.

    The merged schema includes the columns of all files, with lowercase names and types widened to fit. Raises if the
    table exists, a file is unreadable or types are incompatible. The table is written last, so a failed or
    interrupted job leaves no table behind and can be retried.
    """
    table.refuse_existing()
    df = read_dataset(table.spark, folder, lower_case=True)
    if export:
        replace_csv(df, export)
    table.create(df)
