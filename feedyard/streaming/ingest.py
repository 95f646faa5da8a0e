"""Append newly landed files to tables, ingesting each file exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedyard.operators.columns import conform_to_schema
from feedyard.plans.board.grading import (
    GRADING_FIELDS,
    appending_lines,
    filter_grading_lines,
)
from feedyard.plans.timeoff.staging import MAX_FEEDS, plan_append_by_feed
from feedyard.sources.csv_files import CSV_OPTIONS
from feedyard.sources.csv_records import read_records
from feedyard.sources.feeds import BOARD_LINES_SCHEMA, TIMEOFF_STAGING_SCHEMA
from feedyard.sources.inputs import InputFiles
from feedyard.sources.parquet_files import read_parquet_files, source_folder_column
from feedyard.sources.store import TableChange, Store, Table
from feedyard.streaming.increments import FileStream, MicroBatch


def ingest_files(
    source: FileStream,
    table: Table,
    schema: str | None = None,
    file_format: str = "parquet",
    partition_by: str | None = None,
    folder_column: str | None = None,
) -> StreamingQuery:
    """Append Parquet or JSON files to a table by column name, or CSV files by position. Fail on a malformed record.

    Files are discovered recursively. ``folder_column`` names the table column that records each row's source directory,
    relative to the root. Values are cast to the table's schema as of stream start, regardless of their Parquet types,
    so column types can change between runs. ``schema`` and ``partition_by`` apply only if the table does not exist yet.
    """
    spark, table_schema, table = (
        table.spark,
        table.snapshot(schema).schema,
        table.partitioned(partition_by),
    )
    path_columns = source_folder_column(spark, source.path, folder_column, table_schema)
    is_parquet = file_format == "parquet"

    def plan_changes(batch_df: DataFrame) -> list[TableChange]:
        return [
            table.appending(
                read_parquet_files(
                    spark, _paths(batch_df), table_schema, from_path=path_columns
                )
                if is_parquet
                else batch_df
            )
        ]

    if is_parquet:
        stream_df = source.paths(spark)
    else:
        options = {**CSV_OPTIONS, "multiLine": "true"} if file_format == "csv" else {}
        file_schema = StructType(
            [field for field in table_schema if field.name not in path_columns]
        )
        derived_columns = {
            name: derive(InputFiles(spark, []).origin())
            for name, derive in path_columns.items()
        }
        records_df = source.read(
            spark, file_schema, file_format, mode="FAILFAST", **options
        )
        stream_df = conform_to_schema(
            records_df.withColumns(derived_columns), table_schema
        )
    return source.start(
        stream_df,
        lambda batch: batch.publish_once(table.store, plan_changes),
        of_text=not is_parquet,
    )


def ingest_timeoff(
    source: FileStream, staging: Store, max_feeds: int = MAX_FEEDS
) -> StreamingQuery:
    """Append new time-off files to each feed's staging table, casting columns whose types have drifted."""

    def plan_changes(batch_df: DataFrame) -> list[TableChange]:
        return plan_append_by_feed(
            read_parquet_files(staging.spark, _paths(batch_df), TIMEOFF_STAGING_SCHEMA),
            staging,
            max_feeds,
        )

    return source.start(
        source.paths(staging.spark),
        lambda batch: batch.publish_once(staging, plan_changes),
    )


def ingest_grading_lines(
    source: FileStream, table: Table, quarantine: Table
) -> StreamingQuery:
    """Append load board grading lines to the typed table, and invalid lines to a quarantine table in the same store."""

    def process_batch(batch: MicroBatch) -> None:
        with appending_lines(batch.rows, table, quarantine) as changes:
            batch.publish_once(table.store, lambda _: changes)

    return source.start(
        filter_grading_lines(source.read(table.spark, BOARD_LINES_SCHEMA)),
        process_batch,
    )


def ingest_csv_files(
    source: FileStream, table: Table, quarantine: Table, schema: str = GRADING_FIELDS
) -> StreamingQuery:
    """Append new CSV files to a typed table by position, and invalid lines to a quarantine table in the same store.

    The stream contains only the paths of new files, which are then split into numbered records in parallel.
    """

    def process_batch(batch: MicroBatch) -> None:
        if paths := _paths(batch.rows):
            with (
                read_records(table.spark, *paths) as records_df,
                appending_lines(records_df, table, quarantine, schema) as changes,
            ):
                batch.publish_once(table.store, lambda _: changes)

    return source.start(source.paths(table.spark), process_batch, of_text=True)


def _paths(batch_df: DataFrame) -> list[str]:
    return [row.path for row in batch_df.collect()]
