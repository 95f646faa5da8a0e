"""Predefined streaming queries. Each processes all available data in a raw feed and returns the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from feedyard.plans.fleet.devices import with_device_id
from feedyard.plans.timeoff.staging import read_feeds
from feedyard.sources.feeds import DEVICE_STATUS_SCHEMA, feed_path, read_feed
from feedyard.sources.store import Store
from feedyard.streaming.increments import FileStream
from feedyard.streaming.ingest import ingest_grading_lines, ingest_timeoff
from feedyard.streaming.sync import (
    follow_device_snapshots,
    follow_duty_logs,
    follow_profiles,
    follow_timeoff,
)
from feedyard.streaming.views import (
    follow_device_positions,
    follow_exception_counts,
    follow_groups,
    follow_timeoff_batches,
)


def stream_ingest_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-off staging tables after ingesting every file exactly once."""
    source, store = _create_stream_and_store(spark, data_dir, "timeoff_staging")
    ingest_timeoff(source, store).awaitTermination()
    return read_feeds(store)


def stream_ingest_grading_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed grading table after appending or quarantining every input line."""
    source, store = _create_stream_and_store(spark, data_dir, "board_lines")
    table = store.table("grading")
    ingest_grading_lines(source, table, store.table("quarantine")).awaitTermination()
    return table.read().drop("file_path", "line_no")


def stream_latest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each HR group."""
    source, store = _create_stream_and_store(spark, data_dir, "group_log")
    view = store.table("latest_groups")
    follow_groups(source, view).awaitTermination()
    return view.read()


def stream_latest_timeoff_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch of each time-off feed."""
    source, store = _create_stream_and_store(spark, data_dir, "timeoff_staging")
    follow_timeoff_batches(source, store).awaitTermination()
    return read_feeds(store)


def stream_device_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device status table as of the latest snapshot."""
    source, store = _create_stream_and_store(spark, data_dir, "device_status")
    table = store.table("device_status")
    follow_device_snapshots(source, store.table("staging"), table).awaitTermination()
    return with_device_id(table.read(DEVICE_STATUS_SCHEMA))


def stream_device_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position and the name of each device."""
    source, store = _create_stream_and_store(spark, data_dir, "device_status")
    view = store.table("device_positions")
    follow_device_positions(
        source, read_feed(spark, data_dir, "fleet_registry"), view
    ).awaitTermination()
    return view.read()


def stream_profile_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile table after applying its change log."""
    source, store = _create_stream_and_store(spark, data_dir, "profile_log")
    table = store.table("profile")
    follow_profiles(source, table).awaitTermination()
    return table.read()


def stream_timeoff_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-off table with every recent batch merged and rows flagged against the latest full report."""
    source, store = _create_stream_and_store(spark, data_dir, "timeoff_staging")
    table = store.table("time_off_event")
    follow_timeoff(source, table, store.table("newest_report")).awaitTermination()
    return table.read()


def stream_duty_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each duty log."""
    source, store = _create_stream_and_store(spark, data_dir, "duty_logs")
    table = store.table("duty_log")
    follow_duty_logs(source, table).awaitTermination()
    timestamp_columns = ("log_datetime_utc", "log_datetime_local")
    return table.read().select(
        "log_id",
        "driver_id",
        "device_id",
        "device_status",
        *timestamp_columns,
        "log_version",
        "_synced",
    )


def stream_exception_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly safety exception counts for each watched rule."""
    source, store = _create_stream_and_store(spark, data_dir, "fleet_events")
    counts = store.table("exception_counts")
    follow_exception_counts(source, counts).awaitTermination()
    return counts.read()


def _create_stream_and_store(
    spark: SparkSession, data_dir: str, feed: str
) -> tuple[FileStream, Store]:
    store = Store.scratch(spark, "stream")
    return FileStream(feed_path(data_dir, feed), f"{store.folder}/_checkpoint"), store
