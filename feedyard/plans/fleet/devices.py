"""Device locations and connectivity, derived from the hourly status snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.operators.lookup import with_match_flag
from feedyard.operators.merge import diff_keys, full_sync
from feedyard.operators.versions import (
    list_batch_numbers,
    filter_latest_batch,
    latest_per_key,
)
from feedyard.plans.fleet.registry import with_device_name
from feedyard.plans.maintenance import refresh_snapshot
from feedyard.sources.feeds import DEVICE_STATUS_SCHEMA
from feedyard.sources.parquet_files import load_new_files
from feedyard.sources.store import PARTITION_BY_BATCH, Table

POSITION_COLUMNS = ("latitude", "longitude", "is_communicating", "speed")


def with_device_id(status: DataFrame) -> DataFrame:
    """Replace the ``device`` struct with a scalar ``device_id`` column."""
    return status.withColumn("device", F.col("device.id")).withColumnRenamed(
        "device", "device_id"
    )


def flatten_device_status(status: DataFrame) -> DataFrame:
    """Rename status columns to match the position tables and drop rows with a null device id or batch."""
    flattened = with_device_id(status).withColumnRenamed(
        "is_device_communicating", "is_communicating"
    )
    return flattened.dropna(subset=["_batch", "device_id"])


def get_current_positions(status: DataFrame) -> DataFrame:
    """Return the last position record for each device in the latest snapshot."""
    readings = latest_per_key(
        flatten_device_status(filter_latest_batch(status)), ["device_id"], ["_index"]
    )
    return readings.select("device_id", *POSITION_COLUMNS)


def refresh_device_status(landed_files: str, staging: Table, table: Table) -> None:
    """Incrementally load new status files into staging, then overwrite the table with the latest snapshot."""
    load_new_files(landed_files, staging, DEVICE_STATUS_SCHEMA, PARTITION_BY_BATCH)
    refresh_snapshot(table, staging)


def sync_device_locations(status: DataFrame, registry: DataFrame, table: Table) -> None:
    """Fully sync the coordinates table with the position and name of each device in the latest snapshot.

    ``last_action`` records whether a row was updated or inserted. Target-only columns are preserved.
    """
    positions = with_device_name(get_current_positions(status), registry)
    target = table.read(positions.withColumn("last_action", F.lit("")).schema)
    action = F.when(F.col("last_action"), "update").otherwise("insert")
    source = with_match_flag(
        positions, target, ["device_id"], "last_action"
    ).withColumn("last_action", action)
    table.replace(full_sync(target, source, ["device_id"], unique=True))


def diff_device_snapshots(status: DataFrame) -> DataFrame:
    """Diff the last two snapshots and return the ``action`` (insert, update or delete) for each device in either."""
    batches = list_batch_numbers(status, last=2)
    devices = flatten_device_status(status)
    previous, latest = (
        devices.where(F.col("_batch").isin(batch_numbers))
        for batch_numbers in (batches[:-1], batches[-1:])
    )
    return diff_keys(previous, latest, ["device_id"])


def find_offline_periods(status: DataFrame) -> DataFrame:
    """Find periods of consecutive readings in which a device was not communicating (gaps and islands).

    Rows are first deduplicated to one reading per device and snapshot, so each window partition is bounded
    by the number of snapshots.
    """
    is_offline = (
        F.max_by("is_communicating", "_index").eqNullSafe(False).alias("offline")
    )
    readings = (
        flatten_device_status(status).groupBy("device_id", "_batch").agg(is_offline)
    )
    device_window = Window.partitionBy("device_id").orderBy("_batch")
    readings_with_period = readings.withColumns(
        {
            "spell": F.count_if(~F.col("offline")).over(device_window),
            "is_last": F.lead("_batch").over(device_window).isNull(),
        }
    )
    return (
        readings_with_period.where("offline")
        .groupBy("device_id", "spell")
        .agg(
            F.min("_batch").alias("first_batch"),
            F.max("_batch").alias("last_batch"),
            F.count("*").alias("readings"),
            F.bool_or("is_last").alias("still_offline"),
        )
        .drop("spell")
    )
