"""Predefined driver, vehicle and device queries over a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.versions import list_batch_numbers, filter_latest_sync
from feedyard.plans.fleet.devices import (
    diff_device_snapshots,
    find_offline_periods,
    refresh_device_status,
    sync_device_locations,
    with_device_id,
)
from feedyard.plans.fleet.registry import reconcile_with_hr, refresh_driver_table
from feedyard.plans.fleet.sites import cluster_parking_sites
from feedyard.plans.hr.profiles import get_current_profiles
from feedyard.sources.feeds import DEVICE_STATUS_SCHEMA, feed_path, read_feed
from feedyard.sources.store import Store


def device_status_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the hourly files, overwrite the status table with the latest snapshot, and return it."""
    store = Store.scratch(spark, "devices")
    table = store.table("device_status")
    refresh_device_status(
        feed_path(data_dir, "device_status"), store.table("staging"), table
    )
    return with_device_id(table.read(DEVICE_STATUS_SCHEMA))


def device_status_latest_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device status rows from the most recent sync."""
    return with_device_id(
        filter_latest_sync(read_feed(spark, data_dir, "device_status"))
    )


def device_location_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the last two snapshots into the coordinates table in order and return the result."""
    status = read_feed(spark, data_dir, "device_status")
    registry = read_feed(spark, data_dir, "fleet_registry")
    table = Store.scratch(spark, "devices").table("device_coordinates")
    snapshots = [
        status.where(F.col("_batch") == batch)
        for batch in list_batch_numbers(status, last=2)
    ]
    for snapshot in snapshots or [status]:
        sync_device_locations(snapshot, registry, table)
    return table.read()


def device_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices to update, insert and delete between the last two snapshots."""
    return diff_device_snapshots(read_feed(spark, data_dir, "device_status"))


def device_offline_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive snapshots in which a device was not communicating."""
    return find_offline_periods(read_feed(spark, data_dir, "device_status"))


def parking_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the positions of parked devices to identify the fleet's main yards and sites."""
    return cluster_parking_sites(read_feed(spark, data_dir, "device_status"))


def driver_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the driver table and return every user record, marked as loaded or rejected."""
    store = Store.scratch(spark, "drivers")
    registry = read_feed(spark, data_dir, "fleet_registry")
    return refresh_driver_table(
        registry, store.table("driver"), store.table("driver_rejects")
    )


def driver_hr_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile telematics users with HR profiles to find unlinked or obsolete accounts."""
    profiles = get_current_profiles(read_feed(spark, data_dir, "profile_log"))
    return reconcile_with_hr(read_feed(spark, data_dir, "fleet_registry"), profiles)
