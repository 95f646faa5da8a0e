"""Predefined duty-log queries over a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from feedyard.operators.reshape import union_with_label
from feedyard.operators.versions import filter_latest_batch
from feedyard.plans.duty.cross_checks import (
    find_driving_on_leave,
    exceptions_with_duty_status,
)
from feedyard.plans.duty.hours import compute_daily_duty_hours
from feedyard.plans.duty.limits import compare_with_reported, find_limit_breaches
from feedyard.plans.duty.logs import (
    enrich_logs_with_names,
    refresh_duty_and_drivers,
    refresh_duty_logs,
)
from feedyard.plans.timeoff.staging import FULL, filter_by_feed
from feedyard.plans.timeoff.sync import get_latest_requests
from feedyard.settings import AS_OF
from feedyard.sources.feeds import read_feed
from feedyard.sources.store import Store


def duty_log_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flattened duty-log table from the last four days of logs and return it."""
    table = Store.scratch(spark, "duty").table("duty_log")
    refresh_duty_logs(read_feed(spark, data_dir, "duty_logs"), table, AS_OF)
    return table.read()


def duty_and_driver_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the last day's duty changes and the driver table together, and return their union."""
    store = Store.scratch(spark, "duty")
    logs = read_feed(spark, data_dir, "duty_logs")
    registry = read_feed(spark, data_dir, "fleet_registry")
    refresh_duty_and_drivers(
        store.table("duty_log"), store.table("driver"), AS_OF, logs, registry
    )
    combined = union_with_label(
        {name: snapshot.rows for name, snapshot in store.snapshots().items()},
        "table_name",
    )
    return combined.select(
        "table_name",
        "driver_id",
        "log_id",
        "log_datetime_local",
        "device_status",
        "full_name",
        "guid",
    )


def duty_logs_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current duty logs enriched with driver and device names."""
    return enrich_logs_with_names(
        read_feed(spark, data_dir, "duty_logs"),
        read_feed(spark, data_dir, "fleet_registry"),
    )


def driver_daily_duty_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driving, on-duty and rest hours per driver and local day."""
    return compute_daily_duty_hours(read_feed(spark, data_dir, "duty_logs"))


def duty_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile driving, rest and cycle breaches found in the logs with the violations reported by the service."""
    breaches = find_limit_breaches(read_feed(spark, data_dir, "duty_logs"))
    return compare_with_reported(breaches, read_feed(spark, data_dir, "fleet_events"))


def exception_duty_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exception event with the driver's duty status at the time of the event."""
    events = read_feed(spark, data_dir, "fleet_events")
    logs = read_feed(spark, data_dir, "duty_logs")
    return exceptions_with_duty_status(events, logs)


def driving_during_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers who logged driving on days of approved leave, according to the latest full time-off report."""
    requests = get_latest_requests(
        filter_latest_batch(
            filter_by_feed(read_feed(spark, data_dir, "timeoff_staging"), FULL)
        )
    )
    registry = read_feed(spark, data_dir, "fleet_registry")
    logs = read_feed(spark, data_dir, "duty_logs")
    return find_driving_on_leave(requests, registry, logs)
