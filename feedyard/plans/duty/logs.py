"""Flatten the duty-status logs and rebuild their tables.

The feed contains every synced copy of a log. Edits keep the same id and increase ``log_version``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.filters import filter_lookback_window
from feedyard.operators.lookup import lookup_join
from feedyard.operators.reshape import normalize_refs, with_local_time
from feedyard.operators.versions import latest_per_key
from feedyard.plans.fleet.registry import (
    get_current_users,
    flatten_users,
    with_device_name,
)
from feedyard.settings import LOCAL_ZONE
from feedyard.sources.store import Table

# Event type for a change of duty status.
DUTY_CHANGE = 1

VERSION_ORDER = ("log_version", "_synced")
REFRESH_LOOKBACK = timedelta(days=4)
DAILY_LOOKBACK = timedelta(days=1)

# Maps each column of the flattened table to its source field.
FLAT_COLUMNS = {
    "driver_id": "driver_id",
    "log_id": "id",
    "log_datetime_local": "local_time",
    "log_datetime_utc": "date_time",
    "device_id": "device_id",
    "device_status": "status",
    "log_origin": "origin",
    "log_state": "log_state",
    "log_malfunction": "malfunction",
    "log_version": "log_version",
    "log_sequence": "log_sequence",
    "log_event_record_status": "event_record_status",
    "log_event_code": "event_code",
    "log_event_type": "event_type",
    "log_deferral_status": "deferral_status",
    "log_deferral_minutes": "deferral_minutes",
    "log_is_ignored": "is_ignored",
    "log_event_check_sum": "event_check_sum",
    "log_is_transitioning": "is_transitioning",
}


def flatten_duty_logs(
    logs: DataFrame, zone: str = LOCAL_ZONE, *extra_columns: str
) -> DataFrame:
    """Normalize references to ids, add local time, and select ``FLAT_COLUMNS`` followed by ``extra_columns``."""
    normalized = with_local_time(normalize_refs(logs), "date_time", zone, "local_time")
    return normalized.select(
        *[F.col(field).alias(name) for name, field in FLAT_COLUMNS.items()],
        *extra_columns
    )


def get_current_logs(logs: DataFrame) -> DataFrame:
    """Return the latest synced record of each log's highest version, with ``driver_id`` and ``device_id``."""
    return latest_per_key(normalize_refs(logs), ["id"], VERSION_ORDER)


def enrich_logs_with_names(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join driver and device names to the current logs; names are null for ids missing from the registry."""
    drivers = get_current_users(registry).select(
        "driver_id", F.col("full_name").alias("driver_name"), "guid"
    )
    enriched = with_device_name(
        lookup_join(get_current_logs(logs), drivers, ["driver_id"]), registry
    )
    return enriched.withColumnRenamed("id", "log_id").select(
        "log_id",
        "date_time",
        "status",
        "driver_id",
        "driver_name",
        "guid",
        "device_id",
        "device_name",
    )


def refresh_duty_logs(
    logs: DataFrame,
    table: Table,
    as_of: datetime,
    lookback: timedelta = REFRESH_LOOKBACK,
    zone: str = LOCAL_ZONE,
) -> None:
    """Overwrite the duty-log table with all records in the lookback window. An empty window truncates the table."""
    table.replace(
        flatten_duty_logs(
            filter_lookback_window(logs, "date_time", as_of, lookback, bounded=False),
            zone,
        )
    )


def refresh_duty_and_drivers(
    log_table: Table,
    driver_table: Table,
    as_of: datetime,
    logs: DataFrame | None = None,
    registry: DataFrame | None = None,
    zone: str = LOCAL_ZONE,
) -> None:
    """Rebuild the table of the last day's duty changes and the driver table in a single commit.

    Both tables must be in the same store. An omitted input leaves its table unchanged; an empty input truncates it.
    """
    changes = []
    if logs is not None:
        recent_logs = filter_lookback_window(
            logs, "date_time", as_of, DAILY_LOOKBACK, bounded=False
        )
        changes.append(
            log_table.replacing(
                flatten_duty_logs(
                    recent_logs.where(F.col("event_type") == DUTY_CHANGE), zone
                )
            )
        )
    if registry is not None:
        changes.append(
            driver_table.replacing(flatten_users(registry).drop("record_no"))
        )
    log_table.store.publish(changes)
