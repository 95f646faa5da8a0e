"""Predefined telematics queries over a directory of raw feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.json_text import extract_ref_id
from feedyard.functions.times import timestamp_ntz_literal
from feedyard.operators import reshape
from feedyard.operators.ranking import limit_rows_per_group
from feedyard.plans.duty.logs import DAILY_LOOKBACK
from feedyard.plans.fleet.registry import DEVICE, USER, get_user_records
from feedyard.plans.telematics.archive import (
    archive_batch,
    archive_inventory,
    compact_archive,
)
from feedyard.plans.telematics.events import (
    EXCEPTION,
    INSPECTION,
    TRIP,
    VIOLATION,
    filter_events_by_rules,
    filter_by_entity,
    build_safety_scorecard,
    filter_violations_by_users,
    filter_known_drivers,
)
from feedyard.plans.telematics.extract import (
    EVENT_LOOKBACK,
    STATUS_ENTITY,
    extract_telematics,
)
from feedyard.plans.telematics.monitoring import (
    estimate_daily_activity,
    find_heavy_hitters,
    estimate_ingestion_delays,
    count_lookback_misses,
)
from feedyard.plans.telematics.sync import read_records_with_defects, sync_fleet_events
from feedyard.settings import AS_OF, AS_OF_BATCH
from feedyard.sources.feeds import read_feed
from feedyard.sources.store import Store

BACKFILL_FROM = AS_OF - timedelta(days=14)
LAST_WEEK = AS_OF - timedelta(days=7)

# Maximum number of rows the API returns per call.
API_ROW_LIMIT = 50_000


def telematics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one telematics batch and return the records from its seven tables."""
    landing = Store.scratch(spark, "landing")
    feeds = [
        read_feed(spark, data_dir, feed)
        for feed in ("fleet_events", "fleet_registry", "device_status")
    ]
    extract_telematics(*feeds, landing, AS_OF_BATCH, AS_OF)

    null_driver_id = F.lit(None).cast("string")
    projections = {
        **dict.fromkeys(
            [TRIP, INSPECTION, EXCEPTION, VIOLATION],
            ("id", extract_ref_id(F.col("driver")), "date_time"),
        ),
        **dict.fromkeys([USER, DEVICE], ("id", null_driver_id, "updated_at")),
        STATUS_ENTITY: ("device.id", null_driver_id, "date_time"),
    }
    snapshots = landing.snapshots()
    columns = ("record_id", "driver_id", "record_time")
    return reshape.union_with_label(
        {
            name: snapshots[name].rows.select(*projections[name]).toDF(*columns)
            for name in projections
        },
        "entity",
    )


def telematics_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily archive inventory after three weekly batches, with a compaction and a retry before the last."""
    archive = Store.scratch(spark, "archive")
    synced_at = F.col("_synced")
    batch_number = (
        F.when(synced_at < timestamp_ntz_literal(LAST_WEEK), 1)
        .when(synced_at < timestamp_ntz_literal(AS_OF), 2)
        .otherwise(3)
    )

    def load_batch(batch: int) -> None:
        feeds = (
            read_feed(spark, data_dir, feed).where(batch_number == batch)
            for feed in ("duty_logs", "fleet_events")
        )
        archive_batch(*feeds, archive, batch)

    load_batch(1)
    load_batch(2)
    compact_archive(archive)
    load_batch(2)
    load_batch(3)
    return archive_inventory(archive, AS_OF)


def fleet_event_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current events and their defects after two sync runs: rows synced before the as-of time, then the rest."""
    events_df = read_feed(spark, data_dir, "fleet_events")
    warehouse = Store.scratch(spark, "events")
    is_first_batch = F.col("_synced") < timestamp_ntz_literal(AS_OF)
    for batch_filter in (is_first_batch, ~is_first_batch):
        sync_fleet_events(events_df.where(batch_filter), warehouse)
    return read_records_with_defects(warehouse)


def capped_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips and inspections within the API row limit, and the number of rows the limit drops."""
    events_df = read_feed(spark, data_dir, "fleet_events").select(
        "entity", "id", "date_time", "_synced"
    )
    return limit_rows_per_group(
        events_df,
        API_ROW_LIMIT,
        "entity",
        [TRIP, INSPECTION],
        "date_time",
        ["id", "_synced"],
    )


def known_driver_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips and inspections that belong to a known driver."""
    records_df = filter_known_drivers(
        filter_by_entity(read_feed(spark, data_dir, "fleet_events"), TRIP, INSPECTION)
    )
    return reshape.normalize_refs(records_df).select(
        "entity",
        "id",
        "driver_id",
        "device_id",
        "date_time",
        "detail.distance_km",
        "_synced",
    )


def exception_events_for_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of known drivers' exception events for the watched safety rules."""
    exceptions_df = filter_events_by_rules(
        read_feed(spark, data_dir, "fleet_events"), since=BACKFILL_FROM
    )
    return reshape.normalize_refs(exceptions_df).select(
        "id",
        "rule_id",
        "driver_id",
        "device_id",
        "date_time",
        "detail.ended_at",
        "_synced",
    )


def violations_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of duty-status violations for users in the registry."""
    users_df = get_user_records(read_feed(spark, data_dir, "fleet_registry"))
    violations_df = filter_violations_by_users(
        read_feed(spark, data_dir, "fleet_events"), users_df, BACKFILL_FROM, AS_OF
    )
    return violations_df.select(
        "id", "user_id", "date_time", "detail.category", "_synced"
    )


def temporals_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event feed with all timestamps, including nested ones, formatted as ISO strings."""
    events_df = read_feed(spark, data_dir, "fleet_events")
    return reshape.temporals_to_iso(
        events_df.select("id", "entity", "date_time", "detail", "_synced")
    )


def driver_safety_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, distance, watched exceptions, violations and reported defects per driver."""
    return build_safety_scorecard(read_feed(spark, data_dir, "fleet_events"))


def lookback_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records that arrive too late for the extracts' lookback windows."""
    events_df = read_feed(spark, data_dir, "fleet_events")
    logs_df = read_feed(spark, data_dir, "duty_logs")
    return count_lookback_misses(events_df, logs_df, EVENT_LOOKBACK, DAILY_LOOKBACK)


def approx_daily_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct logs, drivers and devices per day in the duty-log feed."""
    return estimate_daily_activity(read_feed(spark, data_dir, "duty_logs"))


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each telematics feed's ingestion delay, to help size its lookback window."""
    return estimate_ingestion_delays(
        read_feed(spark, data_dir, "fleet_events"),
        read_feed(spark, data_dir, "duty_logs"),
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys (shared accounts, devices and sentinels) that account for at least 1% of the duty logs."""
    return find_heavy_hitters(read_feed(spark, data_dir, "duty_logs"))
