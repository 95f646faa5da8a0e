"""Predefined warehouse-wide queries over a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.times import timestamp_ntz_literal
from feedyard.operators import stats
from feedyard.operators.reshape import union_with_label
from feedyard.plans.timeoff.staging import FULL, RECENT, filter_by_feed, stage_by_feed
from feedyard.plans.warehouse.sync_all import sync_warehouse
from feedyard.settings import AS_OF
from feedyard.sources.feeds import read_feed, stage_feed
from feedyard.sources.store import Store

STAGED_FEEDS = ("profile_log", "group_log", "profile_groups", "device_status")
LOADED_FEEDS = ("timeoff_staging", *STAGED_FEEDS, "duty_logs", "fleet_events")


def warehouse_sync_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all five warehouse tables and report the size and freshness of each."""
    staging = Store.scratch(spark, "staging")
    for feed in STAGED_FEEDS:
        stage_feed(staging, data_dir, feed)
    stage_by_feed(read_feed(spark, data_dir, "timeoff_staging"), staging)
    return sync_warehouse(staging, Store.scratch(spark, "warehouse"), AS_OF.isoformat())


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sync time of each loaded table and its age in whole seconds."""
    freshness_df = union_with_label(
        {
            feed: stats.compute_freshness(read_feed(spark, data_dir, feed))
            for feed in LOADED_FEEDS
        },
        "table_name",
    )
    age_seconds = (timestamp_ntz_literal(AS_OF) - F.col("last_synced")).cast("long")
    return freshness_df.select(
        "table_name", "last_synced", age_seconds.alias("age_seconds")
    )


def staging_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics that determine whether each batch staging table is refreshed or pruned."""
    staging_dfs = _read_batch_staging(spark, data_dir)
    return union_with_label(
        {name: stats.staging_stats(df) for name, df in staging_dfs.items()},
        "staging_name",
    )


def staging_batch_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each staged batch, to detect a truncated extract before it overwrites or soft-deletes rows."""
    return stats.compare_batch_volumes(
        union_with_label(_read_batch_staging(spark, data_dir), "staging_name"),
        "staging_name",
    )


def _read_batch_staging(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    timeoff_df = read_feed(spark, data_dir, "timeoff_staging")
    return {
        "timeoff_recent": filter_by_feed(timeoff_df, RECENT),
        "timeoff_full": filter_by_feed(timeoff_df, FULL),
        "group_log": read_feed(spark, data_dir, "group_log"),
        "device_status": read_feed(spark, data_dir, "device_status"),
    }
