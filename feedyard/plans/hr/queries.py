"""Predefined HR queries over a directory of raw feeds."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.times import timestamp_ntz_literal
from feedyard.operators.reshape import explode_page_records, union_with_label
from feedyard.plans.hr.extract import (
    PROFILES_PER_EXTRACT,
    extract_hr,
    get_recent_profiles,
)
from feedyard.plans.hr.groups import (
    build_staff_table,
    compare_headcounts,
    get_current_groups,
    sync_groups,
)
from feedyard.plans.hr.profiles import (
    get_current_profiles,
    preview_profile_sync,
    prune_profile_log,
    sync_profiles,
    build_validity_periods,
)
from feedyard.plans.maintenance import (
    copy_table,
    delete_absent_rows,
    drain_staging,
    refresh_snapshot,
)
from feedyard.settings import AS_OF, AS_OF_BATCH
from feedyard.sources.feeds import read_feed, stage_feed
from feedyard.sources.store import (
    PARTITION_BY_SYNC_DAY,
    PARTITION_BY_SYNC_WEEK,
    Store,
    Table,
)

SECOND_LOG_DELIVERY_START = datetime(2024, 10, 28)
SECOND_LINK_DELIVERY_START = datetime(2024, 11, 3)


def hr_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one HR batch with the 400 most recently updated profiles and return the union of its four tables."""
    landing = Store.scratch(spark, "landing")
    extract_hr(
        read_feed(spark, data_dir, "api_pages"),
        landing,
        AS_OF_BATCH,
        AS_OF,
        max_profiles=PROFILES_PER_EXTRACT,
    )

    entity_columns = [
        F.col("id").alias("record_id"),
        F.lit(None).cast("string").alias("date_updated"),
    ]
    request_columns = ["record_id", "date_updated"]
    columns_by_feed = {
        "profiles": entity_columns,
        "groups": entity_columns,
        "timeoff_recent": request_columns,
        "timeoff_full": request_columns,
    }
    snapshots = landing.snapshots()
    return union_with_label(
        {
            name: snapshots[name].rows.select(
                *columns_by_feed[name], "_batch", "_synced"
            )
            for name in columns_by_feed
        },
        "feed",
    )


def most_recent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 400 most recently updated profiles from the paginated HR feed."""
    fields = ("id", "user_status", "first_name", "last_name", "email", "updated_at")
    profiles = explode_page_records(
        read_feed(spark, data_dir, "api_pages"), "profiles", *fields
    )
    return get_recent_profiles(profiles, rank="recency_rank").select(
        "recency_rank", *fields
    )


def profile_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile table after incrementally syncing its change log in two deliveries."""
    return _sync_deliveries(
        read_feed(spark, data_dir, "profile_log"),
        SECOND_LOG_DELIVERY_START,
        sync_profiles,
    )


def profile_sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, updates and deletes that the second change log delivery would apply to the profile table."""
    log = read_feed(spark, data_dir, "profile_log")
    return preview_profile_sync(
        get_current_profiles(
            log.where(
                F.col("_synced") < timestamp_ntz_literal(SECOND_LOG_DELIVERY_START)
            )
        ),
        log,
    )


def group_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group table after incrementally syncing its change log in two deliveries."""
    return _sync_deliveries(
        read_feed(spark, data_dir, "group_log"), SECOND_LOG_DELIVERY_START, sync_groups
    )


def profile_group_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link table after two deliveries overwrite it and a third run finds staging empty."""
    links = read_feed(spark, data_dir, "profile_groups")
    return _sync_deliveries(
        links, SECOND_LINK_DELIVERY_START, drain_staging, idle_runs=1
    )


def group_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the group snapshot as a copy of staging, overwrite it with the latest daily extract, and return it."""
    store = Store.scratch(spark, "groups")
    staging = stage_feed(store, data_dir, "group_log")
    snapshot = store.table("group_snapshot")
    copy_table(staging, snapshot)
    refresh_snapshot(snapshot, staging)
    return snapshot.read()


def delete_absent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link table after deleting orphaned links to groups that no longer exist."""
    links = stage_feed(Store.scratch(spark, "links"), data_dir, "profile_groups")
    groups = get_current_groups(read_feed(spark, data_dir, "group_log"))
    delete_absent_rows(links, groups.select(F.col("id").alias("group_id")), "group_id")
    return links.read()


def prune_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to the profile change log and return the remaining rows."""
    log = Store.scratch(spark, "profiles").table(
        "profile_log", partition_by=PARTITION_BY_SYNC_DAY
    )
    log.create(read_feed(spark, data_dir, "profile_log"))
    prune_profile_log(log)
    return log.read().select("id", "_synced", "_index", "_deleted", "user_status")


def staff_view_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the denormalized table of employees by work location."""
    table = Store.scratch(spark, "staff").table("staff")
    build_staff_table(
        get_current_profiles(read_feed(spark, data_dir, "profile_log")),
        read_feed(spark, data_dir, "profile_groups"),
        get_current_groups(read_feed(spark, data_dir, "group_log")),
        table,
    )
    return table.read()


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each employee's status, job and salary."""
    return build_validity_periods(read_feed(spark, data_dir, "profile_log"))


def group_headcount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current group's reported member count with its number of linked current profiles."""
    return compare_headcounts(
        get_current_groups(read_feed(spark, data_dir, "group_log")),
        read_feed(spark, data_dir, "profile_groups"),
        get_current_profiles(read_feed(spark, data_dir, "profile_log")),
    )


def _sync_deliveries(
    feed: DataFrame,
    split_time: datetime,
    sync_fn: Callable[[Table, Table], None],
    idle_runs: int = 0,
) -> DataFrame:
    """Stage a feed in two deliveries, split by sync time, and run ``sync_fn`` on a scratch table after each."""
    store = Store.scratch(feed.sparkSession, "sync")
    table = store.table("current")
    staging = store.table("staging", partition_by=PARTITION_BY_SYNC_WEEK)
    is_first_delivery = F.col("_synced") < timestamp_ntz_literal(split_time)
    for delivery_filter in (is_first_delivery, ~is_first_delivery):
        staging.append(feed.where(delivery_filter))
        sync_fn(table, staging)
    for _ in range(idle_runs):
        sync_fn(table, staging)
    return table.read(feed.schema)
