"""Predefined time-off queries over a directory of raw feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.times import timestamp_ntz_literal
from feedyard.operators import reports
from feedyard.operators.filters import with_report_time
from feedyard.operators.versions import filter_earliest_batch, filter_latest_batch
from feedyard.plans.maintenance import prune_staging
from feedyard.plans.timeoff.absences import build_absence_calendar
from feedyard.plans.timeoff.audits import (
    find_key_collisions,
    find_missed_updates,
    diff_consecutive_reports,
)
from feedyard.plans.timeoff.recovery import recover_timeoff
from feedyard.plans.timeoff.replay import replay_timeoff
from feedyard.plans.timeoff.report import (
    RECENT_DAYS,
    REJECTED_REPORTS_TABLE,
    find_rejected_reports,
    parse_request_rows,
    find_uncastable_cells,
)
from feedyard.plans.timeoff.staging import (
    FULL,
    RECENT,
    filter_by_feed,
    get_feed_table,
    list_feed_tables,
    read_feeds,
    stage_by_feed,
)
from feedyard.plans.timeoff.sync import (
    FLAG,
    load_timeoff_report,
    get_latest_requests,
    build_initial_table,
    sync_timeoff,
)
from feedyard.session import run_in_parallel
from feedyard.settings import AS_OF, AS_OF_BATCH
from feedyard.sources.feeds import read_feed
from feedyard.sources.store import Store

AUDIT_SCHEMA = "_batch long, table_rows long, flagged_rows long, inserted long, newly_flagged long, restored long"


def report_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time-off report into keyed rows with named columns, quarantining reports that lack a required label."""
    pages = read_feed(spark, data_dir, "api_pages")
    Store.scratch(spark, "reports").table(REJECTED_REPORTS_TABLE).replace(
        find_rejected_reports(pages)
    )
    return parse_request_rows(pages).drop("other_cells")


def timeoff_rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected reports with their missing labels and the number of rows dropped."""
    rejected_df = find_rejected_reports(read_feed(spark, data_dir, "api_pages"))
    return rejected_df.select("page_id", "report_no", "missing_labels", "row_count")


def timeoff_unconvertible_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report values that cannot be cast to the staging schema, with a row count for each."""
    return find_uncastable_cells(read_feed(spark, data_dir, "api_pages"))


def timeoff_recently_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows with a valid update time, flagging those within the recent feed's lookback window."""
    report_df = reports.report_to_rows(
        read_feed(spark, data_dir, "api_pages"), {"Date Updated": "date_updated"}
    )
    is_recent = F.col("updated_at") >= timestamp_ntz_literal(
        AS_OF - timedelta(days=RECENT_DAYS)
    )
    return with_report_time(report_df, "date_updated", "updated_at").withColumn(
        "is_recent", is_recent
    )


def timeoff_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the time-off table from the first full report, run one sync and return the table."""
    staging_df = read_feed(spark, data_dir, "timeoff_staging")
    store = Store.scratch(spark, "timeoff")
    table = store.table("time_off_event")
    recent = get_feed_table(store, RECENT)
    full = get_feed_table(store, FULL)
    store.publish(
        [
            table.replacing(
                build_initial_table(
                    filter_earliest_batch(filter_by_feed(staging_df, FULL))
                )
            ),
            recent.replacing(filter_by_feed(staging_df, RECENT)),
            full.replacing(filter_by_feed(staging_df, FULL)),
        ]
    )
    sync_timeoff(table, recent, full)
    return table.read()


def timeoff_report_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the time-off table from the latest staged report, load the raw report and return the table."""
    staging_df = read_feed(spark, data_dir, "timeoff_staging")
    store = Store.scratch(spark, "timeoff")
    table = store.table("time_off_event")
    table.create(
        build_initial_table(filter_latest_batch(filter_by_feed(staging_df, FULL)))
    )
    load_timeoff_report(
        read_feed(spark, data_dir, "api_pages"),
        Store.scratch(spark, "landing"),
        get_feed_table(store, RECENT),
        get_feed_table(store, FULL),
        table,
        AS_OF_BATCH,
        AS_OF,
    )
    return table.read().select(
        "record_id",
        "guid",
        "leave_type",
        "date_submitted",
        "date_updated",
        "manager_notes",
        "leave_end",
        FLAG,
    )


def timeoff_sync_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one sync per staged batch on a table initialized from the first full report, and return the audit log."""
    staging_df = read_feed(spark, data_dir, "timeoff_staging")
    store = Store.scratch(spark, "timeoff")
    table = store.table("time_off_event")
    audit = store.table("sync_audit")
    table.create(
        build_initial_table(filter_earliest_batch(filter_by_feed(staging_df, FULL)))
    )
    replay_timeoff(staging_df, table, audit)
    return audit.read(AUDIT_SCHEMA)


def timeoff_outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table last synced with the first full report, and return the upserted requests."""
    staging_df = read_feed(spark, data_dir, "timeoff_staging")
    store = Store.scratch(spark, "timeoff")
    table = store.table("time_off_event")
    staging_tables = (get_feed_table(store, RECENT), get_feed_table(store, FULL))
    table.create(
        build_initial_table(filter_earliest_batch(filter_by_feed(staging_df, FULL)))
    )
    pages = read_feed(spark, data_dir, "api_pages")
    return recover_timeoff(
        pages,
        Store.scratch(spark, "landing"),
        *staging_tables,
        table,
        AS_OF_BATCH,
        AS_OF
    )


def leave_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active employees on leave per work location and day, based on the latest full report."""
    requests_df = get_latest_requests(
        filter_latest_batch(
            filter_by_feed(read_feed(spark, data_dir, "timeoff_staging"), FULL)
        )
    )
    return build_absence_calendar(requests_df, read_feed(spark, data_dir, "staff_rows"))


def prune_old_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply batch retention to the time-off staging tables and return the remaining rows."""
    store = Store.scratch(spark, "staging")
    stage_by_feed(read_feed(spark, data_dir, "timeoff_staging"), store)
    run_in_parallel(spark, prune_staging, list_feed_tables(store).values())
    return read_feeds(store).select("feed", "_batch", "_index", "_synced", "record_id")


def timeoff_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests added, removed or changed between consecutive full reports."""
    return diff_consecutive_reports(
        filter_by_feed(read_feed(spark, data_dir, "timeoff_staging"), FULL)
    )


def timeoff_missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests left missing or stale when only the latest recent batch is synced."""
    staging_df = read_feed(spark, data_dir, "timeoff_staging")
    return find_missed_updates(
        filter_by_feed(staging_df, RECENT), filter_by_feed(staging_df, FULL)
    )


def timeoff_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record keys that occur more than once in a batch."""
    return find_key_collisions(read_feed(spark, data_dir, "timeoff_staging"))
