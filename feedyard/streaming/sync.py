"""Apply streaming staging data to the stored tables."""

from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedyard.operators.versions import LOG_ORDER, is_live_record, prune_old_batches
from feedyard.plans.duty.logs import VERSION_ORDER, flatten_duty_logs
from feedyard.plans.maintenance import refresh_snapshot
from feedyard.plans.merging import source_col, target_col
from feedyard.plans.timeoff.staging import (
    FULL,
    RECENT,
    filter_by_feed,
    get_latest_batch_per_feed,
)
from feedyard.plans.timeoff.sync import MERGE_KEYS, reconcile_requests
from feedyard.settings import DENIED_PROFILES, LOCAL_ZONE
from feedyard.sources.feeds import (
    DEVICE_STATUS_SCHEMA,
    DUTY_LOGS_SCHEMA,
    PROFILE_LOG_SCHEMA,
    TIMEOFF_STAGING_SCHEMA,
)
from feedyard.sources.store import PARTITION_BY_BATCH, Table
from feedyard.streaming.increments import (
    FileStream,
    MicroBatch,
    stream_upsert_by_key,
    stream_upsert_events,
    plan_latest_batch_changes,
)


def follow_device_snapshots(
    source: FileStream, staging: Table, table: Table
) -> StreamingQuery:
    """Overwrite the device status table whenever a newer snapshot arrives, and prune old batches from staging."""
    staging = staging.partitioned(PARTITION_BY_BATCH)

    def process_batch(batch: MicroBatch) -> None:
        batch.publish_once(
            staging.store,
            lambda batch_df: [staging.appending(prune_old_batches(batch_df))],
        )
        refresh_snapshot(table, staging)

    return source.start(source.read(table.spark, DEVICE_STATUS_SCHEMA), process_batch)


def follow_profiles(
    source: FileStream, table: Table, deny: Sequence[str] = DENIED_PROFILES
) -> StreamingQuery:
    """Apply a streaming profile change log to the profile table with upserts and hard deletes.

    Tombstones are removed from the table but kept in streaming state, so a late-arriving older version cannot restore
    a deleted profile.
    """
    return stream_upsert_by_key(
        source,
        source.read(table.spark, PROFILE_LOG_SCHEMA),
        table,
        ["id"],
        LOG_ORDER,
        is_live_record(deny=deny),
    )


def follow_duty_logs(
    source: FileStream, table: Table, zone: str = LOCAL_ZONE
) -> StreamingQuery:
    """Upsert the latest flattened record for each duty log from a stream of overlapping extracts and edits.

    The table is partitioned by UTC date. A micro-batch rewrites the partitions of its logs, including any partition
    that an edit moves a log out of.
    """
    flattened_df = flatten_duty_logs(
        source.read(table.spark, DUTY_LOGS_SCHEMA), zone, "_synced"
    )
    return stream_upsert_events(
        source,
        flattened_df,
        table.partitioned("date(log_datetime_utc)"),
        ["log_id"],
        VERSION_ORDER,
    )


def follow_timeoff(source: FileStream, table: Table, report: Table) -> StreamingQuery:
    """Reconcile the time-off table against the full and recent feeds as they stream in, merging every recent batch.

    ``report`` stores the keys of the latest full report. Only rows from that report, or a newer one, trigger a recheck
    of the whole table. Other micro-batches read only the buckets of their requests. Only changed buckets are written.
    """
    is_newer = F.struct(source_col("_batch"), source_col("_index")) >= F.struct(
        target_col("_batch"), target_col("_index")
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows.dropna(subset="_batch")
        changes_df = filter_by_feed(batch_df, RECENT)
        report_keys_df = filter_by_feed(batch_df, FULL).select(*MERGE_KEYS, "_batch")
        latest_batches = get_latest_batch_per_feed(batch_df)
        if FULL in latest_batches:
            batch.publish_once(
                report.store,
                lambda _: plan_latest_batch_changes(
                    report, report_keys_df, latest_batches[FULL]
                ),
            )
        stored_report_df = report.read(report_keys_df.schema)
        is_new_report = (
            FULL in latest_batches
            and not stored_report_df.where(
                F.col("_batch") == latest_batches[FULL]
            ).isEmpty()
        )
        if is_new_report or RECENT in latest_batches or not table.exists():
            reconcile_requests(
                table,
                changes_df,
                stored_report_df,
                takes=is_newer,
                keeps_flag=False,
                flag_all=is_new_report,
            )

    return source.start(source.read(table.spark, TIMEOFF_STAGING_SCHEMA), process_batch)
