"""Incrementally maintain derived tables from streaming feeds.

Streaming state determines which keys changed, and only the partitions containing those keys are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedyard.functions.times import truncate_to_hour
from feedyard.operators.versions import LOG_ORDER
from feedyard.plans.fleet.devices import flatten_device_status
from feedyard.plans.fleet.registry import with_device_name
from feedyard.plans.telematics.events import filter_events_by_rules
from feedyard.plans.timeoff.staging import (
    MAX_FEEDS,
    filter_by_feed,
    get_feed_table,
    get_latest_batch_per_feed,
)
from feedyard.session import persisted
from feedyard.settings import WATCHED_RULES
from feedyard.sources.feeds import (
    DEVICE_STATUS_SCHEMA,
    FLEET_EVENTS_SCHEMA,
    GROUP_LOG_SCHEMA,
    TIMEOFF_STAGING_SCHEMA,
)
from feedyard.sources.store import TableChange, Store, Table
from feedyard.streaming.increments import (
    FileStream,
    MicroBatch,
    stream_upsert_by_key,
    plan_latest_batch_changes,
    replace_rows_by_key,
)


def follow_groups(source: FileStream, view: Table) -> StreamingQuery:
    """Maintain the latest version of each HR group, including tombstones, from its streaming change log."""
    return stream_upsert_by_key(
        source, source.read(view.spark, GROUP_LOG_SCHEMA), view, ["id"], LOG_ORDER
    )


def follow_timeoff_batches(
    source: FileStream, views: Store, max_feeds: int = MAX_FEEDS
) -> StreamingQuery:
    """Maintain the latest batch of each time-off feed, in one table per feed, from streaming staging rows."""

    def plan_changes(batch_df: DataFrame) -> list[TableChange]:
        return [
            change
            for feed, latest_batch in get_latest_batch_per_feed(
                batch_df, max_feeds
            ).items()
            for change in plan_latest_batch_changes(
                get_feed_table(views, feed),
                filter_by_feed(batch_df, feed),
                latest_batch,
            )
        ]

    return source.start(
        source.read(views.spark, TIMEOFF_STAGING_SCHEMA),
        lambda batch: batch.publish_once(views, plan_changes),
    )


def follow_device_positions(
    source: FileStream, registry: DataFrame, view: Table
) -> StreamingQuery:
    """Maintain the last known position and the name of each device, including devices missing from later snapshots."""
    located_df = flatten_device_status(
        source.read(view.spark, DEVICE_STATUS_SCHEMA)
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    positions_df = located_df.select(
        "device_id",
        "_batch",
        "_index",
        "date_time",
        "latitude",
        "longitude",
        "speed",
        "is_communicating",
    )

    def add_device_name(latest_df: DataFrame) -> DataFrame:
        return with_device_name(latest_df.drop("_index"), registry)

    return stream_upsert_by_key(
        source,
        positions_df,
        view,
        ["device_id"],
        ["_batch", "_index"],
        shape=add_device_name,
    )


def follow_exception_counts(
    source: FileStream, counts: Table, rules: Sequence[str] = WATCHED_RULES
) -> StreamingQuery:
    """Count known drivers' exceptions per rule and hour, deduplicating events that are read more than once."""
    keys, counts = ["rule_id", "hour_start"], counts.partitioned("date(hour_start)")
    hourly_counts_df = (
        filter_events_by_rules(source.read(counts.spark, FLEET_EVENTS_SCHEMA), rules)
        .dropna(subset="date_time")
        .select(
            "id", "rule_id", truncate_to_hour(F.col("date_time")).alias("hour_start")
        )
        .dropDuplicates()
        .groupBy(*keys)
        .agg(F.count("*").alias("event_count"))
    )

    def process_batch(batch: MicroBatch) -> None:
        with persisted(batch.rows) as updates_df:
            replace_rows_by_key(
                counts,
                updates_df.select(*keys),
                updates_df,
                updates_df.select(counts.partition()),
            )

    return source.start(hourly_counts_df, process_batch, "update")
