"""Archive every telematics reading in one table per entity, partitioned by UTC event date.

Late-arriving readings are written to the partition of their event date, so a time window reads only the dates it covers.
Readings with a null timestamp get their own partition. Each batch adds small files to the partitions it writes to, and
compaction merges them. Every job commits all entities atomically, so a failure neither loses nor duplicates rows.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.columns import create_empty_df
from feedyard.operators.filters import TimeRange
from feedyard.plans.deleting import plan_delete
from feedyard.plans.duty.logs import REFRESH_LOOKBACK
from feedyard.plans.maintenance import small_files
from feedyard.plans.telematics.events import (
    EXCEPTION,
    INSPECTION,
    TRIP,
    VIOLATION,
    filter_by_entity,
)
from feedyard.plans.telematics.extract import EVENT_LOOKBACK
from feedyard.session import run_in_parallel
from feedyard.sources.store import TableChange, Snapshot, Store, label_of, partition_of

DUTY_LOG = "DutyStatusLog"
EVENT_ENTITIES = (TRIP, INSPECTION, EXCEPTION, VIOLATION)
ENTITIES = (DUTY_LOG, *EVENT_ENTITIES)

EVENT_DAY_PARTITION = "date(date_time)"

# A directory is labelled with its batch number or, after compaction, with the highest batch merged into it.
_LANDED, _MERGED = "batch-", "upto-"

_INVENTORY_SCHEMA = (
    "entity string, event_day date, _batch long, id string, in_window boolean"
)


def archive_batch(
    logs: DataFrame, events: DataFrame, archive: Store, batch: int
) -> None:
    """Archive a numbered batch of duty logs and fleet events, replacing any previous attempt at the same batch.

    This stays idempotent after compaction: compacted partitions with rows from this batch are rewritten without them.
    """
    archive_by_day(
        {DUTY_LOG: logs}
        | {entity: filter_by_entity(events, entity) for entity in EVENT_ENTITIES},
        archive,
        batch,
    )


def archive_by_day(
    dfs_by_entity: Mapping[str, DataFrame], archive: Store, batch: int
) -> None:
    """Archive readings for arbitrary entities, like ``archive_batch``. Each DataFrame needs a ``date_time`` column."""

    def plan_entity_changes(entity: str) -> list[TableChange]:
        batch_df = dfs_by_entity[entity].withColumn("_batch", F.lit(batch).cast("long"))
        label = f"{_LANDED}{batch}"
        snapshot = archive.table(entity, partition_by=EVENT_DAY_PARTITION).snapshot(
            batch_df.schema
        )
        compacted = snapshot.where(
            lambda path: label_of(path).startswith(_MERGED)
            and _parse_max_batch(path) >= batch
        )
        batch_change = snapshot.labelled(label).rewriting(
            snapshot.table.rebalanced(batch_df), label
        )
        return [batch_change, *plan_delete(compacted, F.col("_batch") == batch)]

    archive.publish(
        [
            change
            for changes in run_in_parallel(
                archive.spark, plan_entity_changes, dfs_by_entity
            )
            for change in changes
        ]
    )


def compact_archive(archive: Store) -> None:
    """Compact small files in each daily partition that needs it. Rows keep their batch number."""

    def plan_compaction(snapshot: Snapshot) -> TableChange:
        return snapshot.rewriting(
            snapshot.table.rebalanced(snapshot.rows),
            f"{_MERGED}{max(map(_parse_max_batch, snapshot.paths))}",
        )

    batch_snapshots = [
        snapshot.where(lambda path: label_of(path).startswith((_LANDED, _MERGED)))
        for snapshot in _day_partitioned_snapshots(archive)
    ]
    if changes := [
        plan_compaction(snapshot)
        for snapshot in map(small_files, batch_snapshots)
        if snapshot.paths
    ]:
        archive.publish(changes)


def read_archive_window(archive: Store, entity: str, period: TimeRange) -> DataFrame:
    """Read an entity's archived readings for a period. Partitions outside the period are neither listed nor opened."""
    pruned_snapshot = (
        archive.table(entity)
        .snapshot()
        .where(lambda path: period.touches(partition_of(path)))
    )
    return period.cut(pruned_snapshot.rows, "date_time")


def get_lookback_period(entity: str, as_of: datetime) -> TimeRange:
    """Return an entity's default lookback window. It is open-ended for duty logs and exceptions, to allow for clock skew."""
    start = as_of - (REFRESH_LOOKBACK if entity == DUTY_LOG else EVENT_LOOKBACK)
    return TimeRange(start, None if entity in (DUTY_LOG, EXCEPTION) else as_of)


def archive_inventory(archive: Store, as_of: datetime) -> DataFrame:
    """Count rows, distinct ids and rows in the default lookback window, per entity, day and batch."""

    def select_inventory_columns(
        df: DataFrame, entity: str, in_window: bool
    ) -> DataFrame:
        return df.select(
            F.lit(entity), F.expr(EVENT_DAY_PARTITION), "_batch", "id", F.lit(in_window)
        )

    archived_dfs = [
        select_inventory_columns(snapshot.rows, snapshot.table.name, False)
        for snapshot in _day_partitioned_snapshots(archive)
    ]
    entities = [snapshot.table.name for snapshot in _day_partitioned_snapshots(archive)]
    window_dfs = [
        select_inventory_columns(
            read_archive_window(archive, name, get_lookback_period(name, as_of)),
            name,
            True,
        )
        for name in entities
    ]
    combined_df = reduce(
        DataFrame.union,
        archived_dfs + window_dfs,
        create_empty_df(archive.spark, _INVENTORY_SCHEMA),
    )
    return combined_df.groupBy("entity", "event_day", "_batch").agg(
        F.count_if(~F.col("in_window")).alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        F.count_if("in_window").alias("window_rows"),
    )


def _day_partitioned_snapshots(archive: Store) -> list[Snapshot]:
    return [
        snapshot
        for snapshot in archive.snapshots().values()
        if snapshot.table.partition_by == EVENT_DAY_PARTITION
    ]


def _parse_max_batch(path: str) -> int:
    return int(label_of(path).partition("-")[2])
