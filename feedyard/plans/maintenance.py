"""Schema-agnostic maintenance jobs that keep a target table in sync with its staging table.

Every job publishes the target table before pruning staging, and prunes only the rows it has read. An interrupted
run therefore loses no data, loads can run concurrently, and a rerun completes the work.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.columns import (
    add_null_columns,
    create_empty_df,
    cast_columns,
    find_cast_failures,
)
from feedyard.operators.lookup import with_match_flag
from feedyard.operators.merge import is_absent
from feedyard.operators.versions import (
    LOG_ORDER,
    filter_latest_batch,
    latest_per_key,
    filter_live_records,
)
from feedyard.plans.deleting import delete_where
from feedyard.plans.merging import MergeSpec, source_col, merge_into
from feedyard.session import persisted, get_max_partition_bytes
from feedyard.sources.store import TableChange, Snapshot, Table, partition_of

# A file counts as small if more than this many files of its size fit in one read task.
SMALL_FILES_PER_TASK = 16


class StagingSnapshot:
    """A snapshot of a batch staging table, taken at the start of a job."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot
        stats = snapshot.rows.select(
            F.count("*"), F.min("_batch"), F.max("_batch")
        ).first()
        self.row_count, self.oldest, self.newest = stats

    def latest(self) -> DataFrame:
        return filter_latest_batch(self._snapshot.rows, newest=self.newest)

    def prune(self) -> None:
        """Delete all batches older than the latest one."""
        if self.oldest != self.newest:
            delete_where(self._snapshot, F.col("_batch") < self.newest)


def sync_change_log(
    table: Table,
    log: Table,
    key: str = "id",
    *,
    keep_deleted: bool = False,
    deny: Sequence[str] = (),
) -> None:
    """Upsert the latest version of each key in a change log, delete all other keys, and prune the log.

    A key whose latest version is a tombstone is also deleted, unless ``keep_deleted`` retains it as a soft-deleted
    row. Only buckets with changed keys are rewritten. The log retains every row from the oldest stored version onward.
    """
    log_snapshot = log.snapshot()
    allowed_df = log_snapshot.rows.where(
        F.col(key).isNotNull() & ~F.col(key).isin(*deny)
    )
    latest_df = latest_per_key(allowed_df, [key], LOG_ORDER)
    current_df = latest_df if keep_deleted else filter_live_records(latest_df, key)
    merge_into(
        table,
        current_df,
        MergeSpec([key], deletes=source_col(key).isNull()),
        log_snapshot.schema,
    )
    prune_history(log_snapshot, table.read())


def prune_history(
    log: Snapshot, current_df: DataFrame, synced_col: str = "_synced"
) -> None:
    """Delete log rows synced before the oldest current row. Does nothing if there are no current rows."""
    (min_synced,) = current_df.select(F.min(synced_col).cast("string")).first()
    if min_synced is not None:
        delete_where(
            log,
            F.col(synced_col) < F.lit(min_synced).cast(log.schema[synced_col].dataType),
        )


def refresh_snapshot(table: Table, staging: Table) -> None:
    """Overwrite a table with the latest staged batch, then prune staging. Does nothing if staging is empty."""
    staging_snapshot = StagingSnapshot(staging.snapshot())
    if staging_snapshot.row_count:
        table.replace(staging_snapshot.latest())
        staging_snapshot.prune()


def drain_staging(table: Table, staging: Table) -> None:
    """Overwrite a table with all staged rows, then clear staging. Does nothing if staging is empty."""
    staging_snapshot = staging.snapshot()
    if not staging_snapshot.rows.isEmpty():
        table.replace(staging_snapshot.rows)
        staging_snapshot.rewrite(None)


def prune_staging(staging: Table) -> None:
    """Prune a staging table, keeping only the latest batch and rows with a null batch."""
    StagingSnapshot(staging.snapshot()).prune()


def delete_absent_rows(
    table: Table, source: DataFrame, key: str, *, skip_if_empty: bool = False
) -> None:
    """Hard-delete target rows whose key is known to be missing from the source.

    The rows are found by joining on the key column alone, and only directories with deleted rows are rewritten.
    """
    with persisted(source.select(key).distinct()) as keys_df:
        delete_condition = is_absent(
            keys_df, key, F.col("_listed"), skip_if_empty=skip_if_empty
        )
        delete_where(
            table.snapshot(),
            delete_condition,
            lambda df: with_match_flag(df, keys_df, [key], "_listed"),
        )


def copy_table(source: Table, target: Table) -> None:
    """Create ``target`` as an independent copy of ``source``. Fails if the target already exists."""
    target.create(source.read())


def compact_table(table: Table) -> None:
    """Compact the small files left by incremental writes. Files that are already large enough are not rewritten.

    Each landed batch is compacted separately, so a retry can still find and replace it.
    """
    small_by_label = {
        label: small_files(subset)
        for label, subset in table.snapshot().shares().items()
    }
    changes = [
        subset.rewriting(subset.table.rebalanced(subset.rows), label)
        for label, subset in small_by_label.items()
        if subset.paths
    ]
    if changes:
        table.store.publish(changes)


def small_files(stored: Snapshot) -> Snapshot:
    """Filter a snapshot to directories of small files, in partitions that have more than one such file to compact."""
    max_bytes = get_max_partition_bytes(stored.table.spark) // SMALL_FILES_PER_TASK
    sizes_per_path = map(stored.file_sizes, stored.paths)
    small_file_counts = {
        path: len(sizes)
        for path, sizes in zip(stored.paths, sizes_per_path, strict=True)
        if sum(sizes) < max_bytes * len(sizes)
    }
    partition_by_path = {
        path: stored.table.partition_by and partition_of(path)
        for path in small_file_counts
    }
    files_per_partition = Counter(
        partition_by_path[path] for path in Counter(small_file_counts).elements()
    )
    return stored.where(
        lambda path: path in small_file_counts
        and files_per_partition[partition_by_path[path]] > 1
    )


def migrate_table(
    table: Table,
    *,
    add: Mapping[str, str] | None = None,
    retype: Mapping[str, str] | None = None,
    strict: bool = True,
    report: Table | None = None,
) -> None:
    """Atomically add null columns to a table and cast existing columns to new types.

    Adding columns only changes the stored schema, since a column missing from a file is read as null. Cast failures
    are written to ``report`` first. If ``strict``, they then abort the migration and leave the table unchanged;
    otherwise the values become null. Stop the table's loaders before migrating.
    """

    def apply_migration(df: DataFrame) -> DataFrame:
        return cast_columns(
            add_null_columns(df, add or {}), retype or {}, strict=strict
        )

    snapshot = table.snapshot()
    if report and retype:
        report.replace(find_cast_failures(snapshot.rows, retype))
    schema = apply_migration(create_empty_df(table.spark, snapshot.schema)).schema
    # Adopted files may contain columns outside the table schema, and adding a column must not expose that data.
    to_rewrite = snapshot if retype else snapshot.where(snapshot.adopted.__contains__)
    changes = [
        TableChange(
            snapshot.table, schema, apply_migration(subset.rows), subset.paths, label
        )
        for label, subset in to_rewrite.shares().items()
    ]
    table.store.publish(changes or [TableChange(snapshot.table, schema)])
