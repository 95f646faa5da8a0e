"""Incrementally sync the time-off table.

The service emits no delete events; a withdrawn request is simply omitted from the report. Changes are therefore
upserted from the small recent feed, and requests missing from the full report are soft-deleted.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.operators.columns import add_null_columns
from feedyard.operators.lookup import with_match_flag
from feedyard.operators.versions import latest_per_key
from feedyard.plans.maintenance import StagingSnapshot, migrate_table
from feedyard.plans.merging import MergeSpec, source_col, merge_into
from feedyard.plans.timeoff.report import RECENT_DAYS, timeoff_feeds
from feedyard.session import run_in_parallel
from feedyard.sources.feeds import TIMEOFF_REQUESTS_SCHEMA
from feedyard.sources.landing import LandingBatch
from feedyard.sources.parquet_files import read_parquet_by_name
from feedyard.sources.store import Store, Table

MERGE_KEYS = ("record_id",)
FLAG = "record_deleted"
TIMEOFF_TABLE_SCHEMA = f"{TIMEOFF_REQUESTS_SCHEMA}, {FLAG} boolean"

# Only requests submitted after this date can be soft-deleted. The values are compared as strings.
SOFT_DELETE_CUTOFF_DATE = "2024-01-01"


def is_soft_delete_eligible() -> Column:
    """Return whether a request is recent enough to be soft-deleted when it is missing from the full report."""
    return F.col("date_submitted") > SOFT_DELETE_CUTOFF_DATE


def get_latest_requests(df: DataFrame) -> DataFrame:
    """Deduplicate requests, keeping the latest row by ``_batch`` and then ``_index``."""
    return latest_per_key(df, MERGE_KEYS, ["_batch", "_index"])


def build_initial_table(df: DataFrame) -> DataFrame:
    """Build the initial time-off table from staged rows, with a null soft-delete flag."""
    return add_null_columns(get_latest_requests(df), {FLAG: "boolean"})


def reconcile_requests(
    table: Table,
    changes_df: DataFrame,
    report: DataFrame,
    *,
    takes: Column | bool = True,
    keeps_flag: bool = True,
    flag_all: bool = True,
) -> None:
    """Upsert ``changes_df``, soft-delete requests missing from the full ``report``, and restore those present in it.

    This uses a single join that does not shuffle the target table, and only buckets with changed rows are rewritten.
    A change is applied only where ``takes`` is true. Requests too old for soft deletion retain their flag if
    ``keeps_flag`` is true; otherwise it is set to null. With ``flag_all=False``, the table is assumed to be
    reconciled with this report already, so only the changed requests are evaluated.
    """
    upserts_df = get_latest_requests(changes_df).withColumn("_changed", F.lit(True))
    if flag_all:
        report_keys_df = (
            report.select(*MERGE_KEYS).distinct().withColumn("_reported", F.lit(True))
        )
        source_df = upserts_df.join(report_keys_df, list(MERGE_KEYS), "full_outer")
    else:
        source_df = with_match_flag(upserts_df, report, MERGE_KEYS, "_reported")
    is_missing = ~source_col("_reported").eqNullSafe(True)
    is_deleted = F.when(is_soft_delete_eligible(), is_missing).otherwise(
        F.col(FLAG) if keeps_flag else None
    )
    merge_spec = MergeSpec(
        MERGE_KEYS,
        takes=source_col("_changed") & takes,
        sets={FLAG: is_deleted},
        only_incoming=not flag_all,
    )
    merge_into(table, source_df, merge_spec, TIMEOFF_TABLE_SCHEMA)


def sync_timeoff(
    table: Table, recent: Table, full: Table, *, skip_empty_report: bool = False
) -> None:
    """Upsert the latest recent batch, soft-delete requests missing from the latest full report, and prune both staging tables.

    An empty report soft-deletes every eligible request, unless ``skip_empty_report`` is set to treat it as a failed
    extract. Nothing is written to the table if no request changes.
    """
    snapshots = run_in_parallel(
        table.spark,
        StagingSnapshot,
        [
            staging_table.snapshot(TIMEOFF_REQUESTS_SCHEMA)
            for staging_table in (recent, full)
        ],
    )
    changes_df, report_df = (snapshot.latest() for snapshot in snapshots)
    if skip_empty_report and report_df.isEmpty():
        merge_into(
            table,
            get_latest_requests(changes_df),
            MergeSpec(MERGE_KEYS, only_incoming=True),
            TIMEOFF_TABLE_SCHEMA,
        )
    else:
        reconcile_requests(table, changes_df, report_df)
    run_in_parallel(table.spark, StagingSnapshot.prune, snapshots)


def load_timeoff_report(
    pages: DataFrame,
    landing: Store,
    recent: Table,
    full: Table,
    table: Table,
    batch: int,
    as_of: datetime,
    recent_days: int = RECENT_DAYS,
) -> None:
    """Land the raw report as a batch, load it into staging, and sync the time-off table.

    Each staging table tracks a batch watermark, so a restart never loads a batch twice. Values that cannot
    be cast to their column's type are staged as null; the landed files retain the raw strings.
    """
    pending_tables = {
        name: staging_table
        for name, staging_table in {
            "timeoff_recent": recent,
            "timeoff_full": full,
        }.items()
        if (watermark := staging_table.store.mark(_batch_watermark_key(staging_table)))
        is None
        or watermark < batch
    }
    landing_batch = LandingBatch(landing, "timeoff", batch)
    if pending_tables:
        with timeoff_feeds(pages, as_of, recent_days) as feeds:
            landing_batch.land(feeds, as_of)

    def load_staging_table(name: str) -> None:
        (path,) = landing_batch.read(name).locations
        landed_df = read_parquet_by_name(
            table.spark, path, TIMEOFF_REQUESTS_SCHEMA, strict=False
        )
        pending_tables[name].append(
            landed_df, {_batch_watermark_key(pending_tables[name]): batch}
        )

    run_in_parallel(table.spark, load_staging_table, pending_tables)
    sync_timeoff(table, recent, full)


def migrate_timeoff_table(table: Table, report: Table, *, strict: bool = True) -> None:
    """Add the soft-delete column to a legacy time-off table and cast ``leave_start`` and ``leave_end`` to dates.

    Invalid date strings are recorded in ``report``. They abort the migration if ``strict``, and otherwise become null.
    """
    date_column_types = {"leave_start": "date", "leave_end": "date"}
    migrate_table(
        table,
        add={FLAG: "boolean"},
        retype=date_column_types,
        strict=strict,
        report=report,
    )


def _batch_watermark_key(staging_table: Table) -> str:
    return f"{staging_table.name}/loaded batch"
