"""Run the five warehouse syncs from one entry point."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedyard.operators.reshape import union_with_label
from feedyard.operators.stats import compute_freshness
from feedyard.operators.versions import filter_earliest_batch
from feedyard.plans.hr.groups import sync_groups
from feedyard.plans.hr.profiles import sync_profiles
from feedyard.plans.maintenance import drain_staging, refresh_snapshot
from feedyard.plans.timeoff.staging import FULL, RECENT, get_feed_table
from feedyard.plans.timeoff.sync import build_initial_table, sync_timeoff
from feedyard.sources.feeds import TIMEOFF_REQUESTS_SCHEMA
from feedyard.sources.store import Store, Table


def _sync_timeoff(table: Table, staging: Store) -> None:
    full = get_feed_table(staging, FULL)
    if not table.exists():
        table.create(
            build_initial_table(
                filter_earliest_batch(full.read(TIMEOFF_REQUESTS_SCHEMA))
            )
        )
    sync_timeoff(table, get_feed_table(staging, RECENT), full)


# Maps each warehouse table to the function that syncs it from the staging store, in execution order.
SYNC_JOBS: dict[str, Callable[[Table, Store], None]] = {
    "profile": lambda table, staging: sync_profiles(
        table, staging.table("profile_log")
    ),
    "group_data": lambda table, staging: sync_groups(table, staging.table("group_log")),
    "profile_group": lambda table, staging: drain_staging(
        table, staging.table("profile_groups")
    ),
    "device_status": lambda table, staging: refresh_snapshot(
        table, staging.table("device_status")
    ),
    "time_off_event": _sync_timeoff,
}


def sync_warehouse(staging: Store, warehouse: Store, run_id: str) -> DataFrame:
    """Sync every warehouse table from its staging table, and report each one's size and freshness.

    The run stops at the first error. Completed syncs are checkpointed under ``run_id``, so a retry with
    the same ID skips them and runs the remaining ones.
    """
    if staging.folder == warehouse.folder:
        raise ValueError("staging and the warehouse need separate folders")
    for name, sync_job in SYNC_JOBS.items():
        checkpoint_key = f"{name}/finished run"
        if warehouse.mark(checkpoint_key) != run_id:
            sync_job(warehouse.table(name), staging)
            warehouse.publish([], {checkpoint_key: run_id})
    return union_with_label(
        {
            name: compute_freshness(warehouse.table(name).read("_synced timestamp_ntz"))
            for name in SYNC_JOBS
        },
        "table_name",
    )
