"""Sync the profile and time-off tables and register them in the catalog for SQL access."""

from collections.abc import Callable

from feedyard.operators.versions import filter_earliest_batch
from feedyard.plans.hr.profiles import sync_profiles
from feedyard.plans.maintenance import migrate_table
from feedyard.plans.timeoff.sync import FLAG, build_initial_table, sync_timeoff
from feedyard.session import run_in_parallel
from feedyard.sources.feeds import TIMEOFF_REQUESTS_SCHEMA
from feedyard.sources.sql_names import name_table
from feedyard.sources.store import Store, Table

PROFILE, TIME_OFF = "profile", "time_off_event"


def publish_warehouse(
    profile_log: Table,
    recent: Table,
    full: Table,
    warehouse: Store,
    database: str,
    *,
    skip_empty_report: bool = False
) -> None:
    """Sync the profile and time-off tables and register them as ``profile`` and ``time_off_event`` in ``database``.

    A new time-off table is initialized from the first full report, and an existing one gets the soft-delete column if
    it is missing. Each catalog entry is updated only after its sync succeeds; on failure it still points to the previous
    data. A failure in one sync does not stop the other. No rows are written when there is no new input.
    """

    def sync_requests(table: Table) -> None:
        if not table.exists():
            table.create(
                build_initial_table(
                    filter_earliest_batch(full.read(TIMEOFF_REQUESTS_SCHEMA))
                )
            )
        elif FLAG not in table.snapshot().schema.names:
            migrate_table(table, add={FLAG: "boolean"})
        sync_timeoff(table, recent, full, skip_empty_report=skip_empty_report)

    sync_jobs: dict[str, Callable[[Table], None]] = {
        PROFILE: lambda table: sync_profiles(table, profile_log),
        TIME_OFF: sync_requests,
    }

    def sync_and_register(table_name: str) -> None:
        sync_jobs[table_name](warehouse.table(table_name))
        name_table(warehouse.table(table_name), database)

    run_in_parallel(warehouse.spark, sync_and_register, sync_jobs)
