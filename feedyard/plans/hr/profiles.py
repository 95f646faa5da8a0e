"""The employee profile table and its change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.operators.merge import diff_rows
from feedyard.operators.timeline import Timeline
from feedyard.operators.versions import LOG_ORDER, latest_per_key, filter_live_records
from feedyard.plans.maintenance import prune_history, sync_change_log
from feedyard.settings import DENIED_PROFILES
from feedyard.sources.store import Table

TRACKED_COLUMNS = ("_deleted", "user_status", "job_id", "salary_yearly_amount")


def is_active(user_status: Column) -> Column:
    """Return true for active staff, false for inactive staff, and null for any other status, such as pending."""
    return F.when(user_status == "active", True).when(user_status == "inactive", False)


def get_current_profiles(
    log: DataFrame, deny: Sequence[str] = DENIED_PROFILES
) -> DataFrame:
    """Return the latest version of each profile, excluding deleted and denylisted profiles."""
    return filter_live_records(latest_per_key(log, ["id"], LOG_ORDER), deny=deny)


def sync_profiles(
    table: Table, log: Table, deny: Sequence[str] = DENIED_PROFILES
) -> None:
    """Sync the profile table from its change log, removing deleted and denylisted profiles."""
    sync_change_log(table, log, deny=deny)


def preview_profile_sync(
    stored: DataFrame, log: DataFrame, deny: Sequence[str] = DENIED_PROFILES
) -> DataFrame:
    """Dry-run a profile sync, returning the rows it would insert, update and delete."""
    compare_columns = [
        name for name in log.columns if name != "id" and not name.startswith("_")
    ]
    return diff_rows(stored, get_current_profiles(log, deny), ["id"], compare_columns)


def prune_profile_log(log: Table, deny: Sequence[str] = DENIED_PROFILES) -> None:
    """Delete log rows older than the oldest current profile record. Current profiles are unaffected."""
    snapshot = log.snapshot()
    prune_history(snapshot, get_current_profiles(snapshot.rows, deny))


def build_validity_periods(
    log: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    deny: Sequence[str] = DENIED_PROFILES,
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns`` per profile; the latest period has a null ``valid_to``."""
    profiles = log.where(F.col("id").isNotNull() & ~F.col("id").isin(*deny))
    versions = latest_per_key(profiles, ["id", "_synced"], ["_index"]).select(
        "id",
        F.col("_synced").alias("valid_from"),
        F.struct(*tracked_columns).alias("state"),
    )
    timeline = Timeline("id", "valid_from").balanced_for(
        profiles.withColumnRenamed("_synced", "valid_from")
    )
    versions_with_previous = timeline.with_previous(versions, "before", F.col("state"))
    changes = versions_with_previous.where(
        ~F.col("state").eqNullSafe(F.col("before"))
    ).drop("before")
    periods = timeline.with_next(changes, "valid_to", F.col("valid_from"))
    return periods.select("id", "valid_from", "valid_to", "state.*")
