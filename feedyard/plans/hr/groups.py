"""HR groups, group membership, and the denormalized table of staff by work location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.lookup import anti_join, lookup_join
from feedyard.operators.reshape import union_by_name
from feedyard.operators.versions import LOG_ORDER, latest_per_key, filter_live_records
from feedyard.plans.hr.profiles import is_active
from feedyard.plans.maintenance import sync_change_log
from feedyard.settings import LOCATION_TYPE
from feedyard.sources.store import Table


def get_current_groups(log: DataFrame) -> DataFrame:
    """Return the latest version of each group, excluding deleted groups."""
    return filter_live_records(latest_per_key(log, ["id"], LOG_ORDER))


def sync_groups(table: Table, log: Table) -> None:
    """Sync the group table from its change log, retaining deleted groups as soft-deleted rows."""
    sync_change_log(table, log, keep_deleted=True)


def explode_staff_locations(
    profiles: DataFrame,
    links: DataFrame,
    groups: DataFrame,
    location_type: str = LOCATION_TYPE,
) -> DataFrame:
    """Return one row per profile and work location; profiles with no location get one row with null group columns."""
    locations = groups.where(F.col("group_type_id") == location_type).select(
        F.col("id").alias("group_id"), F.col("title").alias("group_name")
    )
    memberships = links.select(F.col("profile_id").alias("id"), "group_id").distinct()
    profile_locations = lookup_join(memberships, locations, ["group_id"], "inner")
    # Avoid a left join: Spark can split skewed partitions on either side of an inner join, but only a left join's left.
    staff = union_by_name(
        [
            lookup_join(profile_locations, profiles, ["id"], "inner"),
            anti_join(profiles, profile_locations, ["id"]),
        ]
    )
    active_flag = is_active(F.col("user_status")).alias("active_employee")
    return staff.select(
        "id", "group_id", "group_name", active_flag, "full_name", "email", "job_id"
    )


def build_staff_table(
    profiles: DataFrame, links: DataFrame, groups: DataFrame, table: Table
) -> None:
    """Rebuild the denormalized staff table from the synced profile, link and group tables."""
    table.replace(explode_staff_locations(profiles, links, filter_live_records(groups)))


def compare_headcounts(
    groups: DataFrame, links: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compare each group's reported member count with its total and active counts of linked profiles."""
    memberships = links.select(F.col("profile_id").alias("id"), "group_id").distinct()
    actual_counts = (
        lookup_join(memberships, profiles.select("id", "user_status"), ["id"], "inner")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("linked_count"),
            F.count_if(F.col("user_status") == "active").alias("active_count"),
        )
    )
    reported_counts = groups.select(
        F.col("id").alias("group_id"),
        "title",
        F.col("member_count").alias("stated_count"),
    )
    return (
        reported_counts.join(actual_counts, "group_id", "left")
        .fillna(0, ["linked_count", "active_count"])
        .withColumn("difference", F.col("linked_count") - F.col("stated_count"))
    )
