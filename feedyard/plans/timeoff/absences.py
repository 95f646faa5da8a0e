"""Daily absence counts by work location, for crew planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.lookup import lookup_join


def build_absence_calendar(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Count active employees on approved leave per work location and day, omitting days with no absences.

    Overlapping leaves and duplicate rows count once, and an employee with several locations counts at each. Rows
    without a location name are grouped under a null location. Leave days are deduplicated per employee before the join
    with staff, so each employee contributes at most one row per calendar day to that join.
    """
    employee_locations_df = (
        staff.where(F.col("active_employee") & F.col("id").isNotNull())
        .select("id", F.coalesce("group_name", F.lit("")).alias("location"))
        .distinct()
    )
    leave_days_df = (
        requests.where(F.col("approved") & (F.col("leave_start") <= F.col("leave_end")))
        .select(
            F.col("guid").alias("id"),
            F.explode(F.sequence("leave_start", "leave_end")).alias("leave_day"),
        )
        .distinct()
    )
    absence_counts_df = (
        leave_days_df.join(employee_locations_df, "id")
        .groupBy("location", "leave_day")
        .agg(F.count("*").alias("away_count"))
    )
    headcounts_df = employee_locations_df.groupBy("location").agg(
        F.count("*").alias("headcount")
    )
    return lookup_join(absence_counts_df, headcounts_df, ["location"]).withColumns(
        {
            "location": F.nullif("location", F.lit("")),
            "away_share": F.col("away_count") / F.col("headcount"),
        }
    )
