"""Cross-check the duty logs against other feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import match_key
from feedyard.functions.times import to_epoch_micros, to_local_date
from feedyard.operators.lookup import lookup_join
from feedyard.operators.reshape import normalize_refs, union_by_name
from feedyard.plans.duty.hours import (
    DRIVING,
    get_active_logs,
    build_driver_timeline,
    get_duty_changes,
)
from feedyard.plans.fleet.registry import get_current_users
from feedyard.plans.telematics.events import (
    EXCEPTION,
    get_latest_readings,
    filter_by_entity,
)
from feedyard.settings import LOCAL_ZONE


def exceptions_with_duty_status(events: DataFrame, logs: DataFrame) -> DataFrame:
    """As-of join each exception event to the duty change in effect for its driver at that time, if any."""
    readings = filter_by_entity(events, EXCEPTION)
    exceptions = get_latest_readings(normalize_refs(readings)).select(
        "id", "rule_id", "date_time", "driver_id"
    )
    has_join_keys = F.col("driver_id").isNotNull() & F.col("date_time").isNotNull()
    timeline = build_driver_timeline(
        union_by_name(df.select("driver", "date_time", "id") for df in (logs, readings))
    )
    matched = timeline.as_of(
        exceptions.where(has_join_keys), get_duty_changes(logs), "change"
    ).select(
        *exceptions.columns,
        F.col("change.id").alias("log_id"),
        F.col("change.status").alias("duty_status"),
        F.col("change.date_time").alias("status_since"),
    )
    return union_by_name([matched, exceptions.where(~has_join_keys)]).withColumnRenamed(
        "id", "event_id"
    )


def find_driving_on_leave(
    requests: DataFrame, registry: DataFrame, logs: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the approved leave ``requests`` during which one of the employee's accounts logged driving.

    Logs are pre-aggregated per driver and day, so a high-volume account adds no more rows to the join than a
    low-volume one. The join key includes the month, which reduces skew when many accounts share an employee number.
    """
    employee = match_key(F.col("guid")).alias("employee")
    months = F.sequence(
        F.trunc("leave_start", "month"), "leave_end", F.expr("INTERVAL 1 MONTH")
    )
    leave_months = requests.where(
        F.col("approved") & (F.col("leave_start") <= F.col("leave_end"))
    ).select(
        "record_id",
        "leave_start",
        "leave_end",
        employee,
        F.explode(months).alias("month"),
    )
    driving_days = (
        get_active_logs(logs)
        .where((F.col("status") == DRIVING) & F.col("date_time").isNotNull())
        .groupBy(
            "driver_id",
            to_local_date(to_epoch_micros(F.col("date_time")), zone).alias("day"),
        )
        .agg(
            F.count("*").alias("logs"),
            F.min("date_time").alias("first_log"),
            F.max("date_time").alias("last_log"),
        )
    )
    return (
        lookup_join(
            driving_days,
            get_current_users(registry).select("driver_id", employee),
            ["driver_id"],
            "inner",
        )
        .withColumn("month", F.trunc("day", "month"))
        .join(leave_months, ["employee", "month"])
        .where(F.col("day").between(F.col("leave_start"), F.col("leave_end")))
        .groupBy("record_id", "driver_id", "leave_start", "leave_end")
        .agg(
            F.sum("logs").alias("driving_logs"),
            F.min("first_log").alias("first_log"),
            F.max("last_log").alias("last_log"),
        )
    )
