"""Convert duty changes into time spans and aggregate them per driver and local day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.times import (
    MICROS_PER_HOUR,
    to_epoch_micros,
    to_local_date,
    local_midnight_micros,
)
from feedyard.operators.reshape import normalize_refs
from feedyard.operators.timeline import Timeline
from feedyard.plans.duty.logs import DUTY_CHANGE, get_current_logs
from feedyard.settings import LOCAL_ZONE, UNKNOWN_DRIVER

DRIVING = "D"
ON_DUTY = "ON"
OFF_DUTY = "OFF"
SLEEPER = "SB"


def get_active_logs(logs: DataFrame) -> DataFrame:
    """Return the current logs whose state is ``Active``."""
    return get_current_logs(logs).where(F.col("log_state") == "Active")


def get_duty_changes(logs: DataFrame) -> DataFrame:
    """Return the timestamped duty status changes of known drivers."""
    is_change = (F.col("event_type") == DUTY_CHANGE) & F.col("date_time").isNotNull()
    changes = get_active_logs(logs).where(
        is_change & (F.col("driver_id") != UNKNOWN_DRIVER)
    )
    return changes.select("driver_id", "date_time", "id", "status")


def build_driver_timeline(readings: DataFrame) -> Timeline:
    """Build a per-driver timeline, splitting the skewed keys (shared accounts) found in ``readings``."""
    return Timeline("driver_id", "date_time", ["id"]).balanced_for(
        normalize_refs(readings, ["driver"])
    )


def build_duty_spans(
    logs: DataFrame, statuses: tuple[str, ...], zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the time spans that drivers spent in the given statuses, split at local midnight.

    A status lasts until the driver's next change. ``start`` and ``end`` are epoch microseconds, so their
    difference is elapsed time even across a DST transition. ``status_length`` is the duration before splitting.
    """
    event_micros = to_epoch_micros(F.col("date_time"))
    spans = (
        build_driver_timeline(logs)
        .with_next(get_duty_changes(logs), "end", event_micros)
        .withColumn("start", event_micros)
    )
    start = F.col("start")
    end = F.col("end")
    day = F.col("local_day")
    days = F.sequence(to_local_date(start, zone), to_local_date(end - 1, zone))
    return (
        spans.where(F.col("status").isin(*statuses) & (end > start))
        .withColumn("local_day", F.explode(days))
        .select(
            "driver_id",
            "local_day",
            "status",
            (end - start).alias("status_length"),
            F.greatest(start, local_midnight_micros(day, zone)).alias("start"),
            F.least(end, local_midnight_micros(F.date_add(day, 1), zone)).alias("end"),
        )
    )


def sum_status_micros(*statuses: str) -> Column:
    """Sum the durations, in microseconds, of the spans with any of the given statuses."""
    return F.sum(
        F.when(
            F.col("status").isin(*statuses), F.col("end") - F.col("start")
        ).otherwise(0)
    )


def compute_daily_duty_hours(logs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute each driver's driving, on-duty and rest hours per local day."""
    statuses_by_metric = {
        "driving_hours": (DRIVING,),
        "on_duty_hours": (ON_DUTY,),
        "rest_hours": (OFF_DUTY, SLEEPER),
    }
    totals = [
        (sum_status_micros(*statuses) / MICROS_PER_HOUR).alias(name)
        for name, statuses in statuses_by_metric.items()
    ]
    return (
        build_duty_spans(logs, (DRIVING, ON_DUTY, OFF_DUTY, SLEEPER), zone)
        .groupBy("driver_id", "local_day")
        .agg(*totals)
    )
