"""Filter and aggregate trips, inspections, exceptions and violations.

Overlapping extracts can ingest the same record more than once, so each feed row is one *reading* of a record.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.json_text import extract_ref_id
from feedyard.operators.filters import filter_known_refs, filter_time_window
from feedyard.operators.lookup import semi_join
from feedyard.operators.reshape import normalize_refs, with_pushdown_barrier
from feedyard.operators.versions import latest_per_key
from feedyard.settings import UNKNOWN_DRIVER, WATCHED_RULES

TRIP = "Trip"
INSPECTION = "DVIRLog"
EXCEPTION = "ExceptionEvent"
VIOLATION = "DutyStatusViolation"


def filter_by_entity(events: DataFrame, *entities: str) -> DataFrame:
    return events.where(F.col("entity").isin(*entities))


def get_latest_readings(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the most recently synced reading of each record."""
    return latest_per_key(events, ["entity", "id"], ["_synced"])


def filter_known_drivers(events: DataFrame) -> DataFrame:
    """Keep readings whose driver is an object reference other than the unknown-driver sentinel."""
    return filter_known_refs(events, "driver", UNKNOWN_DRIVER)


def filter_events_by_rules(
    events: DataFrame,
    rules: Sequence[str] = WATCHED_RULES,
    since: datetime | None = None,
) -> DataFrame:
    """Keep known drivers' exception events for the given rules, optionally from ``since`` onward."""
    exceptions_df = filter_by_entity(events, EXCEPTION).where(
        F.col("rule_id").isin(*rules)
    )
    return filter_known_drivers(
        exceptions_df
        if since is None
        else filter_time_window(exceptions_df, "date_time", since)
    )


def filter_violations_by_users(
    events: DataFrame, users: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Keep the given users' duty-status violations within a time window, adding a ``user_id`` column."""
    violations_df = filter_time_window(
        filter_by_entity(events, VIOLATION), "date_time", start, end
    )
    keyed_df = with_pushdown_barrier(
        violations_df, {"user_id": extract_ref_id(F.col("driver"))}
    )
    return semi_join(keyed_df, users.select(F.col("id").alias("user_id")), ["user_id"])


def build_safety_scorecard(
    events: DataFrame, rules: Sequence[str] = WATCHED_RULES
) -> DataFrame:
    """Aggregate trips, distance, watched exceptions, violations and defects per driver, over deduplicated records."""
    entity = F.col("entity")
    readings_df = normalize_refs(events, ["driver"]).withColumns(
        {
            "distance_km": F.col("detail.distance_km"),
            "defects": F.array_size("detail.defects.repaired_at"),
        }
    )
    totals_df = (
        get_latest_readings(readings_df)
        .where(F.col("driver_id") != UNKNOWN_DRIVER)
        .groupBy("driver_id")
        .agg(
            F.count_if(entity == TRIP).alias("trips"),
            F.zeroifnull(F.sum(F.when(entity == TRIP, F.col("distance_km")))).alias(
                "distance_km"
            ),
            F.count_if((entity == EXCEPTION) & F.col("rule_id").isin(*rules)).alias(
                "exceptions"
            ),
            F.count_if(entity == VIOLATION).alias("violations"),
            F.zeroifnull(F.sum(F.when(entity == INSPECTION, F.col("defects")))).alias(
                "defects"
            ),
        )
    )
    exception_rate = F.when(
        F.col("distance_km") > 0, 100 * F.col("exceptions") / F.col("distance_km")
    )
    return totals_df.withColumn("exceptions_per_100km", exception_rate)
