"""Monitor the volume, ingestion delay and key skew of the telematics feeds. Estimates use one pass and fixed memory."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.json_text import extract_ref_id
from feedyard.functions.times import MICROS_PER_SECOND, floor_div, micros_between
from feedyard.operators.reshape import normalize_refs, union_by_name
from feedyard.operators.versions import earliest_per_key
from feedyard.settings import NO_DEVICE, UNKNOWN_DRIVER

DUTY_LOG = "DutyStatusLog"

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Top-k sketches are pre-aggregated into this many groups, so no single task has to read them all.
MERGE_GROUPS = 256


def estimate_daily_activity(logs: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct counts of logs, drivers and devices per UTC day."""

    def estimate_distinct(column: str, sentinel: str | None = None) -> Column:
        value = (
            F.col(column)
            if sentinel is None
            else F.nullif(F.col(column), F.lit(sentinel))
        )
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS))

    return (
        normalize_refs(logs.dropna(subset="date_time"))
        .groupBy(F.col("date_time").cast("date").alias("log_day"))
        .agg(
            F.count("*").alias("row_count"),
            estimate_distinct("id").alias("logs"),
            estimate_distinct("driver_id", UNKNOWN_DRIVER).alias("drivers"),
            estimate_distinct("device_id", NO_DEVICE).alias("devices"),
        )
    )


def estimate_ingestion_delays(events: DataFrame, logs: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay in seconds between event time and ingestion time, per entity."""
    readings_df = union_by_name(
        [events, logs.withColumn("entity", F.lit(DUTY_LOG))]
    ).dropna(subset="date_time")
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        _ingestion_delay_micros() / MICROS_PER_SECOND,
        [p / 100 for p in percentiles],
        QUANTILE_ACCURACY,
    )
    percentile_cols = [
        quantiles[i].alias(f"p{percentile}_seconds")
        for i, percentile in enumerate(percentiles)
    ]
    return readings_df.groupBy("entity").agg(
        F.count("*").alias("row_count"), *percentile_cols
    )


def find_heavy_hitters(
    logs: DataFrame,
    columns: Sequence[str] = ("driver", "device"),
    min_share: float = 0.01,
) -> DataFrame:
    """Return every reference id found in at least ``min_share`` of the rows, and none below half that threshold.

    The sketch tracks ``10 / min_share`` keys, which keeps its error below a quarter of ``min_share``.
    """
    max_items_tracked = int(10 / min_share)
    top_k = int(2 / min_share)
    keys_df = logs.select(
        *[extract_ref_id(F.col(name)).alias(name) for name in columns]
    )
    grouped = keys_df.withColumn(
        "_group", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy("_group")
    sketches_df = grouped.agg(
        F.count("*").alias("_rows"),
        *[
            F.call_function(
                "approx_top_k_accumulate", F.col(name), F.lit(max_items_tracked)
            ).alias(name)
            for name in columns
        ],
    )
    merged_df = (
        sketches_df.unpivot("_rows", list(columns), "key_kind", "sketch")
        .groupBy("key_kind")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    return (
        merged_df.select(
            "key_kind",
            "_rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .where(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * min_share * F.col("_rows"))
        )
        .select(
            "key_kind",
            F.col("item").alias("key_id"),
            F.col("count").alias("estimated_rows"),
        )
    )


def count_lookback_misses(
    events: DataFrame,
    logs: DataFrame,
    event_lookback: timedelta,
    log_lookback: timedelta,
) -> DataFrame:
    """Count records that first arrived too late for the extract's lookback window, per entity and day."""
    earliest_events_df = earliest_per_key(
        events, ["entity", "id"], ["_synced"]
    ).withColumn("lookback", F.lit(event_lookback))
    earliest_logs_df = earliest_per_key(
        logs, ["id"], ["_synced", "log_version"]
    ).withColumns({"entity": F.lit(DUTY_LOG), "lookback": F.lit(log_lookback)})
    return (
        union_by_name([earliest_events_df, earliest_logs_df])
        .dropna(subset="date_time")
        .groupBy("entity", F.col("date_time").cast("date").alias("event_day"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("_synced") - F.col("date_time") > F.col("lookback")).alias(
                "missed_count"
            ),
            floor_div(F.max(_ingestion_delay_micros()), MICROS_PER_SECOND).alias(
                "max_delay_seconds"
            ),
        )
    )


def _ingestion_delay_micros() -> Column:
    return micros_between(F.col("date_time"), F.col("_synced"))
