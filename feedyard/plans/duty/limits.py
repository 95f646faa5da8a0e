"""Recompute hours-of-service breaches from duty logs and reconcile them with the reported violations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.times import (
    MICROS_PER_HOUR,
    to_epoch_micros,
    floor_div,
    to_local_date,
)
from feedyard.operators.lookup import reset_output_partitioning, lookup_join
from feedyard.operators.reshape import normalize_refs
from feedyard.plans.duty.hours import (
    DRIVING,
    ON_DUTY,
    build_duty_spans,
    sum_status_micros,
)
from feedyard.plans.telematics.events import (
    VIOLATION,
    get_latest_readings,
    filter_by_entity,
)
from feedyard.session import materialize
from feedyard.settings import LOCAL_ZONE, SHARED_ACCOUNTS, UNKNOWN_DRIVER

_DRIVER_DAY_KEYS = ["driver_id", "local_day"]


@dataclass(frozen=True)
class DutyLimits:
    """Hours-of-service limits, in hours. The defaults follow the main Canadian rules, excluding exemptions.

    A *shift* starts after ``shift_rest`` hours without work, and a *cycle* after ``cycle_rest``. A driver
    may not drive after ``driving`` hours of driving in a shift (category ``Driving``), after ``shift_length``
    hours have elapsed since the shift started (``Rest``), or after ``cycle_work`` hours of work in the cycle within
    ``cycle_days`` local days (``Cycle``). A single work status lasting more than ``plausible_status`` hours
    suggests a missing log or an incorrect clock.
    """

    driving: float = 13
    shift_length: float = 16
    shift_rest: float = 8
    cycle_work: float = 70
    cycle_days: int = 7
    cycle_rest: float = 36
    plausible_status: float = 24

    def __post_init__(self) -> None:
        if self.shift_rest < 1 or self.cycle_rest < max(25, self.shift_rest):
            raise ValueError(
                "a shift rest must last at least an hour, and a cycle rest at least a whole local day"
            )


DEFAULT_LIMITS = DutyLimits()


def find_limit_breaches(
    logs: DataFrame,
    limits: DutyLimits = DEFAULT_LIMITS,
    zone: str = LOCAL_ZONE,
    shared_accounts: Sequence[str] = SHARED_ACCOUNTS,
) -> DataFrame:
    """Return one row per driver, local day and category in which a limit was exceeded while driving.

    ``measured_hours`` is the metric's maximum value while driving on that day. ``doubt`` flags possible
    false positives: the driver is a ``shared_account``, or the metric includes a ``stale_span``.
    """
    work_spans = materialize(build_duty_spans(logs, (DRIVING, ON_DUTY), zone))
    shift_window = Window.partitionBy("driver_id", "shift_start").orderBy("local_day")
    cycle_window = Window.partitionBy("driver_id", "cycle_start").orderBy(
        F.unix_date("local_day")
    )
    rolling_window = cycle_window.rangeBetween(1 - limits.cycle_days, 0)
    metrics = {
        "shift_driving": F.sum("driving").over(shift_window),
        "shift_length": F.col("drove_until") - F.col("shift_start"),
        "cycle_work": F.sum("work").over(rolling_window),
        "shift_status_length": F.max("status_length").over(shift_window),
        "cycle_status_length": F.max("status_length").over(rolling_window),
    }
    daily_metrics = (
        _aggregate_shift_days(work_spans, limits)
        .withColumns(metrics)
        .where(F.col("driving") > 0)
        .groupBy(*_DRIVER_DAY_KEYS)
        .agg(*[F.max(name).alias(name) for name in metrics])
        .join(_sum_work_after_driving(work_spans), _DRIVER_DAY_KEYS)
    )

    def quality_flag(period: str) -> Column:
        is_stale = (
            F.col(f"{period}_status_length") > limits.plausible_status * MICROS_PER_HOUR
        )
        return F.when(F.col("driver_id").isin(*shared_accounts), "shared_account").when(
            is_stale, "stale_span"
        )

    limit_metrics = F.array(
        _limit_metric_struct(
            "Driving", F.col("shift_driving"), limits.driving, quality_flag("shift")
        ),
        _limit_metric_struct(
            "Rest", F.col("shift_length"), limits.shift_length, quality_flag("shift")
        ),
        _limit_metric_struct(
            "Cycle",
            F.col("cycle_work") - F.col("work_after_driving"),
            limits.cycle_work,
            quality_flag("cycle"),
        ),
    )
    return daily_metrics.select(*_DRIVER_DAY_KEYS, F.inline(limit_metrics)).where(
        F.col("measured_hours") > F.col("limit_hours")
    )


def compare_with_reported(
    breaches: DataFrame, events: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Full outer join breaches to the telematics service's reported violations on driver, day and category.

    ``finding`` is ``confirmed`` if found in both, ``unreported`` if found only in the logs, and ``unconfirmed``
    if only reported by the service. A breach found only in the logs is ``doubtful`` instead if ``doubt`` is set.
    """
    local_day = to_local_date(to_epoch_micros(F.col("date_time")), zone).alias(
        "local_day"
    )
    reported = (
        get_latest_readings(
            normalize_refs(filter_by_entity(events, VIOLATION)).withColumn(
                "category", F.col("detail.category")
            )
        )
        .where((F.col("driver_id") != UNKNOWN_DRIVER) & F.col("date_time").isNotNull())
        .groupBy(
            "driver_id",
            local_day,
            F.coalesce("category", F.lit("Unspecified")).alias("category"),
        )
        .agg(F.count("*").alias("reported_count"))
    )
    finding = (
        F.when(
            F.col("reported_count").isNull(),
            F.when(F.isnull("doubt"), "unreported").otherwise("doubtful"),
        )
        .when(F.col("measured_hours").isNull(), "unconfirmed")
        .otherwise("confirmed")
    )
    compared = breaches.join(
        reported, [*_DRIVER_DAY_KEYS, "category"], "full_outer"
    ).withColumn("finding", finding)
    return compared.fillna(0, ["reported_count"])


def _aggregate_shift_days(work_spans: DataFrame, limits: DutyLimits) -> DataFrame:
    """Aggregate work by driver, shift and local day, including the shift and cycle start times.

    Spans starting in the same hour cannot have a qualifying rest between them, so they are pre-aggregated. This
    bounds each driver's window partition by the time range, regardless of how many logs a shared account has.
    """
    hourly_totals = work_spans.groupBy(
        *_DRIVER_DAY_KEYS, floor_div(F.col("start"), MICROS_PER_HOUR).alias("hour")
    ).agg(
        F.min("start").alias("began"),
        F.max("end").alias("ended"),
        sum_status_micros(DRIVING).alias("driving"),
        sum_status_micros(DRIVING, ON_DUTY).alias("work"),
        F.max("status_length").alias("status_length"),
        _last_driving_end(),
    )
    driver_window = Window.partitionBy("driver_id").orderBy("began")
    rest_micros = F.col("began") - F.lag("ended").over(driver_window)

    def period_start(min_rest_hours: float) -> Column:
        is_new_period = F.col("rest").isNull() | (
            F.col("rest") >= min_rest_hours * MICROS_PER_HOUR
        )
        return F.max(F.when(is_new_period, F.col("began"))).over(driver_window)

    period_starts = {
        "shift_start": period_start(limits.shift_rest),
        "cycle_start": period_start(limits.cycle_rest),
    }
    return (
        hourly_totals.withColumn("rest", rest_micros)
        .withColumns(period_starts)
        .groupBy(*_DRIVER_DAY_KEYS, *period_starts)
        .agg(
            *[F.sum(name).alias(name) for name in ("driving", "work")],
            *[F.max(name).alias(name) for name in ("drove_until", "status_length")],
        )
    )


def _sum_work_after_driving(work_spans: DataFrame) -> DataFrame:
    """Sum work after the last drive per driver and day. It counts towards later days but is not itself a breach."""
    spans = reset_output_partitioning(
        lookup_join(
            work_spans,
            work_spans.groupBy(*_DRIVER_DAY_KEYS).agg(_last_driving_end()),
            _DRIVER_DAY_KEYS,
        )
    )
    micros_after_driving = F.when(
        F.col("start") >= F.col("drove_until"), F.col("end") - F.col("start")
    ).otherwise(0)
    return spans.groupBy(*_DRIVER_DAY_KEYS).agg(
        F.sum(micros_after_driving).alias("work_after_driving")
    )


def _last_driving_end() -> Column:
    return F.max(F.when(F.col("status") == DRIVING, F.col("end"))).alias("drove_until")


def _limit_metric_struct(
    category: str, measured_micros: Column, limit_hours: float, quality_flag: Column
) -> Column:
    return F.struct(
        F.lit(category).alias("category"),
        (measured_micros / MICROS_PER_HOUR).alias("measured_hours"),
        F.lit(float(limit_hours)).alias("limit_hours"),
        quality_flag.alias("doubt"),
    )
