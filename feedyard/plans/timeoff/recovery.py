"""Backfill time-off changes missed during an extract outage.

The recent feed has a fixed lookback window, so after a longer outage the regular sync misses changes older than
that window. Recovery runs a single extract with the lookback extended to the table's last sync.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.times import (
    MICROS_PER_DAY,
    floor_div,
    micros_between,
    timestamp_ntz_literal,
    parse_report_time,
)
from feedyard.operators.filters import filter_recently_updated
from feedyard.operators.reports import POSITION_COLUMNS
from feedyard.operators.versions import latest_per_key
from feedyard.plans.timeoff.report import RECENT_DAYS, parse_request_rows
from feedyard.plans.timeoff.sync import (
    MERGE_KEYS,
    TIMEOFF_TABLE_SCHEMA,
    load_timeoff_report,
)
from feedyard.sources.store import Store, Table

RECOVERIES_TABLE = "timeoff_recoveries"


def compute_lookback_days(target_df: DataFrame, as_of: datetime) -> int:
    """Return the days since the table's last sync, rounded up, with a minimum of ``RECENT_DAYS``."""
    days_since_sync = -floor_div(
        micros_between(timestamp_ntz_literal(as_of), F.max("_synced")), MICROS_PER_DAY
    )
    return target_df.select(F.greatest(days_since_sync, F.lit(RECENT_DAYS))).first()[0]


def get_pending_changes(
    pages: DataFrame, target_df: DataFrame, as_of: datetime, recent_days: int
) -> DataFrame:
    """Return the rows an extract with this lookback would upsert. ``recovered`` flags those outside the default window."""
    updates_df = latest_per_key(
        filter_recently_updated(
            parse_request_rows(pages), "date_updated", as_of, recent_days
        ),
        MERGE_KEYS,
        POSITION_COLUMNS,
    )
    existing_df = target_df.select(
        *MERGE_KEYS,
        F.col("date_updated").alias("stored_updated"),
        F.lit("update").alias("action"),
    )
    age_micros = micros_between(
        parse_report_time(F.col("date_updated")), timestamp_ntz_literal(as_of)
    )
    return updates_df.join(existing_df, list(MERGE_KEYS), "left").select(
        *MERGE_KEYS,
        F.coalesce("action", F.lit("insert")).alias("action"),
        "date_updated",
        "stored_updated",
        (age_micros > RECENT_DAYS * MICROS_PER_DAY).alias("recovered"),
        F.lit(recent_days).alias("recent_days"),
    )


def recover_timeoff(
    pages: DataFrame,
    landing: Store,
    recent: Table,
    full: Table,
    table: Table,
    batch: int,
    as_of: datetime,
    recent_days: int | None = None,
) -> DataFrame:
    """Load the report with the lookback extended to the last sync, or to ``recent_days``, and return the upserts.

    The pending changes and the lookback are checkpointed in the landing area before the table is modified. Rerunning
    the same batch therefore recovers and returns the same requests, regardless of where the previous run stopped.
    """
    recoveries_table = landing.table(RECOVERIES_TABLE)
    label = f"batch-{batch}"
    lookback_key = f"{RECOVERIES_TABLE}/{label}/days"
    if landing.mark(lookback_key) is None:
        target_df = table.read(TIMEOFF_TABLE_SCHEMA)
        lookback_days = (
            compute_lookback_days(target_df, as_of)
            if recent_days is None
            else recent_days
        )
        landing.publish(
            [
                recoveries_table.replacing(
                    get_pending_changes(pages, target_df, as_of, lookback_days), label
                )
            ],
            {lookback_key: lookback_days},
        )
    load_timeoff_report(
        pages, landing, recent, full, table, batch, as_of, landing.mark(lookback_key)
    )
    return recoveries_table.snapshot().labelled(label).rows
