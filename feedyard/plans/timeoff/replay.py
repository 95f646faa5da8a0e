"""Catch up after an outage by replaying the time-off sync for every staged batch, in order.

Syncs affect each request independently, so a pass aggregates once per request and computes the state after each
sync as columns of that row. A single merge then applies all of those syncs and rewrites only the buckets
that contain changed requests.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.operators.reshape import union_by_name
from feedyard.plans.merging import MergeSpec, source_col, merging
from feedyard.plans.timeoff.staging import FULL, RECENT, filter_by_feed
from feedyard.plans.timeoff.sync import (
    FLAG,
    MERGE_KEYS,
    TIMEOFF_TABLE_SCHEMA,
    is_soft_delete_eligible,
    get_latest_requests,
)
from feedyard.session import persisted
from feedyard.sources.store import Table


class Run(NamedTuple):
    """The sync run for one batch, with the latest batch of each feed available at that point."""

    batch: int
    recent: int | None
    full: int | None


def replay_timeoff(
    staging: DataFrame, table: Table, audit: Table, batches_per_pass: int = 1
) -> None:
    """Sync the table once per unprocessed staged batch, appending an audit row for each.

    The table, its audit rows and the batch watermark are committed atomically, so a restart resumes from
    the first unprocessed batch. Both tables must be in the same store. A higher ``batches_per_pass``
    produces the same rows faster, but commits only once per pass.
    """
    watermark_key = f"{table.name}/replayed batch"
    watermark = table.store.mark(watermark_key)
    pending_runs = [
        run for run in _list_runs(staging) if watermark is None or run.batch > watermark
    ]
    merge_spec = MergeSpec(
        MERGE_KEYS,
        takes=source_col("_changed"),
        sets={FLAG: source_col("_flag")},
        only_incoming=True,
    )
    for start in range(0, len(pending_runs), batches_per_pass):
        runs = pending_runs[start : start + batches_per_pass]
        with (
            persisted(
                _compute_run_states(table.read(TIMEOFF_TABLE_SCHEMA), staging, runs)
            ) as states_df,
            merging(
                table,
                _get_affected_requests(states_df, staging, runs),
                merge_spec,
                TIMEOFF_TABLE_SCHEMA,
            ) as table_changes,
        ):
            table.store.publish(
                [*table_changes, audit.appending(_build_audit(states_df, runs))],
                {watermark_key: runs[-1].batch},
            )


def _list_runs(staging: DataFrame) -> list[Run]:
    has_feed_aggs = [F.bool_or(F.col("feed") == feed) for feed in (RECENT, FULL)]
    runs, recent_batch, full_batch = [], None, None
    for batch, has_recent, has_full in sorted(
        staging.dropna(subset="_batch").groupBy("_batch").agg(*has_feed_aggs).collect()
    ):
        recent_batch = batch if has_recent else recent_batch
        full_batch = batch if has_full else full_batch
        runs.append(Run(batch, recent_batch, full_batch))
    return runs


def _compute_run_states(
    target_df: DataFrame, staging: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Compute each request's ``eligible_N`` and ``flag_N`` after run N. ``eligible_N`` is null until it is in the table."""

    def is_in_batch(feed: str, batch: int | None) -> Column:
        return (F.col("feed") == feed) & (F.col("_batch") == F.lit(batch))

    run_batches_df = staging.where(
        F.col("_batch").isin(
            [batch for run in runs for batch in (run.recent, run.full)]
        )
    )
    combined_df = union_by_name([target_df, run_batches_df]).withColumn(
        "eligible", F.coalesce(is_soft_delete_eligible(), F.lit(False))
    )

    target_eligible = F.when(F.col("feed").isNull(), F.col("eligible"))
    agg_exprs = [
        F.max(target_eligible).alias("eligible_0"),
        F.max(FLAG).alias("flag_0"),
    ]
    for run_number, run in enumerate(runs, 1):
        recent_row_index = F.when(is_in_batch(RECENT, run.recent), F.col("_index"))
        agg_exprs.append(
            F.max_by("eligible", recent_row_index).alias(f"merged_{run_number}")
        )
        agg_exprs.append(
            (F.count_if(is_in_batch(FULL, run.full)) == 0).alias(
                f"missing_{run_number}"
            )
        )
    states_df = combined_df.groupBy(*MERGE_KEYS).agg(*agg_exprs)

    for run_number in range(1, len(runs) + 1):
        is_eligible = F.coalesce(f"merged_{run_number}", f"eligible_{run_number - 1}")
        is_deleted = F.when(is_eligible, F.col(f"missing_{run_number}")).otherwise(
            F.col(f"flag_{run_number - 1}")
        )
        states_df = states_df.withColumns(
            {f"eligible_{run_number}": is_eligible, f"flag_{run_number}": is_deleted}
        )
        states_df = states_df.drop(f"merged_{run_number}", f"missing_{run_number}")
    return states_df


def _get_affected_requests(
    states_df: DataFrame, staging: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Return requests that are upserted (``_changed``) or whose soft-delete flag changes, with their final ``_flag``."""
    recent_df = filter_by_feed(staging, RECENT).where(
        F.col("_batch").isin([run.recent for run in runs])
    )
    upserts_df = get_latest_requests(recent_df).withColumn("_changed", F.lit(True))
    flags_df = states_df.select(
        *MERGE_KEYS, "flag_0", F.col(f"flag_{len(runs)}").alias("_flag")
    )
    return flags_df.join(upserts_df, list(MERGE_KEYS), "left").where(
        F.col("_changed") | ~F.equal_null("flag_0", "_flag")
    )


def _build_audit(states_df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    is_present = [
        F.col(f"eligible_{run_number}").isNotNull()
        for run_number in range(len(runs) + 1)
    ]
    is_deleted = [
        F.col(f"flag_{run_number}").eqNullSafe(True)
        for run_number in range(len(runs) + 1)
    ]
    run_metrics = [
        F.struct(
            F.lit(run.batch).cast("long").alias("_batch"),
            F.count_if(is_present[run_number]).alias("table_rows"),
            F.count_if(is_deleted[run_number]).alias("flagged_rows"),
            F.count_if(is_present[run_number] & ~is_present[run_number - 1]).alias(
                "inserted"
            ),
            F.count_if(is_deleted[run_number] & ~is_deleted[run_number - 1]).alias(
                "newly_flagged"
            ),
            F.count_if(is_deleted[run_number - 1] & ~is_deleted[run_number]).alias(
                "restored"
            ),
        )
        for run_number, run in enumerate(runs, 1)
    ]
    return states_df.agg(F.array(*run_metrics).alias("runs")).select(F.inline("runs"))
