"""Data quality checks for the staged time-off extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.operators.lookup import lookup_join
from feedyard.operators.reshape import union_with_label
from feedyard.operators.versions import (
    filter_earliest_batch,
    filter_latest_batch,
    latest_per_key,
)
from feedyard.plans.timeoff.sync import MERGE_KEYS

COMPARED_COLUMNS = (
    "approved",
    "date_updated",
    "days_off",
    "employee_notes",
    "leave_end",
    "leave_type",
    "manager_notes",
)


def diff_consecutive_reports(
    reports_df: DataFrame, compare_columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Return the requests added, removed or changed in each full report relative to the previous one.

    Requests are deduplicated per report first, so each request's window partition has at most one row per report.
    """
    batch_col = F.col("_batch")
    batch_window = Window.orderBy("_batch")
    adjacent_batch_cols = {
        "earlier": F.lag(batch_col).over(batch_window),
        "later": F.lead(batch_col).over(batch_window),
    }
    batches_df = (
        reports_df.select(batch_col)
        .dropna()
        .distinct()
        .withColumns(adjacent_batch_cols)
    )
    deduplicated_df = lookup_join(
        latest_per_key(reports_df, ["_batch", *MERGE_KEYS], ["_index"]),
        batches_df,
        ["_batch"],
        "inner",
    )
    request_window = Window.partitionBy(*MERGE_KEYS).orderBy(batch_col)
    requests_df = deduplicated_df.select(
        batch_col,
        *MERGE_KEYS,
        F.struct(*compare_columns).alias("new"),
        F.when(
            F.lag(batch_col).over(request_window) == F.col("earlier"),
            F.lag(F.struct(*compare_columns)).over(request_window),
        ).alias("old"),
        F.isnotnull("earlier").alias("has_earlier_report"),
        F.when(
            ~F.lead(batch_col).over(request_window).eqNullSafe(F.col("later")),
            F.col("later"),
        ).alias("removed_in"),
    )

    def build_change_struct(
        batch_col_name: str, change_type: str, columns: Sequence[Column] = ()
    ) -> Column:
        changed_columns = F.array_compact(
            F.array(*columns).cast("array<string>")
        ).alias("changed_columns")
        return F.struct(
            F.col(batch_col_name).alias("_batch"),
            *MERGE_KEYS,
            F.lit(change_type).alias("change_type"),
            changed_columns,
        )

    old, new = F.col("old"), F.col("new")
    column_diffs = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in compare_columns
    ]
    changes = F.array(
        F.when(
            old.isNull() & F.col("has_earlier_report"),
            build_change_struct("_batch", "added"),
        ),
        F.when(old != new, build_change_struct("_batch", "changed", column_diffs)),
        F.when(
            F.col("removed_in").isNotNull(),
            build_change_struct("removed_in", "removed"),
        ),
    )
    return requests_df.select(F.inline(F.array_compact(changes)))


def find_missed_updates(recent_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return requests in the latest report that would be missing or stale if only the latest recent batch were merged."""
    batches_by_role = {
        "first": filter_earliest_batch(reports_df),
        "merged": filter_latest_batch(recent_df),
        "report": filter_latest_batch(reports_df),
    }
    role = F.col("role")
    version_struct = F.struct(
        (role == "merged").alias("was_merged"), "_index", "_batch", "date_updated"
    )
    requests_df = (
        union_with_label(batches_by_role, "role")
        .groupBy(*MERGE_KEYS)
        .agg(
            F.max(F.when(role != "report", version_struct)).alias("stored"),
            F.max(F.when(role == "report", version_struct)).alias("report"),
        )
    )

    stored, report = F.col("stored"), F.col("report")
    is_stale = (stored["_batch"] < report["_batch"]) & ~stored[
        "date_updated"
    ].eqNullSafe(report["date_updated"])
    return requests_df.select(
        *MERGE_KEYS,
        F.when(stored.isNull(), "missing").when(is_stale, "stale").alias("finding"),
        stored["_batch"].alias("stored_batch"),
        stored["date_updated"].alias("stored_updated"),
        report["date_updated"].alias("report_updated"),
    ).dropna(subset="finding")


def find_key_collisions(staging_df: DataFrame) -> DataFrame:
    """The keys that a batch holds more than once: a ``replayed`` row, or a ``collision`` of different requests.

    Rows of a batch with the same ``_index`` are copies of one request. They are counted per request and then
    per leave type, so a hot key reaches its window as one row per leave type.
    """
    group_keys = ["feed", "_batch", *MERGE_KEYS]
    request_counts_df = (
        staging_df.dropna(subset="_batch")
        .groupBy(*group_keys, "leave_type", "_index")
        .count()
    )
    leave_type_counts_df = request_counts_df.groupBy(*group_keys, "leave_type").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("requests"),
        F.max("_index").alias("last_index"),
    )
    return (
        leave_type_counts_df.withColumn(
            "row_count", F.sum("rows").over(Window.partitionBy(*group_keys))
        )
        .where(F.col("row_count") > 1)
        .groupBy(*group_keys, "row_count")
        .agg(
            F.sum("requests").alias("request_count"),
            F.max("last_index").alias("winning_index"),
            F.sort_array(F.collect_list("leave_type")).alias("leave_types"),
        )
        .withColumn(
            "finding",
            F.when(F.col("request_count") == 1, "replayed").otherwise("collision"),
        )
    )
