"""Top-N queries, per-group row limits and sequential numbering that avoid sorting a whole table in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.times import (
    MICROS_PER_MINUTE,
    to_epoch_micros,
    floor_div,
    timestamp_ntz_literal,
)
from feedyard.operators.reshape import union_by_name

NUMBERING_BUCKETS = 4096


def top_n_rows(
    df: DataFrame,
    order: str,
    n: int,
    tiebreak: Sequence[str],
    rank_column: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows by ``order`` descending, nulls last, breaking ties by ``tiebreak`` ascending.

    If ``rank_column`` is given, it holds each row's 1-based rank. Only the ``n`` returned rows are ranked.
    """
    ordering = [F.desc_nulls_last(order), *tiebreak]
    top_rows = df.orderBy(*ordering).limit(n)
    return (
        top_rows.withColumn(rank_column, F.row_number().over(Window.orderBy(*ordering)))
        if rank_column
        else top_rows
    )


def limit_rows_per_group(
    df: DataFrame,
    n: int,
    group_column: str,
    group_values: Sequence[str],
    time_column: str,
    tiebreak: Sequence[str],
) -> DataFrame:
    """Return the earliest ``n`` rows, nulls last, of each group in ``group_values``.

    ``rows_lost`` holds the number of rows dropped from the group. Per-minute counts locate the minute in which
    the limit is reached, so the scan can skip later rows. Groups within the limit are not sorted at all.
    """
    minute = floor_div(to_epoch_micros(F.col(time_column)), MICROS_PER_MINUTE).alias(
        "minute"
    )
    minute_counts = (
        df.where(F.col(group_column).isin(*group_values))
        .groupBy(group_column, minute)
        .agg(F.count("*").alias("rows"), F.max(time_column).alias("last_time"))
    )
    running_count = F.sum("rows").over(
        Window.partitionBy(group_column).orderBy(F.asc_nulls_last("minute"))
    )
    cutoffs = (
        minute_counts.withColumn(
            "cutoff", F.when(running_count >= n, F.col("last_time"))
        )
        .groupBy(group_column)
        .agg(F.sum("rows").alias("rows"), F.min("cutoff").alias("cutoff"))
    )
    oversized_groups = {
        row[group_column]: row for row in cutoffs.where(F.col("rows") > n).collect()
    }

    def limit_group(value: str) -> DataFrame:
        rows = df.where(F.col(group_column) == value)
        num_dropped = 0
        if stats := oversized_groups.get(value):
            candidates = (
                rows.where(F.col(time_column) <= timestamp_ntz_literal(stats.cutoff))
                if stats.cutoff
                else rows
            )
            rows = candidates.orderBy(F.asc_nulls_last(time_column), *tiebreak).limit(n)
            num_dropped = stats.rows - n
        return rows.withColumn("rows_lost", F.lit(num_dropped).cast("long"))

    return union_by_name(limit_group(value) for value in group_values)


def with_running_total(
    df: DataFrame,
    output_column: str,
    amount: Column,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the running total of ``amount`` per key as ``output_column``, ordered by ``bucket`` and then ``order``.

    Each bucket is summed in its own window partition and then offset by the total of the preceding buckets,
    so no task has to hold all the rows for a key. Keys and buckets must not be null.
    """
    rows = df.withColumn(output_column, amount)
    bucket_totals = rows.groupBy(*keys, bucket).agg(
        F.sum(output_column).alias("_total")
    )
    preceding_total = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy(bucket)
    ) - F.col("_total")
    offsets = bucket_totals.select(*keys, bucket, preceding_total.alias("_before"))

    bucket_window = (
        Window.partitionBy(*keys, bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_before") + F.sum(output_column).over(bucket_window)
    return rows.join(offsets, [*keys, bucket]).select(
        *df.columns, running_total.alias(output_column)
    )


def assign_request_batches(
    changes: DataFrame,
    batch_sizes: Mapping[str, int],
    order: Sequence[str],
    num_buckets: int = NUMBERING_BUCKETS,
) -> DataFrame:
    """Add ``request_no``, batching the rows of each ``action`` into as few requests as its batch size allows.

    Requests are numbered consecutively from 1, with actions in the order of ``batch_sizes``. Rows are assigned
    to requests by a hash of the ``order`` columns; with a single bucket they are assigned in ``order``.
    """
    action = F.col("action")
    map_entries, request_count = [], F.lit(0)
    for action_name, batch_size in batch_sizes.items():
        map_entries += [F.lit(action_name), request_count + 1]
        request_count += floor_div(
            F.count_if(action == action_name) + batch_size - 1, batch_size
        )
    first_request_by_action = changes.agg(F.create_map(*map_entries)).scalar()
    batch_size_by_action = F.create_map(
        *[F.lit(value) for pair in batch_sizes.items() for value in pair]
    )

    bucketed = changes.withColumn(
        "_bucket", F.pmod(F.xxhash64(*order), F.lit(num_buckets))
    )
    numbered = with_running_total(
        bucketed, "_place", F.lit(1), ["action"], "_bucket", order
    )
    request_no = first_request_by_action[action] + floor_div(
        F.col("_place") - 1, batch_size_by_action[action]
    )
    return numbered.select(
        *changes.columns, request_no.cast("long").alias("request_no")
    )
