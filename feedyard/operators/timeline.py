"""Skew-resistant previous/next value lookups and as-of joins over each key's time-ordered rows.

A regular key is a single window partition. A hot key is range-partitioned into slices of roughly equal row counts that
are processed independently; each slice is seeded with the last non-null value from the preceding slices. Slice
boundaries use both the time and tiebreak columns, so even rows with identical timestamps can be split.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedyard.operators.reshape import union_by_name

# Slices are hash-partitioned, so keep them much smaller than a partition to prevent collisions from causing skew.
SLICES_PER_PARTITION = 16
MAX_SLICES = 4096
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Timeline:
    """An ordering of rows within each ``key`` by ``time``, then ``tiebreak``. Key and time must not be null.

    ``cuts`` holds the slice boundaries: the key, time and tiebreak values at which each slice starts. They affect
    only partitioning, never results.
    """

    key: str
    time: str
    tiebreak: Sequence[str] = ()
    cuts: Sequence[tuple] = ()

    def balanced_for(self, df: DataFrame) -> Self:
        """Return a copy with slice boundaries for keys exceeding the target slice size, based on a bounded sample."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = (
            min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES) * SAMPLES_PER_SLICE
        )
        fraction = sample_size / max(df.count(), sample_size)
        sample = df.sample(fraction=fraction, seed=0).select(
            self.key, self.time, *self.tiebreak
        )
        sort_keys = sorted(
            tuple(row.values()) for row in sample.dropna().toArrow().to_pylist()
        )
        key_groups = [
            list(group)
            for _, group in groupby(sort_keys, key=lambda sort_key: sort_key[0])
        ]
        return replace(
            self,
            cuts=[
                boundary
                for group in key_groups
                for boundary in group[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
            ],
        )

    def with_previous(
        self, df: DataFrame, output_column: str, value: Column
    ) -> DataFrame:
        """Add the last non-null ``value`` from the preceding rows with the same key."""
        return self._with_nearest(df, output_column, value, ahead=False)

    def with_next(self, df: DataFrame, output_column: str, value: Column) -> DataFrame:
        """Add the first non-null ``value`` from the following rows with the same key."""
        return self._with_nearest(df, output_column, value, ahead=True)

    def as_of(
        self, events: DataFrame, states: DataFrame, output_column: str
    ) -> DataFrame:
        """As-of join each event to the latest ``states`` row with the same key at or before its time, as a struct.

        Both sides are unioned and sorted, which avoids a pairwise range join. Events do not need tiebreak columns,
        but having them allows events with the same timestamp to be split across slices.
        """
        state_changes = states.select(
            self.key,
            self.time,
            *self.tiebreak,
            F.struct(*states.columns).alias("_state")
        )
        combined = union_by_name([events, state_changes]).withColumn(
            "_is_event", F.col("_state").isNull()
        )
        boundaries = [
            (key, time, is_event, *tiebreak)
            for key, time, *tiebreak in self.cuts
            for is_event in (False, True)
        ]
        events_last_timeline = replace(
            self, tiebreak=("_is_event", *self.tiebreak), cuts=boundaries
        )
        matched = events_last_timeline.with_previous(
            combined, output_column, F.col("_state")
        )
        return matched.where("_is_event").select(*events.columns, output_column)

    def _with_nearest(
        self, df: DataFrame, output_column: str, value: Column, ahead: bool
    ) -> DataFrame:
        direction, last_by = (F.desc, F.min_by) if ahead else (F.asc, F.max_by)
        order_columns = [self.time, *self.tiebreak]

        def last_non_null(partition_by: Sequence[str], *order_by: Column) -> Column:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return F.last("_value", ignorenulls=True).over(window)

        rows = df.withColumn("_value", value)
        if not self.cuts:
            return rows.select(
                *df.columns,
                last_non_null([self.key], *map(direction, order_columns)).alias(
                    output_column
                )
            )

        is_hot_key = F.col(self.key).isin(
            sorted({boundary[0] for boundary in self.cuts})
        )
        rows = self._with_slice(rows)
        slice_last_value = last_by(
            "_value", F.when(F.col("_value").isNotNull(), F.struct(*order_columns))
        )
        # Keep the same columns in both branches so that Spark can reuse any shuffle exchange that produced ``df``.
        passthrough_aggs = [
            F.any_value(column).alias(column)
            for column in df.columns
            if column != self.key
        ]
        seeds = (
            rows.where(is_hot_key)
            .groupBy(self.key, "_slice")
            .agg(slice_last_value.alias("_value"), *passthrough_aggs)
            .withColumns(
                {
                    "_value": last_non_null([self.key], direction("_slice")),
                    "_seed": F.lit(True),
                }
            )
        )
        nearest_in_slice = last_non_null(
            [self.key, "_slice"],
            F.asc_nulls_last("_seed"),
            *map(direction, order_columns)
        )
        seeded = union_by_name([rows, seeds]).withColumn(
            output_column, nearest_in_slice
        )
        return seeded.where(F.col("_seed").isNull()).select(*df.columns, output_column)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of slice boundaries at or before each row, using binary search."""
        sort_columns = [self.key, self.time, *self.tiebreak]
        sort_key = F.struct(*sort_columns)
        boundaries_json = json.dumps(
            [
                dict(zip(sort_columns, boundary, strict=True))
                for boundary in sorted(self.cuts)
            ],
            default=str,
        )
        boundaries = F.from_json(
            F.lit(boundaries_json), ArrayType(df.select(*sort_columns).schema)
        )
        df = df.withColumn("_slice", F.lit(0))
        for power in reversed(range(len(self.cuts).bit_length())):
            reached_boundary = (
                F.get(boundaries, F.col("_slice") + (2**power - 1)) <= sort_key
            )
            df = df.withColumn(
                "_slice",
                F.col("_slice") + F.when(reached_boundary, 2**power).otherwise(0),
            )
        return df
