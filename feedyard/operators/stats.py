"""Aggregations for data quality checks on loaded data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_rows_per_day(df: DataFrame, date_column: str, *group_by: str) -> DataFrame:
    """Count rows per day within each group, latest date first. Null dates are reported with a count of 0."""
    counts = df.groupBy(*group_by, date_column).agg(
        F.count(date_column).alias("record_count")
    )
    return counts.orderBy(*group_by, F.desc_nulls_last(date_column))


def compute_freshness(df: DataFrame, synced_column: str = "_synced") -> DataFrame:
    """Return a single row with the table's ``row_count`` and its latest sync time, ``last_synced``."""
    return df.agg(
        F.count("*").alias("row_count"), F.max(synced_column).alias("last_synced")
    )


def staging_stats(
    df: DataFrame, batch_column: str = "_batch", synced_column: str = "_synced"
) -> DataFrame:
    """Return a single row of statistics used to decide whether to refresh or prune a staging table."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(batch_column).alias("batch_count"),
        F.max(batch_column).alias("max_batch"),
        F.min(synced_column).alias("min_synced"),
    )


def compare_batch_volumes(
    df: DataFrame, group_by: str, min_ratio: float = 0.8
) -> DataFrame:
    """Compare each batch's row count with the previous batch's, setting ``shrunk`` if it falls below ``min_ratio``."""
    counts = (
        df.dropna(subset="_batch")
        .groupBy(group_by, "_batch")
        .agg(F.count("*").alias("row_count"))
    )
    previous_count = F.lag("row_count").over(
        Window.partitionBy(group_by).orderBy("_batch")
    )
    has_shrunk = (F.col("row_count") < min_ratio * F.col("previous_count")).eqNullSafe(
        True
    )
    return counts.withColumn("previous_count", previous_count).withColumn(
        "shrunk", has_shrunk
    )
