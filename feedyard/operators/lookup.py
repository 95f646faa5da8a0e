"""Many-to-one joins that tolerate skewed join keys.

None of these functions forces a broadcast. Spark broadcasts a side only if it estimates it to be small enough;
otherwise it shuffles both sides and splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.versions import latest_per_key

_ALL_PARTITIONS = 2**31 - 1


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key. Null keys never match."""
    return df.join(reset_output_partitioning(lookup_df), list(keys), how)


def enrich_with_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the latest dimension record for each fact's key. Unmatched facts get nulls."""
    latest_records = latest_per_key(dimension, [key], order).select(key, *columns)
    return lookup_join(facts, latest_records, [key]).select(*facts.columns, *columns)


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``, which may contain duplicate keys."""
    return lookup_join(
        df, lookup_df.select(*keys).distinct(), keys, "left_semi"
    ).select(*df.columns)


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``lookup_df``."""
    return lookup_join(
        df, lookup_df.select(*keys).distinct(), keys, "left_anti"
    ).select(*df.columns)


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's key exists in ``lookup_df``."""
    lookup_keys = (
        lookup_df.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    )
    return lookup_join(df, lookup_keys, keys).select(
        *df.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that the next join on ``df`` should be a sort-merge join, regardless of its estimated size.

    Spark estimates sizes from compressed files and ignores the rows added by ``explode``, so it may otherwise
    collect a table to the driver for a broadcast when it is a hundred times larger than estimated.
    """
    return df.hint("merge")


def reset_output_partitioning(df: DataFrame) -> DataFrame:
    """Clear the output partitioning of ``df`` in the query plan, without shuffling or merging partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning. Grouping by the join key just before or after the join would disable that.
    """
    return df.coalesce(_ALL_PARTITIONS)
