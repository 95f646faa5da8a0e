"""Select current records from staging data and prune obsolete ones.

There are two staging formats. *Batch* staging holds successive extracts identified by ``_batch``.
A *change log* holds multiple versions of each ID, ordered by ``_synced`` and ``_index``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_ORDER = ("_synced", "_index")


def latest_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values. Nulls sort lowest.

    Spark plans this rank filter as a window group limit that also runs before the shuffle, so at most
    one row per key is shuffled from each input partition, regardless of the number of versions.
    """
    return _first_row_per_key(df, keys, [F.desc_nulls_last(name) for name in order_by])


def earliest_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` values. Nulls sort highest."""
    return _first_row_per_key(df, keys, [F.asc_nulls_last(name) for name in order_by])


def is_live_record(
    key: str = "id", deleted_column: str = "_deleted", deny: Sequence[str] = ()
) -> Column:
    """Return a null-safe predicate: the tombstone flag is explicitly false and the key is not null or in ``deny``."""
    return (
        F.col(key).isNotNull()
        & ~F.col(key).isin(*deny)
        & F.col(deleted_column).eqNullSafe(False)
    )


def filter_live_records(
    df: DataFrame,
    key: str = "id",
    deleted_column: str = "_deleted",
    deny: Sequence[str] = (),
) -> DataFrame:
    """Return live records. Apply after ``latest_per_key`` so that keys whose latest version is a tombstone are dropped."""
    return df.where(is_live_record(key, deleted_column, deny))


def filter_latest_batch(
    df: DataFrame, batch_column: str = "_batch", newest: int | None = None
) -> DataFrame:
    """Return all rows in the table's latest batch. Pass the batch number as ``newest`` if it is already known."""
    return df.where(
        F.col(batch_column)
        == (_max_scalar(df, batch_column) if newest is None else newest)
    )


def filter_earliest_batch(df: DataFrame, batch_column: str = "_batch") -> DataFrame:
    """Return all rows in the table's earliest batch."""
    return df.where(F.col(batch_column) == df.select(F.min(batch_column)).scalar())


def filter_latest_sync(df: DataFrame, synced_column: str = "_synced") -> DataFrame:
    """Return all rows with the table's latest sync time."""
    return filter_latest_batch(df, synced_column)


def list_batch_numbers(
    df: DataFrame, batch_column: str = "_batch", last: int | None = None
) -> list[int]:
    """Return the distinct batch numbers in ascending order, optionally limited to the ``last`` most recent."""
    batch_numbers = df.select(batch_column).dropna().distinct()
    if last is not None:
        batch_numbers = batch_numbers.orderBy(F.desc(batch_column)).limit(last)
    return sorted(row[0] for row in batch_numbers.collect())


def prune_old_batches(staging: DataFrame, batch_column: str = "_batch") -> DataFrame:
    """Drop all but the latest batch. Rows with a null batch number are kept because their age is unknown."""
    return staging.where(
        F.col(batch_column).isNull()
        | (F.col(batch_column) == _max_scalar(staging, batch_column))
    )


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def _max_scalar(df: DataFrame, column: str) -> Column:
    return df.select(F.max(column)).scalar()
