"""Time-off staging tables, one per ``feed`` value in the raw data.

The ``recent`` feed contains requests changed within the lookback window, and ``full`` contains the entire report.
"""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.columns import create_empty_df
from feedyard.operators.reshape import union_by_name
from feedyard.sources.feeds import TIMEOFF_STAGING_SCHEMA
from feedyard.sources.store import PARTITION_BY_BATCH, TableChange, Store, Table

RECENT, FULL = "recent", "full"
MAX_FEEDS = 1_000

_TABLE_PREFIX = "timeoff_"


def filter_by_feed(df: DataFrame, feed: str) -> DataFrame:
    """Return one feed's rows, dropping the ``feed`` column to match the staging table schema."""
    return df.where(F.col("feed") == feed).drop("feed")


def get_feed_table(store: Store, feed: str) -> Table:
    """Return a feed's staging table, such as ``timeoff_recent``, partitioned by batch."""
    return store.table(
        _TABLE_PREFIX + quote(feed, safe=""), partition_by=PARTITION_BY_BATCH
    )


def list_feed_tables(store: Store) -> dict[str, Table]:
    """Return the existing staging tables, keyed by feed."""
    table_names = [name for name in store.snapshots() if name.startswith(_TABLE_PREFIX)]
    return {
        unquote(name.removeprefix(_TABLE_PREFIX)): store.table(name)
        for name in table_names
    }


def get_latest_batch_per_feed(
    df: DataFrame, max_feeds: int = MAX_FEEDS
) -> dict[str, int | None]:
    """Return the latest batch of each feed in ``df``. Raise if a feed is null or there are more than ``max_feeds``."""
    latest_batches = df.groupBy("feed").agg(F.max("_batch")).take(max_feeds + 1)
    if len(latest_batches) > max_feeds or any(
        feed is None for feed, _ in latest_batches
    ):
        raise ValueError(
            f"every row must name its feed, and there may be at most {max_feeds} feeds"
        )
    return dict(latest_batches)


def plan_append_by_feed(
    df: DataFrame, store: Store, max_feeds: int = MAX_FEEDS
) -> list[TableChange]:
    """Build the table changes that append each row to its feed's staging table."""
    return [
        get_feed_table(store, feed).appending(filter_by_feed(df, feed))
        for feed in get_latest_batch_per_feed(df, max_feeds)
    ]


def stage_by_feed(df: DataFrame, store: Store, max_feeds: int = MAX_FEEDS) -> None:
    """Append each row to its feed's staging table in one atomic commit."""
    store.publish(plan_append_by_feed(df, store, max_feeds))


def read_feeds(store: Store) -> DataFrame:
    """Return the union of all feed staging tables, with a ``feed`` column."""
    feed_dfs = [
        table.read().withColumn("feed", F.lit(feed))
        for feed, table in list_feed_tables(store).items()
    ]
    return union_by_name(
        [create_empty_df(store.spark, TIMEOFF_STAGING_SCHEMA), *feed_dfs]
    )
