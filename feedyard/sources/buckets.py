"""Hash-partition a table by key, so that all rows for a key are stored in one known directory.

The hash is the same one Spark uses for bucketing and shuffle partitioning. Each directory is written as a bucket, so
Spark can join the table on its key without a shuffle and serve a point lookup from a single file.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrameWriter, SparkSession

from feedyard.functions.text import quoted

# The largest power of two within Spark's default bucket limit.
MAX_BUCKETS = 1 << 16

_QUOTED_IDENTIFIER_PATTERN = r"`((?:[^`]|``)+)`"


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning on ``keys`` into ``count`` buckets."""

    keys: tuple[str, ...]
    count: int

    @classmethod
    def of(cls, partition_by: str | None) -> Self | None:
        """Parse a table's partition expression, or return None if it is not in the format of ``expression``."""
        match = re.fullmatch(
            rf"pmod\(hash\((?P<keys>{_QUOTED_IDENTIFIER_PATTERN}(?:, {_QUOTED_IDENTIFIER_PATTERN})*)\), (?P<count>\d+)\)",
            partition_by or "",
        )
        if not match:
            return None
        return cls(
            tuple(
                key.replace("``", "`")
                for key in re.findall(_QUOTED_IDENTIFIER_PATTERN, match["keys"])
            ),
            int(match["count"]),
        )

    @classmethod
    def sized(cls, keys: tuple[str, ...], table_bytes: int, bucket_bytes: int) -> Self:
        """Create a spec with the smallest power-of-two bucket count that keeps each bucket within ``bucket_bytes``."""
        return cls(
            keys,
            min(1 << (table_bytes // max(bucket_bytes, 1)).bit_length(), MAX_BUCKETS),
        )

    @property
    def expression(self) -> str:
        """The SQL expression to pass as a table's ``partition_by``."""
        return f"pmod(hash({self._columns}), {self.count})"

    @property
    def clause(self) -> str:
        """The DDL clause that declares this bucketing in a table definition."""
        return f"CLUSTERED BY ({self._columns}) INTO {self.count} BUCKETS"

    def save(self, spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
        """Write bucketed files to a new directory via a temporary table, since Spark only buckets catalog tables."""
        with passing_table(spark) as table_name:
            writer.bucketBy(self.count, *self.keys).sortBy(*self.keys).saveAsTable(
                table_name, path=folder
            )

    @property
    def _columns(self) -> str:
        return ", ".join(map(quoted, self.keys))


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table. The table is dropped on exit, but its files are kept."""
    table_name = f"feedyard_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
