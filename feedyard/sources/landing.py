"""The landing zone: append-only tables loaded one numbered extract batch at a time.

Incremental loaders track the files they have ingested in a companion table.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.times import timestamp_ntz_literal
from feedyard.operators.lookup import anti_join
from feedyard.operators.reshape import union_with_label
from feedyard.sources.listing import listed_files
from feedyard.sources.store import TableChange, Snapshot, Store, Table

RECEIPTS = "receipts"

# Maximum number of files per batch when loading a backlog.
FILES_PER_LOAD = 10_000


@dataclass(frozen=True)
class LandingBatch:
    """A numbered extract batch from one ``source`` system in a landing store."""

    landing: Store
    source: str
    number: int

    def land(
        self,
        tables: Mapping[str, DataFrame],
        as_of: datetime,
        json_copies: Mapping[str, str] | None = None,
        lost: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Write several DataFrames atomically, overwriting any earlier attempt for the same table and batch.

        Adds the metadata columns ``_batch``, ``_synced`` and a monotonically increasing ``_index``. Tables not in
        ``tables`` keep their rows for this batch. ``json_copies`` maps landing tables to the tables that receive a
        JSON export of their rows, and ``lost`` gives the number of rows dropped from each table by a row limit.

        Returns the audit records, which are written last to the ``receipts`` table: each table's ``row_count`` and
        ``rows_lost``, and the ``cursor`` at which the source's next extract starts.
        """
        batch_number = F.lit(self.number).cast("long")
        synced_at = timestamp_ntz_literal(as_of)
        metadata_columns = {
            "_batch": batch_number,
            "_index": F.monotonically_increasing_id(),
            "_synced": synced_at,
        }
        self.landing.publish(
            [
                self._replacing(name, df.withColumns(metadata_columns))
                for name, df in tables.items()
            ]
        )

        table_name_col = F.col("table_name")
        counts_df = union_with_label(
            {name: self.read(name).rows.select() for name in tables}, "table_name"
        ).agg(*[F.count_if(table_name_col == name).alias(name) for name in tables])
        rows_lost = F.coalesce(
            *[
                F.when(table_name_col == name, lost_count)
                for name, lost_count in (lost or {}).items()
            ],
            F.lit(0),
        )
        new_audit_df = counts_df.unpivot(
            [], None, "table_name", "row_count"
        ).withColumns(
            {
                "rows_lost": rows_lost.cast("long"),
                "source": F.lit(self.source),
                "_batch": batch_number,
                "cursor": synced_at,
            }
        )
        existing_audit_df = (
            self.landing.table(RECEIPTS)
            .snapshot(new_audit_df.schema)
            .labelled(self._label)
            .rows
        )
        audit_df = new_audit_df.unionByName(
            existing_audit_df.where(~table_name_col.isin(*tables))
        )
        export_changes = [
            self._replacing(export_name, self.read(name).rows, "json")
            for name, export_name in (json_copies or {}).items()
        ]
        self.landing.publish([self._replacing(RECEIPTS, audit_df), *export_changes])
        return self.read(RECEIPTS).rows.where(table_name_col.isin(*tables))

    def read(self, table: str) -> Snapshot:
        """Return a snapshot of this batch's rows in a landing table."""
        return self.landing.table(table).snapshot().labelled(self._label)

    @property
    def _label(self) -> str:
        return f"{self.source}-{self.number}"

    def _replacing(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> TableChange:
        return self.landing.table(table, file_format).replacing(df, self._label)


def get_loaded_files(table: Table) -> Snapshot:
    """Return a snapshot of the ``<name>_files`` tracking table, which holds the ``file_path`` of each loaded file."""
    return table.store.table(f"{table.name}_files").snapshot("file_path string")


def iter_new_files(
    path: str, table: Table, files_per_load: int = FILES_PER_LOAD
) -> Iterator[list[str]]:
    """Yield batches of the file paths under ``path`` that have not been loaded into the table yet.

    The listing and tracking table grow without bound, so they are anti-joined in Spark and only new paths are fetched.
    """
    with listed_files(table.spark, path) as files_df:
        new_files = anti_join(
            files_df, get_loaded_files(table).rows, ["file_path"]
        ).toLocalIterator()
        while batch := sorted(
            row.file_path for row in islice(new_files, files_per_load)
        ):
            yield batch
