"""Table storage with atomic commits and snapshot reads, so a table can be overwritten while it is being read.

An in-place overwrite deletes the existing data first, so a failed job loses the table and a job cannot read the table
it overwrites. Here Spark always writes to a new directory, and a small manifest file is then updated to point to it::

    warehouse/_current.json
    warehouse/profile/rows-3f9c.../part-*.parquet
    warehouse/duty_log/rows-81d0.../_partition=2024-11-03/part-*.parquet

The manifest also holds *markers*, such as the last micro-batch a stream applied. They are committed atomically with
the data, so a restarted job knows exactly where to resume. This module never deletes replaced directories.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard.functions.text import quoted
from feedyard.operators.columns import to_struct_type, create_empty_df
from feedyard.session import run_in_parallel, new_scratch_path
from feedyard.sources.buckets import BucketSpec
from feedyard.sources.files import Files, escape_glob_paths
from feedyard.sources.sql_names import refresh_names

Markers = Mapping[str, int | str]

# Partition expressions on ingestion metadata. Retention drops whole partitions, and new row versions go to the latest.
PARTITION_BY_BATCH = "_batch"
PARTITION_BY_SYNC_DAY = "date(_synced)"
PARTITION_BY_SYNC_WEEK = "trunc(date(_synced), 'week')"

_PARTITION_COLUMN = "_partition"


@dataclass(frozen=True)
class TableChange:
    """A pending change to one table: write ``rows`` to a new directory that supersedes the ``replaced`` paths."""

    table: Table
    schema: StructType
    rows: DataFrame | None = None
    replaced: Sequence[str] = ()
    label: str = "rows"


class Store:
    """A directory of tables with atomic multi-table commits. A table allows concurrent appends but only one rewrite."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = Files(spark, root)
        self.folder = self.files.qualified(root)
        self._pointer = f"{self.folder}/_current.json"

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, label))

    def table(
        self, name: str, file_format: str = "parquet", partition_by: str | None = None
    ) -> Table:
        """Return a handle to a table, which need not exist. Format and partitioning apply on the first write."""
        return Table(self, name, file_format, partition_by)

    def snapshots(self) -> dict[str, Snapshot]:
        """Return snapshots of all existing tables from a single manifest version."""
        snapshots = {}
        for name, entry in _parse_manifest(self.files.read_text(self._pointer))[
            "tables"
        ].items():
            table = self.table(name, entry["format"], entry["partition_by"])
            snapshots[name] = Snapshot(
                table, StructType.fromJson(entry["schema"]), entry["paths"]
            )
        return snapshots

    def marks(self) -> Markers:
        """Return all markers from a single manifest version."""
        return _parse_manifest(self.files.read_text(self._pointer))["marks"]

    def mark(self, name: str) -> int | str | None:
        return self.marks().get(name)

    def publish(
        self, changes: Sequence[TableChange], markers: Markers | None = None
    ) -> None:
        """Write all changes in parallel, then commit them atomically with the markers."""
        if any(change.table.store.folder != self.folder for change in changes):
            raise ValueError(
                f"tables that change together must all be in {self.folder}"
            )
        self.point_to(
            zip(
                changes, run_in_parallel(self.spark, self._write, changes), strict=True
            ),
            markers,
        )
        refresh_names(self, {change.table.name for change in changes})

    def point_to(
        self,
        staged_changes: Iterable[tuple[TableChange, Sequence[str]]],
        markers: Markers | None = None,
    ) -> None:
        """Update the manifest to point to the directories that hold each change's data."""

        def update_manifest(manifest_json: str | None) -> str:
            manifest = _parse_manifest(manifest_json)
            manifest["marks"].update(markers or {})
            for change, new_paths in staged_changes:
                table, replaced_paths = change.table, set(change.replaced)
                entry = manifest["tables"].get(table.name, {"paths": []})
                retained_paths = [
                    path for path in entry["paths"] if path not in replaced_paths
                ]
                if not replaced_paths.issubset(entry["paths"]) or (
                    retained_paths and entry["partition_by"] != table.partition_by
                ):
                    raise RuntimeError(
                        f"two jobs have rewritten {table.name} at once; run this one again"
                    )
                manifest["tables"][table.name] = {
                    "format": table.file_format,
                    "partition_by": table.partition_by,
                    "schema": change.schema.jsonValue(),
                    "paths": [*retained_paths, *new_paths],
                }
            return json.dumps(manifest)

        self.files.update_text(self._pointer, update_manifest)

    def unused_paths(self) -> list[str]:
        """Return directories with no data referenced by any table. This includes those of in-progress writes."""
        unreferenced_paths = []
        for name, snapshot in self.snapshots().items():
            if self.files.exists(self.resolve(name)):
                referenced_dirs = {path.split("/")[1] for path in snapshot.paths}
                unreferenced_paths += [
                    entry.path
                    for entry in self.files.entries(self.resolve(name))
                    if entry.name not in referenced_dirs
                ]
        return unreferenced_paths

    def resolve(self, path: str) -> str:
        """Fully qualify a manifest path. Paths inside the store are relative so that the store can be relocated."""
        return path if ":/" in path else f"{self.folder}/{path}"

    def _write(self, change: TableChange) -> list[str]:
        table, df = change.table, change.rows
        if df is None:
            return []
        output_dir = f"{table.name}/{change.label}-{uuid.uuid4().hex}"
        if not table.partition_by:
            df.write.save(self.resolve(output_dir), table.file_format)
            return [output_dir]
        writer = df.withColumn(_PARTITION_COLUMN, table.partition()).write.partitionBy(
            _PARTITION_COLUMN
        )
        if bucket_spec := BucketSpec.of(table.partition_by):
            bucket_spec.save(
                self.spark, writer.format(table.file_format), self.resolve(output_dir)
            )
        else:
            writer.save(self.resolve(output_dir), table.file_format)
        return [
            f"{output_dir}/{entry.name}"
            for entry in self.files.entries(self.resolve(output_dir))
        ]


@dataclass(frozen=True)
class Table:
    """A named table in a store. Spark writes one directory per value of the SQL expression ``partition_by``."""

    store: Store
    name: str
    file_format: str = "parquet"
    partition_by: str | None = None

    def __post_init__(self) -> None:
        if (
            not self.name
            or self.name.startswith(("_", "."))
            or set(self.name) & set("/:")
        ):
            raise ValueError(f"{self.name!r} cannot be the name of a table")

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def exists(self) -> bool:
        return self.name in self.store.snapshots()

    def partitioned(self, partition_expr: str | None) -> Table:
        """Return the table as stored or, if it is new, with ``partition_expr`` as its default partitioning."""
        existing = self.store.snapshots().get(self.name)
        return (
            existing.table
            if existing
            else replace(self, partition_by=self.partition_by or partition_expr)
        )

    def partition(self) -> Column:
        """Return an expression for each row's partition value, which is never null."""
        value = F.expr(self.partition_by or "NULL").cast("string")
        return F.coalesce(F.nullif(value, F.lit("")), F.lit("none"))

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Shuffle ``df`` so that each partition is written as a few evenly sized files."""
        rebalance_keys = [_PARTITION_COLUMN] if self.partition_by else []
        return (
            df.withColumn(_PARTITION_COLUMN, self.partition())
            .hint("rebalance", *rebalance_keys)
            .drop(_PARTITION_COLUMN)
        )

    def snapshot(self, schema: StructType | str | None = None) -> Snapshot:
        """Return the current snapshot. For a missing table, return an empty one if ``schema`` is given, else raise."""
        snapshot = self.store.snapshots().get(self.name)
        if snapshot is None and schema is None:
            raise FileNotFoundError(f"{self.store.folder} has no table {self.name}")
        return snapshot or Snapshot(self, to_struct_type(schema), ())

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot as a DataFrame. Later commits do not affect the result."""
        return self.snapshot(schema).rows

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. Raises if it already exists."""
        self.refuse_existing()
        self.replace(df)

    def adopt(self, path: str, schema: StructType | str) -> None:
        """Create an unpartitioned table over an existing file or directory without copying or modifying it."""
        self.refuse_existing()
        change = TableChange(replace(self, partition_by=None), to_struct_type(schema))
        self.store.point_to([(change, [Files(self.spark, path).qualified(path)])])

    def replace(self, df: DataFrame) -> None:
        self.store.publish([self.replacing(df)])

    def append(self, df: DataFrame, markers: Markers | None = None) -> None:
        self.store.publish([self.appending(df)], markers)

    def replacing(self, df: DataFrame, label: str | None = None) -> TableChange:
        """Build a change that overwrites the whole table with ``df``, or only the data written under ``label``."""
        current_snapshot = self.snapshot(df.schema)
        replaced_snapshot = (
            current_snapshot.labelled(label) if label else current_snapshot
        )
        return TableChange(
            current_snapshot.table,
            df.schema,
            df,
            replaced_snapshot.paths,
            label or "rows",
        )

    def appending(self, df: DataFrame) -> TableChange:
        """Build a change that appends ``df``, which must match the table's column names and types, in any order."""
        current_snapshot = self.snapshot(df.schema)
        schema = current_snapshot.schema
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.name} is {schema.simpleString()} and cannot take {df.schema.simpleString()}"
            )
        return TableChange(
            current_snapshot.table, schema, df.selectExpr(*map(quoted, schema.names))
        )

    def refuse_existing(self) -> None:
        if self.exists():
            raise FileExistsError(
                f"{self.store.folder} already has a table {self.name}"
            )


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table or a subset of its directories. Rewriting it preserves rows appended later."""

    table: Table
    schema: StructType
    paths: Sequence[str]

    @property
    def locations(self) -> list[str]:
        """The fully qualified data paths, for external readers."""
        return [self.table.store.resolve(path) for path in self.paths]

    @cached_property
    def rows(self) -> DataFrame:
        if not self.paths:
            return create_empty_df(self.table.spark, self.schema)
        return self.table.spark.read.load(
            escape_glob_paths(self.locations), self.table.file_format, self.schema
        )

    @property
    def adopted(self) -> list[str]:
        """The data paths located outside the store."""
        return [path for path in self.paths if ":/" in path]

    def file_sizes(self, path: str) -> list[int]:
        location = self.table.store.resolve(path)
        return [
            file.size
            for file in Files(self.table.spark, location).files_under(location)
        ]

    def where(self, predicate: Callable[[str], bool]) -> Snapshot:
        """Filter the snapshot to the paths that satisfy ``predicate``."""
        return replace(self, paths=list(filter(predicate, self.paths)))

    def labelled(self, label: str) -> Snapshot:
        """Filter the snapshot to the data written under ``label``."""
        return self.where(lambda path: label_of(path) == label)

    def shares(self) -> dict[str, Snapshot]:
        """Split the snapshot by label. Rewriting each one individually keeps landing batches separate."""
        paths_by_label = groupby(sorted(self.paths, key=label_of), label_of)
        return {
            label: replace(self, paths=list(paths)) for label, paths in paths_by_label
        }

    def partitions(self, values_df: DataFrame) -> Snapshot:
        """Prune to the partitions in the single-column ``values_df``. An unpartitioned table is one partition."""
        if not self.paths or not self.table.partition_by:
            return (
                replace(self, paths=())
                if not self.paths or values_df.isEmpty()
                else self
            )
        partition_values = {value for (value,) in values_df.distinct().collect()}
        return self.where(lambda path: partition_of(path) in partition_values)

    def rewriting(self, df: DataFrame | None, label: str = "rows") -> TableChange:
        """Build a change that replaces this snapshot's rows with ``df``, or deletes them if ``df`` is None."""
        change = (
            TableChange(self.table, self.schema)
            if df is None
            else self.table.appending(df)
        )
        return replace(change, replaced=self.paths, label=label)

    def rewrite(self, df: DataFrame | None) -> None:
        self.table.store.publish([self.rewriting(df)])


def label_of(path: str) -> str:
    """Return the label under which a snapshot path was written."""
    return "rows" if ":/" in path else path.split("/")[1].rpartition("-")[0]


def partition_of(path: str) -> str:
    """Extract the partition value from a data path of a partitioned table."""
    return unquote(path.rpartition(f"/{_PARTITION_COLUMN}=")[2])


def _parse_manifest(manifest_json: str | None) -> dict:
    return json.loads(manifest_json) if manifest_json else {"tables": {}, "marks": {}}
