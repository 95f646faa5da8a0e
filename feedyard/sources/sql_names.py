"""Register stored tables in the session catalog so that SQL users and tools can query them by name.

A name such as ``hr.profile`` is a view over an external backing table with one partition per data directory. The view
selects only the current directories. A commit adds its new partitions and then alters the view, which is atomic in
any catalog. Queries therefore see a table either before or after a job, and no data is copied.

The store records each table's catalog name, and every job that changes the table refreshes its view.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from feedyard.functions.text import quoted
from feedyard.sources.buckets import BucketSpec, passing_table
from feedyard.sources.files import Files

if TYPE_CHECKING:
    from feedyard.sources.store import Snapshot, Store, Table

_FOLDER_COLUMN = "_stored_folder"
_OWNER_PROPERTY = "feedyard.table"

_ddl_lock = threading.Lock()


def name_table(table: Table, database: str, name: str | None = None) -> None:
    """Register an existing table in the catalog as ``database.name``. ``name`` defaults to the table's own name.

    Creates the database if needed. Raises if the name already belongs to another object.
    """
    full_name = f"{database}.{name or table.name}"
    if not re.fullmatch(r"\w+\.\w+", full_name, re.ASCII):
        raise ValueError(
            f"{full_name} must be two names of letters, digits and underscores"
        )
    _refresh_view(table, full_name)
    if table.store.mark(_catalog_marker_key(table.name)) != full_name:
        table.store.publish([], {_catalog_marker_key(table.name): full_name})


def register_names(store: Store) -> None:
    """Re-register all of a store's tables that have catalog names. Needed in sessions without a persistent catalog."""
    refresh_names(store, store.snapshots())


def refresh_names(store: Store, table_names: Iterable[str]) -> None:
    """Point the views of these tables at their current snapshots, skipping tables without a catalog name."""
    markers = store.marks()
    for table in table_names:
        if full_name := markers.get(_catalog_marker_key(table)):
            _refresh_view(store.table(table), full_name)


def tidy_catalog(store: Store) -> None:
    """Drop the stale partitions and backing tables of a store's registered tables. No files are deleted.

    As with cleaning up replaced directories, run this only when no job is writing to the store and no earlier query
    is still reading it.
    """
    spark = store.spark
    for table in store.snapshots():
        if not (full_name := store.mark(_catalog_marker_key(table))):
            continue
        (database, name), snapshot = full_name.split("."), _refresh_view(
            store.table(table), full_name
        )
        backing_table, active_partitions = _ensure_backing_table(
            snapshot, database, name
        ), set(map(_digest, snapshot.paths))
        for row in spark.sql(
            f"SHOW TABLES IN {quoted(database)} LIKE '{name}_folders_*'"
        ).collect():
            candidate_table = f"{quoted(database)}.{quoted(row.tableName)}"
            if candidate_table.lower() != backing_table.lower() and _is_owned_by(
                snapshot.table, candidate_table
            ):
                spark.sql(f"DROP TABLE {candidate_table}")
        registered_partitions = {
            spec.partition("=")[2]
            for (spec,) in spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
        }
        if stale_specs := [
            f"PARTITION ({_FOLDER_COLUMN} = '{partition}')"
            for partition in registered_partitions - active_partitions
        ]:
            spark.sql(
                f"ALTER TABLE {backing_table} DROP IF EXISTS {', '.join(stale_specs)}"
            )


@contextmanager
def read_with_buckets(snapshot: Snapshot) -> Iterator[DataFrame]:
    """Yield a snapshot as a DataFrame with bucketing metadata, valid inside the ``with`` block."""
    with passing_table(snapshot.table.spark) as name:
        _register_partitions(snapshot, name)
        yield snapshot.table.spark.table(name).drop(_FOLDER_COLUMN)


def _refresh_view(table: Table, full_name: str) -> Snapshot:
    """Update the view until the snapshot is stable, since a concurrent job may commit and alter the view first."""
    view_snapshot = None
    with _ddl_lock:
        while (latest_snapshot := table.snapshot()) != view_snapshot:
            _create_or_alter_view(latest_snapshot, *full_name.split("."))
            view_snapshot = latest_snapshot
    return view_snapshot


def _create_or_alter_view(snapshot: Snapshot, database: str, name: str) -> None:
    table = snapshot.table
    view = f"{quoted(database)}.{quoted(name)}"
    spark = table.spark
    database_location = _sql_string_literal(table.store.resolve(f"_catalog/{database}"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {database_location}"
    )
    view_exists = spark.catalog.tableExists(view)
    if view_exists and not _is_owned_by(table, view):
        raise FileExistsError(
            f"{view} is not {table.store.resolve(table.name)}; drop it, or choose another name"
        )

    backing_table = _ensure_backing_table(snapshot, database, name)
    _register_partitions(snapshot, backing_table)
    partition_filter = f"{_FOLDER_COLUMN} IN ({', '.join(_sql_string_literal(_digest(path)) for path in snapshot.paths) or 'NULL'})"
    ddl_prefix = (
        f"ALTER VIEW {view}"
        if view_exists
        else f"CREATE VIEW {view} {_owner_properties_clause(table)}"
    )
    spark.sql(
        f"{ddl_prefix} AS SELECT {', '.join(map(quoted, snapshot.schema.names))} FROM {backing_table} WHERE {partition_filter}"
    )


def _ensure_backing_table(snapshot: Snapshot, database: str, name: str) -> str:
    """Return the backing table name. It changes with the schema or bucketing, so the view can switch atomically."""
    return f"{quoted(database)}.{quoted(f'{name}_folders_{_digest(_definition(snapshot))}')}"


def _register_partitions(snapshot: Snapshot, name: str) -> None:
    spark = snapshot.table.spark
    if file_paths := [
        path for path in snapshot.adopted if not Files(spark, path).is_folder(path)
    ]:
        raise ValueError(
            f"a catalog reads folders, and {file_paths[0]} is a file; copy the table first"
        )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {_definition(snapshot)}")
    partition_specs = [
        f"PARTITION ({_FOLDER_COLUMN} = '{_digest(path)}') LOCATION {_sql_string_literal(location)}"
        for path, location in zip(snapshot.paths, snapshot.locations, strict=True)
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_specs)}")


def _definition(snapshot: Snapshot) -> str:
    table = snapshot.table
    bucket_spec = BucketSpec.of(snapshot.table.partition_by)
    return (
        f"({snapshot.schema.toNullable().toDDL()}, {_FOLDER_COLUMN} string) USING {table.file_format} "
        f"PARTITIONED BY ({_FOLDER_COLUMN}) {bucket_spec.clause if bucket_spec else ''} "
        f"LOCATION {_sql_string_literal(table.store.resolve(table.name))} {_owner_properties_clause(table)}"
    )


def _owner_properties_clause(table: Table) -> str:
    return f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{_digest(table.store.resolve(table.name))}')"


def _is_owned_by(table: Table, name: str) -> bool:
    properties = dict(table.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    return properties.get(_OWNER_PROPERTY) == _digest(table.store.resolve(table.name))


def _catalog_marker_key(table: str) -> str:
    return f"{table}/catalog name"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"
