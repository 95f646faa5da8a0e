"""Copy-on-write deletes that rewrite only the folders containing both deleted and retained rows.

A single scan of the predicate columns classifies the table's folders. Folders with no matching rows are left untouched,
folders with only matching rows are dropped without being read again, and the rest are rewritten under their existing
labels, so that a retry still detects an already committed batch.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import quoted
from feedyard.sources.store import TableChange, Snapshot

Enrich = Callable[[DataFrame], DataFrame]


def delete_where(
    snapshot: Snapshot, condition: Column, enrich: Enrich = lambda df: df
) -> None:
    """Delete the rows for which ``condition`` is true. If no rows match, nothing is written.

    ``enrich`` may add columns for ``condition`` to reference, such as the result of a lookup. They are not stored.
    """
    if changes := plan_delete(snapshot, condition, enrich):
        snapshot.table.store.publish(changes)


def plan_delete(
    snapshot: Snapshot, condition: Column, enrich: Enrich = lambda df: df
) -> list[TableChange]:
    """Return the table changes for ``delete_where`` without publishing them."""
    if not snapshot.paths:
        return []
    should_delete = condition.eqNullSafe(True)
    changes = []
    affected_paths, retained_paths = _classify_paths(snapshot, should_delete, enrich)
    for label, subset in snapshot.where(affected_paths.__contains__).shares().items():
        to_rewrite = subset.where(retained_paths.__contains__)
        retained_df = (
            enrich(to_rewrite.rows)
            .where(~should_delete)
            .selectExpr(*map(quoted, snapshot.schema.names))
            if to_rewrite.paths
            else None
        )
        changes.append(subset.rewriting(retained_df, label))
    return changes


def _classify_paths(
    snapshot: Snapshot, should_delete: Column, enrich: Enrich
) -> tuple[set[str], set[str]]:
    """Return the paths with rows to delete and the paths with rows to retain. Adopted paths are classified as a unit."""
    depth = 3 if snapshot.table.partition_by else 2
    file_path = snapshot.rows.metadataColumn("_metadata")["file_path"]
    folder = F.substring_index(
        F.substring_index(file_path, "/", -depth - 1), "/", depth
    )
    rows_with_path = snapshot.rows.withColumn("_stored_path", folder)
    known_paths = set(snapshot.paths)
    adopted_paths = snapshot.adopted
    paths_by_match = {True: set(), False: set()}
    for encoded_path, is_match in (
        enrich(rows_with_path)
        .select("_stored_path", should_delete)
        .distinct()
        .collect()
    ):
        if (path := unquote(encoded_path)) not in known_paths and not adopted_paths:
            raise RuntimeError(
                f"{snapshot.table.name} has rows in {path}, which is none of its folders"
            )
        paths_by_match[is_match].update(
            [path] if path in known_paths else adopted_paths
        )
    return paths_by_match[True], paths_by_match[False]
