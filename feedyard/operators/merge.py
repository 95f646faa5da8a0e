"""Upserts, soft deletes and hard deletes. Each takes a table's current rows and returns its updated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.operators.lookup import with_match_flag
from feedyard.operators.versions import latest_per_key


def ensure_unique_keys(
    source: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate ``source`` for a merge, keeping the latest row per key by ``order``.

    Without ``order``, duplicate keys raise ``ValueError``. Null keys never match, not even each other,
    so all rows with a null key are kept.
    """
    keyed_rows = source.dropna(subset=list(keys))
    if order:
        null_key_rows = source.where(
            F.array_contains(F.array(*[F.col(key).isNull() for key in keys]), True)
        )
        return latest_per_key(keyed_rows, keys, order).unionByName(null_key_rows)
    duplicate = (
        keyed_rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .first()
    )
    if duplicate:
        raise ValueError(
            f"the source holds key {duplicate[:-1]} more than once; give an order to choose a row"
        )
    return source


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Update matched rows with the source values, including nulls, and insert unmatched source rows.

    Target-only columns are preserved on update and null on insert. Duplicate source keys are handled by
    ``ensure_unique_keys``; set ``unique`` to skip this if the keys are known to be unique. The target is only
    filtered by the source keys, so it is not shuffled as long as they are small enough to broadcast.
    """
    if not unique:
        source = ensure_unique_keys(source, keys, order)
    source_keys = source.select(*keys)
    unmatched = target.join(source_keys, list(keys), "left_anti")
    matched = target.join(source_keys, list(keys), "left_semi")
    return full_sync(matched, source, keys, unique=True).unionByName(unmatched)


def full_sync(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Apply updates, inserts and deletes in one step so that the result has exactly the source's keys.

    The target is read only for columns missing from the source, which are preserved on update.
    """
    if not unique:
        source = ensure_unique_keys(source, keys, order)
    target_only_columns = [
        name for name in target.columns if name not in source.columns
    ]
    if target_only_columns:
        source = source.join(
            target.select(*keys, *target_only_columns), list(keys), "left"
        )
    return source.select(*target.columns)


def soft_delete_missing(
    target: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    eligible: Column,
    flag_column: str,
    *,
    skip_if_empty: bool = False,
) -> DataFrame:
    """Set ``flag_column`` on eligible rows missing from the full ``snapshot``, and clear it on those present.

    Ineligible rows keep their current flag. An empty snapshot flags every eligible row, unless
    ``skip_if_empty`` is set, in which case it is treated as a failed extract and nothing changes.
    """
    if skip_if_empty and snapshot.isEmpty():
        return target
    joined = with_match_flag(target, snapshot, keys, "_reported")
    return joined.withColumn(
        flag_column, F.when(eligible, ~F.col("_reported")).otherwise(F.col(flag_column))
    ).drop("_reported")


def delete_absent(
    target: DataFrame, source: DataFrame, key: str, *, skip_if_empty: bool = False
) -> DataFrame:
    """Hard delete rows with ``DELETE WHERE key NOT IN (source)`` semantics, avoiding the broadcast it requires.

    Target rows with a null key are kept, and any null source key prevents all deletes. An empty source deletes
    every row unless ``skip_if_empty`` is set.
    """
    should_delete = is_absent(
        source, key, F.col("_listed"), skip_if_empty=skip_if_empty
    )
    return (
        with_match_flag(target, source, [key], "_listed")
        .where(~should_delete)
        .drop("_listed")
    )


def is_absent(
    source: DataFrame, key: str, in_source: Column, *, skip_if_empty: bool = False
) -> Column:
    """Return the non-null delete condition for ``delete_absent``. ``in_source`` flags keys found in the source."""
    row_count, non_null_count = source.select(F.count("*"), F.count(key)).first()
    if row_count == 0:
        return F.lit(not skip_if_empty)
    return F.lit(non_null_count == row_count) & ~in_source & F.col(key).isNotNull()


def diff_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-null key with the ``action`` that ``full_sync`` would apply: update, insert or delete."""
    all_keys = target.select(*keys, F.lit(False).alias("_new")).union(
        source.select(*keys, F.lit(True))
    )
    action = (
        F.when(F.bool_and("_new"), "insert")
        .when(F.bool_or("_new"), "update")
        .otherwise("delete")
    )
    return all_keys.dropna(subset=list(keys)).groupBy(*keys).agg(action.alias("action"))


def diff_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys that ``full_sync`` would insert, delete or update, excluding no-op updates.

    Keys must be unique. For updates, ``changed_columns`` lists which of ``columns`` differ, using null-safe equality.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_columns = [
        F.when((action == "update") & ~old[name].eqNullSafe(new[name]), name)
        for name in columns
    ]
    return (
        target.select(*keys, F.struct(*columns).alias("old"))
        .join(
            source.select(*keys, F.struct(*columns).alias("new")),
            list(keys),
            "full_outer",
        )
        .where(~old.eqNullSafe(new))
        .select(
            *keys,
            action.alias("action"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        )
    )
