"""Merge rows into a table by key, rewriting only the partitions that contain changed rows.

The table is hash-bucketed by its key, so a changed key rewrites one bucket and the change-detection join shuffles
only the source. Each bucket is read by one task. An unpartitioned table is therefore treated as a single bucket,
and the bucket count grows whenever buckets exceed ``spark.sql.files.maxPartitionBytes``. A table with any other
partitioning keeps its layout and is scanned for the keys.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from feedyard.functions.text import named, quoted
from feedyard.functions.times import TIME_FORMATS
from feedyard.session import persisted, get_max_partition_bytes
from feedyard.sources.buckets import MAX_BUCKETS, BucketSpec
from feedyard.sources.sql_names import read_with_buckets, refresh_names
from feedyard.sources.store import TableChange, Snapshot, Table, partition_of

# A bucket is merged in one task, unless it or its source rows exceed this multiple of the max partition size.
MAX_TASK_SHARE = 4

# Buckets are roughly equal in size, so a small sample is enough to estimate the table size.
_SAMPLE_BUCKET_COUNT = 4


def target_col(name: str) -> Column:
    """Reference a target column in a ``MergeSpec``. The value is null if the key is not in the target."""
    return F.col("_stored")[name]


def source_col(name: str) -> Column:
    """Reference a source column in a ``MergeSpec``. The value is null if the key is not in the source."""
    return F.col("_incoming")[name]


@dataclass(frozen=True)
class MergeSpec:
    """Merge rules applied to each key. By default source rows are upserted, and their nulls overwrite target values.

    A source row is skipped unless ``takes`` is true. Columns missing from the source keep their target value. ``sets``
    then recomputes columns on every row, and rows matching ``deletes`` are deleted. If ``only_incoming``, keys missing
    from the source are always left unchanged, and buckets with no source keys are not read.
    """

    keys: Sequence[str]
    takes: Column | bool = True
    sets: Mapping[str, Column] = field(default_factory=dict)
    deletes: Column | bool = False
    only_incoming: bool = False

    def outcomes(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return each key's row ``before`` (if any) and ``after`` the merge, and whether it ``stays``. Null keys never match."""
        sides = {"_stored": target, "_incoming": source}
        target_df, source_df = (
            df.select(*map(named, self.keys), F.struct("*").alias(side))
            for side, df in sides.items()
        )
        in_target, in_source = (F.isnotnull(side) for side in sides)
        use_source = in_source & F.lit(self.takes).eqNullSafe(True)
        in_scope = in_source if self.only_incoming else F.lit(True)

        # A SQL string costs one JVM call per column instead of about forty, which matters for wide tables.
        def build_column_sql(name: str) -> str:
            target_ref, source_ref = (f"{side}.{quoted(name)}" for side in sides)
            return (
                f"if(_takes, {source_ref}, {target_ref}) AS {quoted(name)}"
                if name in source.columns
                else target_ref
            )

        target_types = dict(target.dtypes)
        drifted_cols = [
            name
            for name, dtype in source.dtypes
            if target_types.get(name, dtype) != dtype
        ]
        casts = {
            name: named(name).cast(target.schema.toNullable()[name].dataType)
            for name in drifted_cols
        }
        assignments = {
            name: F.when(in_scope, column).otherwise(named(name))
            for name, column in self.sets.items()
        }
        joined_df = target_df.join(source_df, list(self.keys), "full_outer").withColumn(
            "_takes", use_source
        )
        merged_df = (
            joined_df.selectExpr(*sides, *map(build_column_sql, target.columns))
            .withColumns(casts)
            .withColumns(assignments)
        )
        is_retained = (in_target | use_source) & ~(
            in_scope & F.lit(self.deletes).eqNullSafe(True)
        )
        after = F.expr(f"struct({', '.join(map(quoted, target.columns))})")
        return merged_df.select(
            F.col("_stored").alias("before"),
            after.alias("after"),
            is_retained.alias("stays"),
        )


def merge_into(
    table: Table,
    source: DataFrame,
    merge: MergeSpec,
    schema: StructType | str | None = None,
) -> None:
    """Merge ``source``, which must have at most one row per key, into a table. Nothing is written if no row changes.

    ``schema`` is used if the table does not exist yet.
    """
    with merging(table, source, merge, schema) as changes:
        if changes:
            table.store.publish(changes)
        else:
            # A previous run may have failed after publishing these rows but before refreshing the table's SQL name.
            refresh_names(table.store, [table.name])


@contextmanager
def merging(
    table: Table,
    source: DataFrame,
    merge: MergeSpec,
    schema: StructType | str | None = None,
) -> Iterator[list[TableChange]]:
    """Yield the changes ``merge_into`` would make. Publish them inside the ``with`` block, with any other changes or marks."""
    snapshot = table.snapshot(schema)
    keys = tuple(merge.keys)
    bucket_spec = (
        BucketSpec.of(snapshot.table.partition_by)
        if snapshot.table.partition_by
        else BucketSpec(keys, 1)
    )
    typed_df = source.withColumns(
        {key: named(key).cast(snapshot.schema[key].dataType) for key in keys}
    )
    with persisted(typed_df), ExitStack() as exit_stack:
        if bucket_spec and bucket_spec.keys == keys:
            yield _plan_bucketed_merge(
                snapshot, typed_df, merge, bucket_spec, exit_stack
            )
        else:
            yield _plan_unbucketed_merge(snapshot, typed_df, merge)


def _plan_bucketed_merge(
    snapshot: Snapshot,
    source: DataFrame,
    merge: MergeSpec,
    bucket_spec: BucketSpec,
    exit_stack: ExitStack,
) -> list[TableChange]:
    table = snapshot.table
    max_bytes = get_max_partition_bytes(snapshot.table.spark)
    target_bytes = _estimate_snapshot_bytes(snapshot)
    source_bytes_by_bucket = _estimate_bytes_by_partition(source, table.partition())
    fits_in_task = (
        max([target_bytes // bucket_spec.count, *source_bytes_by_bucket.values()])
        <= MAX_TASK_SHARE * max_bytes
    )

    def compute_outcomes(target: Snapshot, source_df: DataFrame) -> DataFrame:
        if not fits_in_task:
            return merge.outcomes(target.rows, source_df)
        if bucket_spec.count == 1:
            return merge.outcomes(target.rows.coalesce(1), source_df.coalesce(1))
        bucketed_df = exit_stack.enter_context(read_with_buckets(target))
        return merge.outcomes(
            bucketed_df,
            source_df.repartition(bucket_spec.count, *map(named, bucket_spec.keys)),
        )

    outcomes_df = compute_outcomes(
        (
            _filter_partitions(snapshot, source_bytes_by_bucket)
            if merge.only_incoming
            else snapshot
        ),
        source,
    )
    growth = source_bytes_by_bucket
    if table.exists() and not (
        growth := _estimate_partition_growth(outcomes_df, table)
    ):
        return []

    if (
        total_bytes := target_bytes + sum(growth.values())
    ) > bucket_spec.count * max_bytes and bucket_spec.count < MAX_BUCKETS:
        rebucketed_table = replace(
            table,
            partition_by=BucketSpec.sized(
                bucket_spec.keys, total_bytes, max_bytes // 2
            ).expression,
        )
        merged_df = rebucketed_table.rebalanced(
            _merged_rows(merge.outcomes(snapshot.rows, source))
        )
        return [
            TableChange(rebucketed_table, snapshot.schema, merged_df, snapshot.paths)
        ]
    affected = _filter_partitions(snapshot, growth)
    if bucket_spec.count > 1:
        outcomes_df = compute_outcomes(
            affected, source.where(table.partition().isin(*growth))
        )
    return [
        affected.rewriting(
            _merged_rows(outcomes_df)
            if fits_in_task
            else table.rebalanced(_merged_rows(outcomes_df))
        )
    ]


def _plan_unbucketed_merge(
    snapshot: Snapshot, source: DataFrame, merge: MergeSpec
) -> list[TableChange]:
    """Plan a merge in which rows can change partition: a moved row is appended to the new one and the old one is rewritten."""
    table = snapshot.table
    outcomes_df = merge.outcomes(snapshot.rows, source)
    if (
        not (changed_partitions := _estimate_partition_growth(outcomes_df, table))
        and table.exists()
    ):
        return []
    before_df = outcomes_df.select("before.*", F.struct("*").alias("_outcome"))
    to_write_df = before_df.where(
        F.isnull("_outcome.before") | table.partition().isin(*changed_partitions)
    ).select("_outcome.*")
    return [
        _filter_partitions(snapshot, changed_partitions).rewriting(
            table.rebalanced(_merged_rows(to_write_df))
        )
    ]


def _merged_rows(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.where("stays").select("after.*")


def _filter_partitions(snapshot: Snapshot, partitions: Mapping[str, int]) -> Snapshot:
    return snapshot.where(
        lambda path: not snapshot.table.partition_by or partition_of(path) in partitions
    )


def _estimate_partition_growth(outcomes_df: DataFrame, table: Table) -> dict[str, int]:
    """Map each partition that has changed rows to the estimated size in bytes of its inserted rows."""
    before, after = F.col("before"), F.col("after")
    schema_string = outcomes_df.schema["before"].dataType.simpleString()
    if "map<" in schema_string or "variant" in schema_string:
        is_changed = ~F.to_json(before, TIME_FORMATS).eqNullSafe(
            F.to_json(after, TIME_FORMATS)
        )
    else:
        is_changed = ~before.eqNullSafe(after)
    changed_df = outcomes_df.where(
        F.when(F.col("stays"), is_changed).otherwise(before.isNotNull())
    )
    flagged_df = changed_df.select(
        F.coalesce(before, after).alias("row"), before.isNull().alias("_is_new")
    )
    return _estimate_bytes_by_partition(
        flagged_df.select(F.inline(F.array("row")), "_is_new"),
        table.partition(),
        F.col("_is_new"),
    )


def _estimate_bytes_by_partition(
    df: DataFrame, partition: Column, condition: Column | bool = True
) -> dict[str, int]:
    """Estimate the size in bytes of the rows matching ``condition``, for every non-empty partition of ``df``."""
    variable_width_types = (
        StringType,
        BinaryType,
        ArrayType,
        MapType,
        StructType,
        VariantType,
    )
    string_exprs = [
        f"string({quoted(column.name)})"
        for column in df.schema
        if isinstance(column.dataType, variable_width_types)
    ]
    fixed_bytes = 8 * (len(df.columns) - len(string_exprs))
    row_bytes = F.expr(
        f"{fixed_bytes}L + octet_length(concat_ws('', {', '.join(string_exprs) or 'NULL'}))"
    )
    return dict(
        df.groupBy(partition)
        .agg(F.sum(F.when(F.lit(condition), row_bytes).otherwise(0)))
        .collect()
    )


def _estimate_snapshot_bytes(snapshot: Snapshot) -> int:
    sample_paths = (
        snapshot.paths[:_SAMPLE_BUCKET_COUNT]
        if snapshot.table.partition_by
        else snapshot.paths
    )
    return (
        sum(sum(snapshot.file_sizes(path)) for path in sample_paths)
        * len(snapshot.paths)
        // max(len(sample_paths), 1)
    )
