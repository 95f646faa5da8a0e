"""Read incoming files as a stream and apply each micro-batch to stored tables exactly once.

Spark may replay a micro-batch after a failure. Each batch handler must therefore either be idempotent, or
commit the batch ID atomically with its rows and skip batch IDs that are already committed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedyard.operators.lookup import semi_join
from feedyard.operators.versions import filter_latest_batch
from feedyard.plans.merging import MergeSpec, source_col, merge_into
from feedyard.session import persisted
from feedyard.sources.files import Files, escape_glob_paths
from feedyard.sources.listing import listed_files
from feedyard.sources.store import TableChange, Store, Table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Matches file and directory names that Spark's file source silently ignores.
_HIDDEN_PATH_PATTERN = r"/(?:\.|_[^/=]*(?:/|\z))"

_MAX_REPORTED_REJECTS = 20


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with its streaming query ID and batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    def publish_once(
        self, store: Store, plan_changes: Callable[[DataFrame], Sequence[TableChange]]
    ) -> None:
        """Commit the changes for these rows, unless this micro-batch is already committed to the store."""
        marker_key = f"stream {self.stream_id}"
        last_batch_id = store.mark(marker_key)
        if last_batch_id is None or last_batch_id < self.number:
            store.publish(plan_changes(self.rows), {marker_key: self.number})


@dataclass(frozen=True)
class FileStream:
    """A streaming source over a directory (read recursively) or a single file, with its checkpoint location.

    ``every`` is the trigger interval. Without it, the query processes the available files and then stops.
    ``max_files`` limits the number of files per micro-batch.

    Spark cannot stream an empty file, or one whose name or directory begins with ``_`` or ``.``. To prevent data loss,
    such a file fails the query at startup or on the next micro-batch, unless it is a marker file, a temporary file or
    an empty text file. Rename or fix the file, then restart the query.
    """

    path: str
    checkpoint: str
    every: timedelta | None = None
    max_files: int | None = None

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Stream new files with ``schema``. Parquet columns match by name, ignoring case; missing ones are null."""
        (path,) = escape_glob_paths([self.path])
        if not Files(spark, self.path).is_folder(self.path):
            # The file source treats a plain path as a directory, so use a glob pattern for a single file.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        if self.max_files:
            options["maxFilesPerTrigger"] = str(self.max_files)
        # By default Spark skips files over a week older than the newest one, such as restored backups.
        reader = spark.readStream.options(
            maxFileAge="36500d", recursiveFileLookup=True, **options
        )
        return reader.load(path, file_format, schema)

    def paths(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each new file, for batch handlers that must inspect a file before reading it."""
        return self.read(spark, _BINARY_FILE_SCHEMA, "binaryFile").select("path")

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
        *,
        of_text: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch. ``of_text`` allows empty (text) files."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.every:
                self._refuse_unseen_files(batch_df.sparkSession, of_text)
            process_batch(
                MicroBatch(
                    batch_df,
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                    batch_id,
                )
            )

        self._refuse_unseen_files(stream_df.sparkSession, of_text)
        trigger_options = (
            {"processingTime": f"{self.every.total_seconds()} seconds"}
            if self.every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger_options).foreachBatch(run_batch).start()

    def _refuse_unseen_files(self, spark: SparkSession, of_text: bool) -> None:
        files = Files(spark, self.path)
        root = files.qualified(self.path)
        folder = root.rstrip("/") if files.is_folder(root) else root.rpartition("/")[0]
        is_hidden = F.substr("file_path", F.lit(len(folder) + 1)).rlike(
            _HIDDEN_PATH_PATTERN
        )
        with listed_files(spark, root) as files_df:
            ignored_files = files_df.where(
                is_hidden if of_text else is_hidden | (F.col("size") == 0)
            ).take(_MAX_REPORTED_REJECTS)
        if ignored_files:
            paths = ", ".join(file.file_path for file in ignored_files)
            raise OSError(
                f"a stream cannot read empty files or names that begin with '_' or '.'; see to {paths}"
            )


def stream_upsert_by_key(
    source: FileStream,
    stream_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_live: Column | bool = True,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Upsert the latest record per key, ranked by ``order_by``, into ``table``, regardless of arrival order.

    ``shape`` transforms the latest records into table rows, and keys whose row fails ``is_live`` are deleted. Streaming
    state holds the latest record per key. The table is bucketed by key, so a micro-batch reads and writes at most one
    bucket per changed key.
    """
    updates_df = (
        stream_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(_latest_record(stream_df, order_by))
    )
    merge_spec = MergeSpec(keys, deletes=~source_col("_live"), only_incoming=True)

    def process_batch(batch: MicroBatch) -> None:
        latest_df = shape(batch.rows.select("newest.*"))
        merge_into(
            table,
            latest_df.withColumn("_live", F.lit(is_live)),
            merge_spec,
            latest_df.schema,
        )

    return source.start(updates_df, process_batch, "update")


def stream_upsert_events(
    source: FileStream,
    stream_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> StreamingQuery:
    """Upsert events like ``stream_upsert_by_key``, for a time-partitioned table where mostly recent partitions change.

    Streaming state also tracks the partitions of each key's versions, so a micro-batch reads and writes only those
    partitions. The table is scanned for the changed keys only if this stream did not create it.
    """
    updates_df = stream_df.groupBy(*keys).agg(
        _latest_record(stream_df, order_by),
        F.collect_set(table.partition()).alias("partitions"),
    )

    def process_batch(batch: MicroBatch) -> None:
        created_by_key = f"{table.name}/started by stream"
        if not table.exists():
            table.store.publish([], {created_by_key: batch.stream_id})
        with persisted(batch.rows) as batch_df:
            partitions_df = batch_df.select(F.explode("partitions"))
            if table.store.mark(created_by_key) != batch.stream_id:
                partitions_df = semi_join(table.read(), batch_df, keys).select(
                    table.partition()
                )
            replace_rows_by_key(
                table,
                batch_df.select(*keys),
                batch_df.select("newest.*"),
                partitions_df,
            )

    return source.start(updates_df, process_batch, "update")


def replace_rows_by_key(
    table: Table, keys_df: DataFrame, df: DataFrame, partitions_df: DataFrame
) -> None:
    """Replace the stored rows matching ``keys_df`` with ``df``. All matching rows must be in ``partitions_df``."""
    affected_partitions = table.snapshot(df.schema).partitions(partitions_df)
    if affected_partitions.paths:
        df = affected_partitions.rows.join(
            keys_df, keys_df.columns, "left_anti"
        ).unionByName(df)
    affected_partitions.rewrite(affected_partitions.table.rebalanced(df))


def plan_latest_batch_changes(
    table: Table, df: DataFrame, incoming_batch: int | None
) -> list[TableChange]:
    """Return the change, if any, that leaves ``table`` holding the latest batch seen.

    ``incoming_batch`` is the highest batch in ``df``. Additional rows of the stored batch are appended, so a batch
    split across many micro-batches is written only once.
    """
    if incoming_batch is None:
        return []
    stored_batch = (
        table.read().select(F.max("_batch")).first()[0] if table.exists() else None
    )
    if stored_batch is None or stored_batch < incoming_batch:
        return [table.replacing(filter_latest_batch(df, newest=incoming_batch))]
    return (
        [table.appending(filter_latest_batch(df, newest=incoming_batch))]
        if stored_batch == incoming_batch
        else []
    )


def _latest_record(stream_df: DataFrame, order_by: Sequence[str]) -> Column:
    return F.max_by(F.struct(*stream_df.columns), F.struct(*order_by)).alias("newest")
