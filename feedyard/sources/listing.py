"""Recursive file listing. Large directory trees are listed on the executors, and the results stay in a DataFrame."""

import logging
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.reshape import union_by_name
from feedyard.session import materialize, ship_package, temporary_folder
from feedyard.sources.files import FileEntry, Files, arrow_location, is_auxiliary_file

# Trees with at most this many files and directories are listed on the driver, without a Spark job.
LOCAL_LISTING_LIMIT = 512

# Maximum number of directories a task lists per input directory. The rest are redistributed in the next round.
FOLDERS_PER_VISIT = 64

_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})

_log = logging.getLogger(__name__)


@contextmanager
def listed_files(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    """Yield a DataFrame with the ``file_path`` and ``size`` of every file under ``root``, which may itself be a file.

    The DataFrame is valid inside the ``with`` block. Only marker and temporary files are excluded. Executors list
    through Arrow, so file systems that require the Hadoop client fall back to the driver, with a warning.
    """
    files = Files(spark, root)
    entry_iter = files.walk(root)
    root = files.qualified(root)
    initial_entries = list(islice(entry_iter, LOCAL_LISTING_LIMIT + 1))
    if len(initial_entries) <= LOCAL_LISTING_LIMIT or not _is_executor_accessible(root):
        yield _entries_to_df(spark, [*initial_entries, *entry_iter])
        return

    ship_package(spark)
    with temporary_folder(spark, "listing") as temp_dir:
        pending_df, listing_dfs = (
            spark.range(1, numPartitions=1).select(F.lit(root).alias("file_path")),
            [],
        )
        while not pending_df.isEmpty():
            listing_dfs.append(
                materialize(
                    pending_df.mapInArrow(
                        _walk_directories, "file_path string, size long"
                    ),
                    temp_dir,
                )
            )
            pending_df = (
                listing_dfs[-1]
                .where(F.isnull("size"))
                .repartition(spark.sparkContext.defaultParallelism, "file_path")
            )
        yield union_by_name(listing_dfs).where(F.isnotnull("size"))


def list_file_paths(spark: SparkSession, root: str) -> list[str]:
    """Collect the sorted, fully qualified paths from ``listed_files``, for readers that need every file."""
    with listed_files(spark, root) as files_df:
        return sorted(row.file_path for row in files_df.collect())


def _entries_to_df(spark: SparkSession, entries: Iterable[FileEntry]) -> DataFrame:
    files = [entry for entry in entries if not entry.is_folder]
    return spark.createDataFrame(
        pa.table(
            [[file.path for file in files], [file.size for file in files]],
            _LISTING_SCHEMA,
        )
    )


def _is_executor_accessible(directory: str) -> bool:
    try:
        filesystem, fs_path = arrow_location(directory)
        if filesystem.get_file_info(fs_path).type == FileType.Directory:
            return True
        reason = "it is no folder there"
    except (OSError, pa.ArrowException) as error:
        reason = str(error)
    _log.warning(
        "executors cannot list %s (%s); listing it file by file", directory, reason
    )
    return False


def _walk_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List files breadth-first, up to ``FOLDERS_PER_VISIT`` directories per root. Unvisited ones have a null size."""
    for root in (path for batch in batches for path in batch["file_path"].to_pylist()):
        (filesystem, fs_path), root = arrow_location(root), root.rstrip("/")
        pending_dirs, visited_count = deque([""]), 0
        while pending_dirs and visited_count < FOLDERS_PER_VISIT:
            subdir, visited_count, paths, sizes = (
                pending_dirs.popleft(),
                visited_count + 1,
                [],
                [],
            )
            for info in filesystem.get_file_info(
                FileSelector(fs_path.rstrip("/") + subdir)
            ):
                if is_auxiliary_file(info.base_name):
                    continue
                if info.type == FileType.Directory:
                    pending_dirs.append(f"{subdir}/{info.base_name}")
                else:
                    paths.append(f"{root}{subdir}/{info.base_name}")
                    sizes.append(info.size or 0)
            yield pa.record_batch([paths, sizes], _LISTING_SCHEMA)
        yield pa.record_batch(
            [[root + subdir for subdir in pending_dirs], [None] * len(pending_dirs)],
            _LISTING_SCHEMA,
        )
