"""Prepare landed files for Spark's readers regardless of file name, and group them by schema."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import BinaryIO

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import copy_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import new_scratch_path, ship_package
from feedyard.sources.files import Files, arrow_location, escape_glob_paths

# Maps each column name to a function that derives the column from a row's source file path.
PathColumns = Mapping[str, Callable[[Column], Column]]

# Up to this many files are probed on the driver, without starting a Spark job.
LOCAL_PROBE_LIMIT = 32

_log = logging.getLogger(__name__)


class InputFiles:
    """Qualified input paths. Spark skips hidden files (``_`` or ``.`` prefix), so those are read from copies."""

    def __init__(self, spark: SparkSession, paths: Iterable[str]):
        paths = list(paths)
        hidden_paths = [
            path
            for path in paths
            if _basename(path)[:1] in ("_", ".")
            and not Files(spark, path).is_folder(path)
        ]
        copy_paths = _copy_to_temp_dir(spark, hidden_paths) if hidden_paths else {}
        self._originals = {copy_path: path for path, copy_path in copy_paths.items()}
        self.paths = escape_glob_paths([copy_paths.get(path, path) for path in paths])

    def origin(self, uri: Column | None = None) -> Column:
        """Return the original file path for each row read from ``paths``, in the same format as ``Files`` listings.

        Pass the scan's ``_metadata.file_path`` value as ``uri`` when the metadata column is no longer available.
        """
        decoded = percent_decode(F.col("_metadata.file_path") if uri is None else uri)
        path = F.replace(decoded, F.lit(":///"), F.lit(":/"))
        original_paths = F.create_map(
            *[F.lit(name) for pair in self._originals.items() for name in pair]
        )
        return F.coalesce(original_paths[path], path) if self._originals else path


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path or path segment, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def create_paths_df(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Create a DataFrame with the given paths in a ``file_path`` column."""
    return spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))


def group_by_schema(
    spark: SparkSession, paths: Sequence[str], probe: Callable[[BinaryIO], str]
) -> tuple[dict[str, list[str]], dict[str, str]]:
    """Group qualified paths on a single file system by the schema string that ``probe`` returns for each file.

    Returns the paths for each schema and the error for each file that could not be probed. Long lists are probed on the
    executors. Files they cannot open are retried on the driver with the session's credentials, and a warning is logged.
    """
    schema_by_path = (
        _probe_on_executors(spark, paths, probe)
        if len(paths) > LOCAL_PROBE_LIMIT
        else {}
    )
    if failed_paths := [
        path for path, schema in schema_by_path.items() if schema is None
    ]:
        _log.warning(
            "executors could not open %d files, such as %s; probing them one by one",
            len(failed_paths),
            failed_paths[0],
        )
    fs = Files(spark, paths[0]) if paths else None
    paths_by_schema, errors = defaultdict(list), {}
    for path in paths:
        try:
            if schema_by_path.get(path) is None:
                with fs.open(path) as stream:
                    schema_by_path[path] = probe(stream)
            paths_by_schema[schema_by_path[path]].append(path)
        except (OSError, pa.ArrowException, Py4JJavaError) as error:
            errors[path] = summarize_error(error)
    return dict(paths_by_schema), errors


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, without the Java stack trace."""
    return str(getattr(error, "java_exception", error)).strip().partition("\n")[0]


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _copy_to_temp_dir(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Copy files to a temporary directory and return a mapping from each original path to its copy.

    Copying runs on the executors, falling back to the driver for files that only the session can access.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            try:
                (source_arrow_fs, source), (target_arrow_fs, target) = map(
                    arrow_location, pair.values()
                )
                copy_files(source, target, source_arrow_fs, target_arrow_fs)
            except (OSError, pa.ArrowException):
                yield pa.RecordBatch.from_pylist([pair])

    temp_dir = new_scratch_path(spark, "input")
    source_fs = Files(spark, paths[0])
    target_fs = Files(spark, temp_dir)
    target_fs.make_folder(temp_dir)
    copy_paths = {
        path: target_fs.qualified(f"{temp_dir}/copy{index}{_basename(path)}")
        for index, path in enumerate(paths)
    }
    pairs_df = spark.createDataFrame(
        pa.table(
            {
                "source": map(source_fs.qualified, copy_paths),
                "target": copy_paths.values(),
            }
        )
    )
    ship_package(spark)
    for source, target in pairs_df.mapInArrow(
        copy_partition, pairs_df.schema
    ).collect():
        _log.warning("executors could not copy %s; copying it here", source)
        source_fs.copy(source, target_fs, target)
    return copy_paths


def _probe_on_executors(
    spark: SparkSession, paths: Sequence[str], probe: Callable[[BinaryIO], str]
) -> dict[str, str | None]:
    def probe_file(path: str) -> str | None:
        try:
            filesystem, fs_path = arrow_location(path)
            with filesystem.open_input_file(fs_path) as stream:
                return probe(stream)
        except (OSError, pa.ArrowException):
            return None

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(probe_file, batch["file_path"].to_pylist()), pa.string()),
            )

    ship_package(spark)
    return dict(
        create_paths_df(spark, paths)
        .mapInArrow(probe_partition, "file_path string, layout string")
        .collect()
    )
