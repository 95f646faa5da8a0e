"""Spark session setup, shared scratch storage, and caching and materialization helpers."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedyard.sources.files import Files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 8

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM and Python each hold several copies of an Arrow batch, and long strings can fill the default 64 MB limit.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    # Jobs run many short queries. These three settings reduce per-query planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("feedyard").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="feedyard-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def get_max_partition_bytes(spark: SparkSession) -> int:
    """How many bytes of files the session gives one task: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it even if it is not installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as zip_file:
                for source_file in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        source_file.relative_to(package_dir.parent).as_posix(),
                        source_file.read_bytes(),
                    )
            zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
            fs = Files(spark, zip_path)
            fs.write_bytes(zip_path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(fs.qualified(zip_path))
        _shipped_contexts.add(spark.sparkContext)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the ``with`` block exits."""
    path = new_scratch_path(spark, label)
    fs = Files(spark, path)
    fs.make_folder(path)
    try:
        yield path
    finally:
        fs.remove(path)


def materialize(df: DataFrame, inside: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to shared scratch storage, or under the ``inside`` directory, and read it back.

    This truncates the lineage, tolerates executor loss, and gives downstream steps column pruning and accurate
    size statistics.
    """
    path = (
        f"{inside}/step-{uuid.uuid4().hex}"
        if inside
        else new_scratch_path(df.sparkSession, "step")
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all of them to finish before raising the first error."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
