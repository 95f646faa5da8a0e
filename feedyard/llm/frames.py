"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.arrays import Ragged, iter_chunk_bounds, sanitize_utf8
from feedyard.operators.ranking import with_running_total
from feedyard.session import materialize, ship_package, temporary_folder

CheckpointFn = Callable[[DataFrame], DataFrame]

# A task processes this much text at a time, which bounds its memory use regardless of the Arrow batch size.
SLICE_BYTES = 1 << 20

# With 96 bits, the probability of any collision among a trillion distinct texts is below one in 100,000.
FINGERPRINT_BYTES = 12

# The JVM and Python each hold a few copies of an Arrow batch, and Spark's default allows 64 MB of long texts per batch.
ARROW_BATCH_BYTES = 6 << 20

# Maximum size, in 64-bit words (16 MB), of the bitmap filter that keeps non-matching rows out of a shuffle.
MAX_BITMAP_WORDS = 1 << 21

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, inside: str | None = None) -> DataFrame:
    """Checkpoint ``df`` by writing it to shared scratch space and reading it back, and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, inside)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def saved_steps(spark: SparkSession, label: str) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like ``saved`` whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark, label) as folder:
        yield partial(saved, inside=folder)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Split a batch at row boundaries, yielding each slice's row range and its texts, cleaned by ``sanitize_utf8``."""
    texts = sanitize_utf8(texts)
    for start, stop in iter_chunk_bounds(Ragged.of_bytes(texts).offsets, slice_bytes):
        yield slice(start, stop), texts[start:stop]


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            func(chunk)
            for texts in batches
            for _, chunk in iter_text_slices(texts, slice_bytes)
        )
        release_memory()

    _prepare_workers(spark)
    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    _prepare_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)


def fingerprint(text: Column) -> Column:
    """Hash a text into a compact join or grouping key, built from two hashes with different seeds."""
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), text)), 16, "0") for seed in (1, 2)
    ]
    return F.substring(F.unhex(F.concat(*hex_hashes)), 1, FINGERPRINT_BYTES)


def fingerprint_to_long(column_name: str) -> Column:
    """Convert a fingerprint's prefix to an order-preserving long, whose minimum Spark can compute without sorting."""
    return F.conv(F.hex(F.substring(column_name, 1, 7)), 16, 10).cast("long")


def document_key() -> Column:
    """Return a non-null key that rows share only if they have the same ``doc_id`` and ``text``."""
    return fingerprint(
        F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    )


def build_bitmap_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a Bloom-style predicate that tests whether column ``key`` occurs in ``keys_df``, without a join.

    It has no false negatives and few false positives. The bitmap size is capped, so the false positive rate grows once
    ``keys_df`` is very large.
    """
    words = np.zeros(min(keys_df.count() // 2 + 1, MAX_BITMAP_WORDS), np.int64)
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(len(words))).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    indices, masks = (
        keys_df.groupBy(word_index).agg(F.bit_or(bit_mask)).toArrow().columns
    )
    words[indices.to_numpy()] = masks
    bitmap = keys_df.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    return F.get(bitmap, word_index).bitwiseAND(bit_mask) != 0


def split_by_candidate_keys(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into the rows whose ``key`` may match a ``document`` in ``keys_df``, and all other rows.

    Both outputs are nested by ``nest_columns`` and carry the key as ``document``. A step that changes few rows joins
    only the first output, and so scans the texts twice instead of shuffling them.
    """
    nested = nest_columns(docs, document=F.explode(F.array(key)))
    is_candidate = build_bitmap_filter(keys_df, "document")
    return nested.where(is_candidate), nested.where(~is_candidate)


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct, so that their names cannot collide with intermediate columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def unnest_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Undo ``nest_columns`` and append ``extra_columns``, which replace any input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in input_columns], *extra_columns
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_hash_rank(
    df: DataFrame,
    output_column: str,
    key: str,
    hash_column: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add a zero-based row number within each ``key``, ordered by the 64-bit hash in ``hash_column``.

    The leading bits of the hash spread each key over all partitions, so no task sorts all the rows of a key.
    """
    prefix_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    bucketed = df.withColumn("hash_range", F.shiftright(hash_column, 64 - prefix_bits))
    ranked = with_running_total(
        bucketed,
        output_column,
        F.lit(1),
        [key],
        "hash_range",
        [hash_column, *tiebreakers],
    )
    return ranked.withColumn(output_column, F.col(output_column) - 1).drop("hash_range")


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap the Arrow batch size unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))


def release_memory() -> None:
    """Release unused memory to the OS. A worker outlives its task and would otherwise idle at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
