"""Read and write a tokenised corpus as flat binary files that can be memory-mapped for training.

Each ``doc_id`` range is stored as one *part*, made up of three headerless little-endian files:

- ``<name>.tokens``: the concatenated token IDs, as unsigned 16-bit integers, or 32-bit for a large vocabulary;
- ``<name>.offsets``: each document's start offset in that file, plus the final end offset, as unsigned 64-bit integers;
- ``<name>.ids``: the ``doc_id`` of each document, as signed 64-bit integers.

The ``manifest`` Parquet table lists the parts in order. Its ``token_base`` and ``document_base`` columns are prefix
sums over the preceding parts, and convert part offsets to corpus offsets. Each task attempt uses a unique file name and
the manifest is written last, so lost executors and aborted jobs leave only orphaned files that readers ignore.
"""

import uuid
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.arrays import Ragged, sizes_to_offsets, iter_chunk_bounds
from feedyard.llm.frames import map_batches
from feedyard.llm.tokenizing import TOKEN_DTYPE, DocumentEncoder
from feedyard.sources.files import Files, arrow_location

_MANIFEST_SCHEMA = (
    "part long, name string, dtype string, documents long, null_ids long, tokens long"
)
_MAX_TOKENS_PER_BATCH = 1 << 20


class TokenFilePart:
    """Reader for one manifest entry. Local or mounted files are memory-mapped; remote files are read into memory."""

    def __init__(self, folder: str, entry: Mapping):
        filesystem, stem = arrow_location(f"{folder}/{entry['name']}")
        open_file = (
            pa.memory_map
            if isinstance(filesystem, LocalFileSystem)
            else filesystem.open_input_file
        )

        def read_array(suffix: str, dtype: str, length: int) -> np.ndarray:
            with open_file(f"{stem}.{suffix}") as file:
                if file.size() != length * np.dtype(dtype).itemsize:
                    raise OSError(
                        f"{stem}.{suffix} does not have the size that the manifest states"
                    )
                return np.frombuffer(file.read_buffer(), dtype)

        num_docs = entry["documents"]
        self.doc_ids = pa.array(
            read_array("ids", "<i8", num_docs),
            mask=np.arange(num_docs) < entry["null_ids"],
        )
        self.documents = Ragged(
            read_array("tokens", entry["dtype"], entry["tokens"]),
            read_array("offsets", "<i8", num_docs + 1),
        )

    def __getitem__(self, index: int) -> np.ndarray:
        """Return a zero-copy view of the token IDs of the document at ``index``."""
        return self.documents.between(index, index + 1).values


def write_token_files(docs: DataFrame, encoder: DocumentEncoder, folder: str) -> None:
    """Tokenise ``text`` and write the token IDs in ascending order of the integer ``doc_id``, one part per partition.

    - A null or empty text produces only the end-of-document token. Texts are never truncated.
    - Null ``doc_id`` values sort first, and ties are broken by a hash of the text. Duplicate rows are preserved.
    - Empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    - Other columns are ignored.
    """
    spark = docs.sparkSession
    files = Files(spark, folder)
    folder = files.qualified(folder)
    if files.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_folder(folder)
    dtype = "<u2" if encoder.highest_id < 1 << 16 else "<u4"
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            entry = _write_part(
                folder,
                dtype,
                broadcast_encoder.value.encode_batches(chain([first_batch], batches)),
            )
            yield pa.RecordBatch.from_pylist([entry])

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text"
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    manifest = (
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)
        .toArrow()
        .sort_by("part")
    )
    for base_column, count_column in (
        ("token_base", "tokens"),
        ("document_base", "documents"),
    ):
        manifest = manifest.append_column(
            base_column,
            pa.array(sizes_to_offsets(manifest[count_column].to_numpy())[:-1]),
        )
    spark.createDataFrame(manifest).coalesce(1).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``token_ids``."""
    folder = Files(spark, folder).qualified(folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            part = TokenFilePart(folder, entry)
            for start, stop in iter_chunk_bounds(
                part.documents.offsets, _MAX_TOKENS_PER_BATCH
            ):
                token_ids = part.documents.between(start, stop)
                yield pa.record_batch(
                    {
                        "doc_id": part.doc_ids[start:stop],
                        "start": entry["token_base"]
                        + part.documents.offsets[start:stop],
                        "n_tokens": token_ids.sizes,
                        "token_ids": Ragged(
                            token_ids.values.astype(TOKEN_DTYPE), token_ids.offsets
                        ).to_binary(),
                    }
                )

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    parts_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_batches(
        parts_df, read_parts, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _write_part(
    folder: str, dtype: str, encoded_batches: Iterator[tuple[pa.Array, Ragged]]
) -> dict:
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    entry = {
        "part": partition_id,
        "name": name,
        "dtype": dtype,
        "documents": 0,
        "null_ids": 0,
        "tokens": 0,
    }
    filesystem, stem = arrow_location(f"{folder}/{name}")
    open_output = filesystem.open_output_stream
    with open_output(f"{stem}.tokens") as tokens_file, open_output(
        f"{stem}.offsets"
    ) as offsets_file, open_output(f"{stem}.ids") as ids_file:
        offsets_file.write(np.zeros(1, "<u8"))
        for doc_ids, documents in encoded_batches:
            tokens_file.write(documents.values.astype(dtype))
            offsets_file.write((entry["tokens"] + documents.offsets[1:]).astype("<u8"))
            ids_file.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
            entry["documents"] += len(documents)
            entry["null_ids"] += doc_ids.null_count
            entry["tokens"] += len(documents.values)
    return entry
