"""Pack tokenised documents into training sequences with minimal padding by solving a cutting-stock problem.

A document is split into pieces only if it exceeds the sequence length. The solver runs on the histogram of piece
lengths, whose size is independent of the corpus, and returns patterns of lengths that fill a sequence. Pieces are then
ranked within their length class, and each rank range is assigned to the sequences of one pattern.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.arrays import Ragged, sizes_to_offsets, ragged_ranges
from feedyard.llm.cutting_stock import solve_cutting_stock
from feedyard.llm.frames import (
    nest_columns,
    map_batches,
    saved,
    unnest_columns,
    with_hash_rank,
)
from feedyard.llm.tokenizing import TOKEN_DTYPE, DocumentEncoder

# Lengths are rounded up into this many classes. For 2048-token sequences, this adds 3.5 pad tokens per piece on average.
LENGTH_CLASSES = 256

_PIECES_SCHEMA = "start long, length long, doc_tokens long, token_ids binary"
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


def tokenize_and_split(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenise each text and split its token ids into pieces of at most ``capacity`` tokens.

    Each output row has the ``doc_id``, the piece's ``start`` offset within the document's ``doc_tokens``, its
    ``length`` and its ``token_ids``. A null or empty text yields one piece containing only the EOS token. Duplicate
    rows and rows with a null id are processed like any other. Other columns are ignored.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in broadcast_encoder.value.encode_batches(batches):
            piece_indices = ragged_ranges(
                np.zeros(len(ids), np.int64), -(-ids.sizes // capacity)
            )
            start = piece_indices.values * capacity
            doc_tokens = piece_indices.spread(ids.sizes)
            length = np.minimum(doc_tokens - start, capacity)
            doc_indices = piece_indices.spread(np.arange(len(ids)))
            token_ids = Ragged(ids.values, sizes_to_offsets(length)).to_binary()
            columns = {
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens,
                "token_ids": token_ids,
            }
            yield pa.record_batch({"doc_id": doc_ids.take(doc_indices), **columns})

    texts = docs.select("doc_id", "text")
    return map_batches(
        texts, split_batches, f"doc_id {texts.dtypes[0][1]}, {_PIECES_SCHEMA}"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and contiguous.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``. Within a length class,
    pieces are ranked by a hash of ``doc_id`` and ``start`` to mix documents, with ties broken by row position. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and other columns pass through. Empty input returns no rows.
    """
    class_width = math.ceil(capacity / classes)
    capacity_units = capacity // class_width
    size = F.when(
        F.col("length").between(1, capacity),
        F.least(F.ceil(F.col("length") / class_width), F.lit(capacity_units)),
    )
    keys = {
        "piece": F.monotonically_increasing_id(),
        "draw": F.xxhash64("doc_id", "start"),
    }
    indexed = saved(
        nest_columns(pieces, **keys, size=size, tokens=F.col("length").cast("long"))
    )
    histogram = dict(indexed.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(f"every piece must be from 1 to {capacity} tokens long")

    rank = F.col("rank")
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_plan_slots(histogram, capacity_units))
    )
    ranked = with_hash_rank(
        indexed.drop("row"), "rank", "size", "draw", ["piece"]
    ).join(slots, "size")
    assigned = ranked.where(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    ).withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), rank)
    )
    positions = assigned.select(
        "piece", "sequence_id", (cumulative_tokens - F.col("tokens")).alias("offset")
    )
    return unnest_columns(
        indexed.select("piece", "row").join(positions, "piece"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` padded to ``capacity`` and its piece ``lengths``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "token_ids")))
    concatenated = F.aggregate(
        pieces["token_ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return packed.groupBy("sequence_id").agg(
        padded.alias("token_ids"), pieces["length"].alias("lengths")
    )


def _plan_slots(histogram: dict[int, int], capacity_units: int) -> pa.Table:
    """Map rank ranges within each length class to the sequences of each pattern. Returns a few rows per class."""
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    slots, start_ranks, first_sequence = [], np.zeros_like(demand), 0
    for pattern, count in solve_cutting_stock(sizes, demand, capacity_units):
        end_ranks = start_ranks + count * pattern
        slots += [
            (sizes[i], start_ranks[i], end_ranks[i], pattern[i], first_sequence)
            for i in np.flatnonzero(pattern)
        ]
        start_ranks, first_sequence = end_ranks, first_sequence + count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
