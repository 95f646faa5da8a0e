"""Split CSV files into records in parallel, with support for line breaks inside quoted fields.

Whether a line break ends a record depends on all preceding quotes, which a task starting mid-file has not seen. Each
task therefore parses its split speculatively for both initial quote states: outside quotes and inside quotes. A prefix
scan over one summary row per split then resolves the actual state. Only the few records that cross a boundary are
shuffled for reassembly.

As in Python's ``csv`` module, a quote is an opening quote only at the start of a field, so ``5" nails`` is literal text.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.operators.lookup import lookup_join
from feedyard.session import materialize, ship_package, temporary_folder
from feedyard.sources.inputs import InputFiles

# A larger record is assumed to be an unclosed quote. The read fails instead of assembling it in a single task.
MAX_RECORD_BYTES = 256 << 20

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_SPLIT_KEYS = ("file", "split")

# A fragment is a run of lines with no internal record boundary under either initial quote state. For each state,
# ``begun`` is the running count of records started in the split, ``continued`` is true if the fragment starts inside
# quotes, and ``open`` is true if it ends inside quotes.
_QUOTE_STATES = ("outside", "inside")
_FRAGMENT_SCHEMA = (
    "file string, split long, place long, text string, size long, "
    + ", ".join(
        f"begun_{state} long, continued_{state} boolean, open_{state} boolean"
        for state in _QUOTE_STATES
    )
)


@contextmanager
def read_records(
    spark: SparkSession, *paths: str, encoding: str = "utf-8"
) -> Iterator[DataFrame]:
    """Yield the result of ``read_csv_records``, backed by temporary files that are deleted on exit."""
    with temporary_folder(spark, "records") as scratch:
        yield read_csv_records(spark, paths, encoding, scratch)


def read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str = "utf-8",
    scratch: str | None = None,
) -> DataFrame:
    """Read CSV files as one row per record: ``file_path``, ``line_no`` (1-based record number) and ``line_text``.

    LF, CRLF and CR terminate a record, but are preserved inside quotes. Empty lines between records are skipped. An
    unclosed quote consumes the rest of its file. ``encoding`` must be ASCII-compatible; invalid bytes become U+FFFD.
    The files are scanned once and materialized in ``scratch``, which defaults to the session's scratch directory.
    """
    ship_package(spark)
    inputs = InputFiles(spark, paths)
    lines_df = spark.read.text(
        inputs.paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.concat("value", F.lit("\n")).cast("binary"),
    )
    fragments_df = materialize(
        lines_df.toDF(*_SPLIT_KEYS, "line").mapInArrow(
            partial(_parse_splits, encoding=encoding), _FRAGMENT_SCHEMA
        ),
        scratch,
    )
    split_states_df = materialize(
        _resolve_split_states(fragments_df).withColumn(
            "file_path", inputs.origin(F.col("file"))
        ),
        scratch,
    )

    record_keys = ("file_path", "line_no")
    text = F.col("text")
    numbered_df = lookup_join(
        fragments_df, split_states_df, _SPLIT_KEYS, "inner"
    ).withColumn("line_no", F.col("earlier") + _select_by_quote_state("begun"))
    is_partial = _select_by_quote_state("continued") | _select_by_quote_state("open")
    records_df = numbered_df.where(~is_partial).select(*record_keys, text)
    grouped_fragments = numbered_df.where(is_partial).groupBy(*record_keys)
    if (
        largest_record := grouped_fragments.agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"))
        .first()
    ):
        path, record_no, size = largest_record
        if size > MAX_RECORD_BYTES:
            raise ValueError(
                f"record {record_no} of {path} has {size} bytes; has a quote been left open?"
            )
        reassembled_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("split", "place", text)))["text"], ""
        )
        records_df = records_df.union(
            materialize(grouped_fragments.agg(reassembled_text.alias("text")), scratch)
        )
    return records_df.select(
        *record_keys, F.rtrim(text, F.lit("\r\n")).alias("line_text")
    ).where(F.col("line_text") != "")


def _select_by_quote_state(prefix: str) -> Column:
    return F.when(F.col("starts_inside"), F.col(f"{prefix}_inside")).otherwise(
        F.col(f"{prefix}_outside")
    )


def _resolve_split_states(fragments_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``starts_inside``) and record offset within its file (``earlier``).

    A split either preserves the quote state, toggles it, or resets it to a fixed value regardless of the initial state.
    Each state is therefore determined by the most recent reset and the parity of the toggles since then.
    """
    end_states_df = fragments_df.groupBy(*_SPLIT_KEYS).agg(
        *[
            F.max_by(name, "place").alias(name)
            for name in fragments_df.columns
            if name.startswith(("open_", "begun_"))
        ]
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens = F.col("open_outside")
    stays_open = F.col("open_inside")
    parity = F.col("parity")
    base_state = F.last(
        F.when(opens == stays_open, opens != parity), ignorenulls=True
    ).over(preceding_window)
    return (
        end_states_df.withColumn(
            "parity", F.count_if(opens & ~stays_open).over(preceding_window) % 2 == 1
        )
        .withColumn("starts_inside", F.coalesce(base_state, F.lit(False)) != parity)
        .select(
            *_SPLIT_KEYS,
            "starts_inside",
            F.zeroifnull(
                F.sum(_select_by_quote_state("begun")).over(preceding_window)
            ).alias("earlier"),
        )
    )


def _parse_splits(
    batches: Iterator[pa.RecordBatch], encoding: str
) -> Iterator[pa.RecordBatch]:
    """Parse a task's splits into fragments. Relies on the lines of each split arriving in order."""
    parser = None
    for batch in batches:
        split_changed = np.any(
            [
                np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
                for name in _SPLIT_KEYS
            ],
            axis=0,
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(split_changed) + 1).tolist(), len(batch)]
        ):
            split = {name: batch[name][start] for name in _SPLIT_KEYS}
            if parser is None or parser.split != split:
                parser = _SplitParser(split, encoding)
            lines = batch["line"][start:stop]
            yield parser.read(
                pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), b"")[
                    0
                ].as_py()
            )


class _SplitParser:
    """Incrementally parses one split for both initial quote states. State arrays have one row per initial state."""

    def __init__(self, split: dict[str, pa.Scalar], encoding: str):
        self.split, self._encoding = split, encoding
        self._inside = np.array([[False], [True]])
        self._begun = np.zeros((2, 1), np.int64)
        self._place = 0

    def read(self, lines: bytes) -> pa.RecordBatch:
        """Parse the split's next lines into fragments. ``lines`` must end with a line feed."""
        raw = np.frombuffer(lines, np.uint8)
        line_ends = (
            np.flatnonzero((raw == _LF) | ((raw == _CR) & (np.roll(raw, -1) != _LF)))
            + 1
        )
        ends_inside = _inside_quotes(raw, line_ends, self._inside)
        is_boundary = ~ends_inside.all(axis=0) | (line_ends == len(raw))
        offsets = np.append(0, line_ends[is_boundary])
        ends_inside = ends_inside[:, is_boundary]
        starts_inside = np.hstack([self._inside, ends_inside[:, :-1]])
        record_counts = self._begun + np.cumsum(
            ~starts_inside & ~np.isin(raw[offsets[:-1]], (_CR, _LF)), axis=1
        )

        columns = {
            name: pa.repeat(value, len(offsets) - 1)
            for name, value in self.split.items()
        }
        columns |= {
            "place": self._place + offsets[:-1],
            "text": self._decoded(lines, offsets),
            "size": np.diff(offsets),
        }
        for row, state in enumerate(_QUOTE_STATES):
            columns |= {
                f"begun_{state}": record_counts[row],
                f"continued_{state}": starts_inside[row],
                f"open_{state}": ends_inside[row],
            }
        self._inside, self._begun, self._place = (
            ends_inside[:, -1:],
            record_counts[:, -1:],
            self._place + len(raw),
        )
        return pa.record_batch(columns)

    def _decoded(self, lines: bytes, offsets: np.ndarray) -> pa.Array:
        if lines.isascii() or lines.decode(self._encoding, "replace").encode() == lines:
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(lines),
            ]
            return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
        return pa.array(
            [
                lines[start:stop].decode(self._encoding, "replace")
                for start, stop in pairwise(offsets)
            ]
        )


def _inside_quotes(
    raw: np.ndarray, offsets: np.ndarray, initial_states: np.ndarray
) -> np.ndarray:
    """Return whether each offset in a buffer of complete lines is inside quotes, for each of the ``initial_states``.

    An even-length run of quotes preserves the state. An odd-length run after a comma or line break opens or closes a
    field, so it toggles the state. Any other odd-length run closes a field or is literal text, so it resets the state
    to outside quotes.
    """
    quote_offsets = np.flatnonzero(raw == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    is_reset = np.append(False, ~np.isin(raw[odd_run_offsets - 1], (_COMMA, _CR, _LF)))
    preceding_runs = np.searchsorted(odd_run_offsets, offsets)
    last_reset = np.maximum.accumulate(is_reset * np.arange(len(is_reset)))[
        preceding_runs
    ]
    return ((preceding_runs - last_reset) % 2 == 1) ^ (
        initial_states & (last_reset == 0)
    )
