"""Quality rules whose limits adapt to each language and source.

Each signal of a document is counted into a quantile sketch of its group. The sketch is a histogram with buckets of
equal relative width (DDSketch; Masson, Rim and Lee, VLDB 2019), so sketches merge exactly by adding their counts:
across tasks, across crawls, and from the sources of a language into one for that language. A group's limits are
Tukey's outer fences around its quartiles. Unlike a fixed percentile, they reject next to nothing from a clean group.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.arrays import Ragged, isin_bytes, make_struct_array
from feedyard.llm.frames import (
    nest_columns,
    fingerprint,
    saved,
    saved_steps,
    split_by_candidate_keys,
    make_text_udf,
    unnest_columns,
)
from feedyard.llm.shingles import to_sorted_sets, flag_repeated_ngrams, lines, words
from feedyard.operators.lookup import anti_join


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``assumed_spread`` stands in for that of a group whose quartiles coincide."""

    amount: str
    per: str
    assumed_spread: float
    low_is_bad: bool = False

    def limits(self, q1: Column, q3: Column, reach: Column) -> tuple[Column, Column]:
        """The lowest and the highest value that pass: ``reach`` spreads beyond the quartiles and the sketch's error.

        Ratios scatter in proportion to their size, so the spread is a factor, unless the lower quartile is zero.
        """
        low = q1 / math.sqrt(BUCKET_GROWTH)
        high = q3 * math.sqrt(BUCKET_GROWTH)
        factor = F.when(
            (q3 > q1) & (q1 > 2 * _MIN_SIGNAL_VALUE), F.pow(high / low, reach)
        )
        margin = reach * F.when(q3 > q1, high - low).otherwise(self.assumed_spread)
        lowest = (
            F.coalesce(low / factor, low - margin) if self.low_is_bad else F.lit(0.0)
        )
        return lowest, F.coalesce(high * factor, high + margin)

    def is_outlier(
        self, value: Column, q1: Column, q3: Column, reach: Column
    ) -> Column:
        return ~value.between(*self.limits(q1, q3, reach))


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.4, low_is_bad=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.17),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.06),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.04),
    "non_letters": QualitySignal("n_non_letters", "word_chars", 0.05),
}

# No group can make a text acceptable that is shorter or more repetitive than this.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Each bucket of a sketch ends this many times higher than the one before, for quantiles within 1%.
BUCKET_GROWTH = 1.02
_MIN_SIGNAL_VALUE = 1e-6

_WHITESPACE_BYTES = b" \t\n\v\f\r"
# The bytes that each count is made of. A code point is counted at its first byte.
_COUNTED_BYTE_SETS = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in _WHITESPACE_BYTES and byte >> 6 != 0b10
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_non_letters": bytes(
        byte
        for byte in range(128)
        if byte not in _WHITESPACE_BYTES and not chr(byte).isalpha()
    ),
}
COUNT_COLUMNS = (
    "n_words",
    *_COUNTED_BYTE_SETS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class IqrThresholdConfig:
    """Limits lie ``reach`` interquartile ranges beyond the quartiles of a document's group.

    A group with fewer than ``min_documents`` takes those of the next wider one, found by dropping the last of
    ``groups``. Ratios of short texts scatter more, so the reach grows with the root of how much shorter a text is
    than its group's median.
    """

    groups: Sequence[str] = ("lang", "source")
    reach: float = 3.0
    min_documents: int = 50


def evaluate_quality_rules(
    docs: DataFrame,
    fences: IqrThresholdConfig = IqrThresholdConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept`` and ``broken_rules``.

    ``base_failed`` marks texts that are too short or repetitive for any group; they do not shape the limits.
    ``earlier`` is a result of ``sketch_documents``, or a union of such, to be merged with the sketches of ``docs``.

    - Null, empty and blank texts have no words and fail. Texts of any length are counted whole.
    - A null language or source is a group like any other. Ids, null or not, are only passed on.
    - Repeated rows each count and get equal verdicts. A value right at a limit passes.
    - Other columns are ignored. No rows give no rows.
    """
    measured = saved(
        _add_text_metrics(docs, fences).withColumn("row", F.struct("row.doc_id"))
    )
    return unnest_columns(
        _apply_rules(measured, fences, earlier),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "broken_rules",
    )


def filter_documents(
    docs: DataFrame,
    fences: IqrThresholdConfig = IqrThresholdConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with all their columns. Each text is counted once."""
    key = fingerprint(F.concat_ws(":", F.to_json(_group_key(fences)), "text"))
    measured = saved(_add_text_metrics(docs, fences, document=key).drop("row"))
    rejected = saved(
        _apply_rules(measured, fences, earlier).where(~F.col("kept")).select("document")
    )
    concerned, others = split_by_candidate_keys(docs, key, rejected)
    return unnest_columns(
        anti_join(concerned, rejected, ["document"]).unionByName(others)
    )


def has_enough_words(text: Column) -> Column:
    """Whether a text has ``MIN_WORDS``, for a later step that shortens texts."""
    return text.rlike(rf"^(?:\s*+\S++){{{MIN_WORDS}}}")


def build_signal_sketches(
    docs: DataFrame, fences: IqrThresholdConfig = IqrThresholdConfig()
) -> DataFrame:
    """The sketches of a corpus, to be stored: the ``documents`` in each ``group``, ``signal`` and ``bucket``."""
    return _aggregate_sketches(_add_text_metrics(docs, fences))


def quartiles(sketches: DataFrame) -> DataFrame:
    """Merge ``sketches`` into ``documents``, ``q1``, ``q2`` and ``q3`` per ``signal`` of each group and wider group."""
    wider = F.transform(
        F.sequence(F.lit(0), F.size("group")),
        lambda length: F.slice("group", 1, length),
    )
    merged = sketches.withColumn("group", F.explode(wider)).groupBy(
        "group", "signal", "bucket"
    )
    sketch = Window.partitionBy("group", "signal")
    share = F.sum("documents").over(sketch.orderBy("bucket")) / F.sum("documents").over(
        sketch
    )
    middle = F.pow(F.lit(BUCKET_GROWTH), "bucket") * 2 / (BUCKET_GROWTH + 1)
    found = [
        F.min(F.when(F.col("share") >= number / 4, middle)).alias(f"q{number}")
        for number in (1, 2, 3)
    ]
    shares = merged.agg(F.sum("documents").alias("documents")).withColumn(
        "share", share
    )
    return shares.groupBy("group", "signal").agg(
        F.sum("documents").alias("documents"), *found
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    raw = Ragged.of_bytes(texts)
    text_words = words(texts)
    text_lines = lines(texts)
    return make_struct_array(
        n_words=text_words.sizes,
        **{
            name: raw.total(isin_bytes(raw.values, members))
            for name, members in _COUNTED_BYTE_SETS.items()
        },
        n_lines=text_lines.sizes,
        n_dup_lines=text_lines.sizes - to_sorted_sets(text_lines).sizes,
        n_repeat_words=text_words.total(
            flag_repeated_ngrams(text_words, REPEAT_WINDOW)
        ),
    )


def _group_key(fences: IqrThresholdConfig) -> Column:
    return F.array(*[F.col(name).cast("string") for name in fences.groups]).cast(
        "array<string>"
    )


def _add_text_metrics(
    docs: DataFrame, fences: IqrThresholdConfig, **carried: Column
) -> DataFrame:
    # Were it known to be deterministic, a filter on the counts would be pushed down and count each text twice.
    count = make_text_udf(
        docs.sparkSession,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    ).asNondeterministic()
    counted = (
        nest_columns(docs, group=_group_key(fences), counts=count("text"), **carried)
        .select("*", "counts.*")
        .drop("counts")
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _signal_columns() -> Mapping[str, Column]:
    return {
        name: F.try_divide(signal.amount, signal.per)
        for name, signal in SIGNALS.items()
    }


def _aggregate_sketches(measured: DataFrame) -> DataFrame:
    values = {**_signal_columns(), "n_words": F.col("n_words").cast("double")}
    named = F.create_map(
        *[part for name, value in values.items() for part in (F.lit(name), value)]
    )
    readings = measured.where(~F.col("base_failed")).select(
        "group", F.explode(named).alias("signal", "value")
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(_MIN_SIGNAL_VALUE))) / math.log(BUCKET_GROWTH)
    )
    return readings.groupBy("group", "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("documents")
    )


def _compute_group_quartiles(
    sketches: DataFrame, fences: IqrThresholdConfig
) -> DataFrame:
    """For each group, a ``norm``: the quartiles by signal of the narrowest group around it that is large enough."""
    depth = len(fences.groups)
    by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("q1", "q2", "q3")))
    )
    trusted = (F.max("documents") >= fences.min_documents) | (F.size("group") == 0)
    with saved_steps(sketches.sparkSession, "quality-rules") as save:
        norms = save(
            quartiles(sketches)
            .groupBy("group")
            .agg(F.when(trusted, by_signal).alias("norm"))
        )

        def widen(groups: DataFrame, length: int) -> DataFrame:
            joined = groups.join(
                norms.toDF("wider", "next"),
                F.slice("group", 1, length) == F.col("wider"),
                "left",
            )
            return joined.select("group", F.coalesce("norm", "next").alias("norm"))

        return saved(
            reduce(widen, reversed(range(depth)), norms.where(F.size("group") == depth))
        )


def _apply_rules(
    measured: DataFrame, fences: IqrThresholdConfig, earlier: DataFrame | None
) -> DataFrame:
    sketches = (
        _aggregate_sketches(measured)
        if earlier is None
        else _aggregate_sketches(measured).unionByName(earlier)
    )
    norm = F.col("norm")
    reach = fences.reach * F.sqrt(
        F.greatest(F.try_divide(norm["n_words"]["q2"], "n_words"), F.lit(1.0))
    )

    def broken(name: str, value: Column) -> Column:
        return F.when(
            SIGNALS[name].is_outlier(value, norm[name]["q1"], norm[name]["q3"], reach),
            name,
        )

    broken_rules = F.array_compact(
        F.array(*[broken(name, value) for name, value in _signal_columns().items()])
    )
    judged = measured.join(
        _compute_group_quartiles(sketches, fences), "group", "left"
    ).withColumn("broken_rules", broken_rules)
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )
