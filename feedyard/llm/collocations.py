"""Mine collocations: phrases whose words occur far more often together than apart, such as names, terms and idioms.

A phrase's score is the minimum over its two-way splits. Each split is scored by the Dice coefficient ``2a / (l + r)``
of the phrase's count ``a`` and the counts of its two parts, which is 1 if neither part ever occurs without the other.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.frames import saved, saved_steps, get_shuffle_partitions
from feedyard.llm.suffix_trees import MEMORY_BUDGET, count_phrases
from feedyard.operators.lookup import lookup_join

UNKNOWN_LANGUAGE = "und"

# The maximum score, reached by a phrase whose parts occur nowhere else.
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases.

    A candidate has two to ``max_words`` words and occurs at least ``min_count`` times in its language. It is dropped as
    a fragment if a longer candidate that contains it occurs at least ``fragment_percent`` percent as often.
    """

    max_words: int = 4
    min_count: int = 30
    fragment_percent: int = 80


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    memory_budget: int = MEMORY_BUDGET,
) -> DataFrame:
    """Return all candidates except fragments: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``score`` is the minimum over all splits, in millionths and rounded down; on a tie, the first split provides ``l``
    and ``r``. ``n`` is the total word count of the language. Tokenization and segmentation follow ``count_phrases``.

    - Null, empty and blank texts have no words. Texts and words are never truncated.
    - A null ``lang`` is treated as ``und``. Duplicate rows are all counted.
    - Columns other than ``lang`` and ``text`` are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        "text",
    )
    with saved_steps(docs.sparkSession, "collocations") as checkpoint:
        counts = checkpoint(
            count_phrases(texts, config.max_words, config.min_count, memory_budget)
        )
        return saved(score_phrases(counts, config.fragment_percent))


def score_phrases(counts: DataFrame, fragment_percent: int) -> DataFrame:
    """Score the output of ``count_phrases``. It includes each phrase's parts, since they are at least as frequent."""
    candidates = counts.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    candidates = candidates.where(F.size("words") > 1)
    split_pos = F.col("cut")
    splits = (
        _drop_fragments(candidates, fragment_percent)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
        .withColumns(
            {
                "left": _join_word_slice(F.lit(1), split_pos),
                "right": _join_word_slice(split_pos + 1, F.size("words")),
            }
        )
    )
    splits = lookup_join(
        splits, counts.toDF("lang", "left", "l"), ["lang", "left"], "inner"
    )
    splits = lookup_join(
        splits, counts.toDF("lang", "right", "r"), ["lang", "right"], "inner"
    )
    score = F.call_function(
        "div", _to_decimal("a") * (2 * SCORE_SCALE), _to_decimal("l") + _to_decimal("r")
    ).alias("score")
    min_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, split_pos, "l", "r")).alias("weakest")
    )
    word_totals = counts.where(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n")
    )
    scored = lookup_join(min_splits, word_totals, ["lang"], "inner")
    return scored.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def get_top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per language by score, then frequency, then phrase bytes, with a one-based ``rank``.

    Each language is first ranked within hash buckets, so its final ranking task sees only the top rows of each bucket.
    """

    def take_top_k(df: DataFrame, *bucket_columns: Column) -> DataFrame:
        window = Window.partitionBy("lang", *bucket_columns).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k
        )

    bucket = F.pmod(
        F.xxhash64("phrase"), F.lit(get_shuffle_partitions(collocations.sparkSession))
    )
    other_columns = [name for name in collocations.columns if name != "lang"]
    return take_top_k(take_top_k(collocations, bucket)).select(
        "lang", F.col("rank").cast("long"), *other_columns
    )


def _drop_fragments(candidates: DataFrame, fragment_percent: int) -> DataFrame:
    n_words = F.size("words")
    start = F.col("start")
    length = F.col("length")
    enclosing_counts = (
        candidates.where(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), n_words - length + 1)))
        .groupBy("lang", _join_word_slice(start, length).alias("phrase"))
        .agg(F.max("a").alias("around"))
    )
    is_standalone = F.isnull("around") | (
        _to_decimal("around") * 100 < _to_decimal("a") * fragment_percent
    )
    return (
        candidates.join(enclosing_counts, ["lang", "phrase"], "left")
        .where(is_standalone)
        .drop("around")
    )


def _join_word_slice(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _to_decimal(column_name: str) -> Column:
    """Cast a count column to decimal, so that its sums and products do not overflow."""
    return F.col(column_name).cast("decimal(19,0)")
