"""Test phrase counts and collocations against a pure Python reference implementation."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedyard.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    score_phrases,
    get_top_collocations,
)
from feedyard.llm.queries import suffix_tree_collocations
from feedyard.llm.suffix_trees import SuffixLeaves, PrefixPartitioning, count_phrases
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    query_duckdb_rows,
    with_conflicting_columns,
)
from tests.support import sort_records, create_df, rows, sample_dir

TEXTS_SCHEMA = "lang string, text string"


def reference_counts(records, depth):
    counts = Counter()
    for lang, text in records:
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                stops = range(start, min(start + depth, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, " ".join(words[start:stop]))
                    for stop in stops
                )
    return counts


def reference_collocations(records, config):
    counts = reference_counts(records, config.max_words)
    collocations = []
    candidates = {
        key: count
        for key, count in counts.items()
        if " " in key[1] and count >= config.min_count
    }
    for (lang, phrase), count in candidates.items():
        containing_counts = [
            n
            for (other_lang, other_phrase), n in candidates.items()
            if other_lang == lang and f" {phrase} " in f" {other_phrase} "
        ]
        if (
            sum(100 * n >= config.fragment_percent * count for n in containing_counts)
            == 1
        ):
            words = phrase.split(" ")
            splits = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (2_000_000 * count // sum(split), k, *split)
                for k, split in enumerate(splits)
            )
            collocations.append(
                (lang, phrase, count, left, right, counts[lang, ""], score)
            )
    return sort_records(collocations)


def generate_corpus(seed, size=150):
    """Generate a skewed corpus: one word makes up a third of the tokens, and a third of the texts are duplicates."""
    rng = random.Random(seed)
    tokens = ["the"] * 14 + [
        "New York",
        "new york city",
        "É é",
        "at the end of it",
        ".",
        ",\t",
        "\r\n",
    ] * 2
    tokens += random_words(rng, 14)
    texts = [" ".join(rng.choices(tokens, k=rng.randint(0, 60))) for _ in range(size)]
    return [
        (rng.choice(["en", "en", "de", "a b\n"]), text)
        for text in texts + texts[:1] * (size // 2)
    ]


@pytest.mark.parametrize("memory_budget", [1 << 27, 40_000, 3_000])
def test_counts_are_independent_of_memory_budget(spark, memory_budget):
    records = generate_corpus(1, 150 if memory_budget > 3_000 else 12)
    expected = sort_records(
        (*key, count)
        for key, count in reference_counts(records, 4).items()
        if count >= 3
    )
    assert (
        rows(
            count_phrases(create_df(spark, TEXTS_SCHEMA, records), 4, 3, memory_budget)
        )
        == expected
    )


def test_skewed_prefixes_are_extended_until_partitions_fit_memory_budget(spark):
    records, budget = generate_corpus(2), 8_000
    partitioning = PrefixPartitioning.of(
        create_df(spark, TEXTS_SCHEMA, records).coalesce(1), 4, budget
    )
    (leaves,) = SuffixLeaves.of_texts(*map(pa.array, zip(*records, strict=True)), 4)
    partition_sizes = np.bincount(partitioning.groups(leaves), leaves.sizes())
    roots = partitioning.roots(leaves)
    assert partition_sizes.max() < budget < partition_sizes.sum() / 20
    assert (
        roots.min() == 1
        and roots[leaves.paths[1] == leaves.words.to_pylist().index(b"the")].max() >= 3
    )


def test_leaf_repeated_in_every_batch_is_merged_incrementally(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    counts_df = count_phrases(
        create_df(spark, TEXTS_SCHEMA, [("en", "a a a")] * 60), 2, 1, memory_budget=400
    )
    assert rows(counts_df) == [("en", "", 180), ("en", "a a", 120), ("en", "a", 180)]


@pytest.mark.parametrize(
    "rules",
    [
        CollocationConfig(min_count=5),
        CollocationConfig(max_words=6, min_count=8, fragment_percent=50),
    ],
)
def test_collocations_match_reference(spark, rules):
    records = generate_corpus(3)
    assert rows(
        mine_collocations(create_df(spark, TEXTS_SCHEMA, records), rules, 60_000)
    ) == reference_collocations(records, rules)


def test_fragment_is_dropped_at_80_percent_and_still_suppresses_subphrases(spark):
    text_counts = {"a b c d": 16, "a b c": 4, "a b": 5, "x y z": 16, "x y": 5}
    docs_df = create_df(
        spark,
        TEXTS_SCHEMA,
        [("en", text) for text, count in text_counts.items() for _ in range(count)],
    )
    assert rows(
        mine_collocations(docs_df, CollocationConfig(min_count=16)),
        "phrase",
        "a",
        "l",
        "r",
        "score",
    ) == [
        ("a b c d", 16, 25, 16, 780_487),
        ("x y z", 16, 21, 16, 864_864),
        ("x y", 21, 21, 21, 1_000_000),
    ]


def test_scores_are_exact_for_large_counts_and_splits_tie_after_rounding(spark):
    max_long = 2**63 - 1
    counts = {
        "": max_long,
        "a": max_long - 2,
        "b": max_long,
        "c": max_long,
        "a b": max_long - 2,
        "b c": max_long - 3,
        "a b c": max_long - 3,
    }
    counts_df = create_df(
        spark,
        "lang string, phrase string, count long",
        [("en", *pair) for pair in counts.items()],
    )
    assert rows(score_phrases(counts_df, 80)) == [
        ("en", "a b c", max_long - 3, max_long - 2, max_long - 3, max_long, 999_999)
    ]


def test_ties_are_broken_by_frequency_then_byte_order(spark):
    scored = [
        ("en", "é x", 5, 9),
        ("en", "z x", 5, 9),
        ("en", "😀 x", 6, 9),
        ("en", "a x", 9, 8),
        ("de", "a x", 1, 1),
    ]
    ranked_df = get_top_collocations(
        create_df(spark, "lang string, phrase string, a long, score long", scored), 3
    )
    expected = [("de", 1, "a x"), ("en", 1, "😀 x"), ("en", 2, "z x"), ("en", 3, "é x")]
    assert rows(ranked_df, "lang", "rank", "phrase") == expected


def test_handles_edge_case_rows(spark):
    config = CollocationConfig(min_count=2)
    records = [(lang, text) for text in EDGE_CASE_TEXTS for lang in (None, "und", "")]
    records += [
        ("long", "one Two three " * 200_000),
        ("long", f"{'x' * 100_000} y. " * 2),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, records)
    ).selectExpr("*", "1 AS count", "2 AS words", "3 AS a")
    assert rows(mine_collocations(docs_df, config)) == reference_collocations(
        records, config
    )
    assert get_top_collocations(mine_collocations(docs_df.limit(0)), 5).isEmpty()
    assert mine_collocations(docs_df.where("text IS NULL")).isEmpty()


def test_query_matches_duckdb(spark):
    data_dir = sample_dir("sf0.01")
    expected = query_duckdb_rows(suffix_tree_collocations, data_dir, "documents")
    assert expected and rows(suffix_tree_collocations(spark, data_dir)) == expected
