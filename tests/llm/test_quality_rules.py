"""Tests for quality signal counts, quantile sketches and the thresholds derived from them."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedyard.llm.quality_rules import (
    SIGNALS,
    filter_documents,
    evaluate_quality_rules,
    quartiles,
    build_signal_sketches,
)
from feedyard.llm.queries import adaptive_quality_rules, read_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import sort_records, create_df, rows, sample_dir, values

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_code_like_text(rng):
    return " ".join(f"${word}" for word in random_words(rng, 60))


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab#é \n\r", k=rng.randint(1, 300))) for _ in range(60)),
    ]
    texts += [f"a b c d e {random_text(rng, count)} a b c d e" for count in (39, 40)]
    texts += [random_text(rng, count) for count in (9, 10, 200_000)] + [
        "a a a a a a",
        "a a a a a a",
    ]
    evaluated_df = evaluate_quality_rules(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
        )
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert rows(evaluated_df, *columns) == sort_records(
        (n, *reference_counts(text or "")) for n, text in enumerate(texts)
    )
    assert evaluated_df.where("base_failed AND kept").isEmpty()


def test_thresholds_adapt_per_group_with_fallback_for_small_groups(spark):
    rng = random.Random(1)
    docs = [(None, random_text(rng, 60), "en", "news", None) for _ in range(400)]
    docs += [(None, make_code_like_text(rng), "en", None, None) for _ in range(50)]
    docs += [(None, make_code_like_text(rng), None, "code", None) for _ in range(50)]
    groups = [
        ("en", None),
        (None, "small"),
        ("en", "news"),
        ("en", "small"),
        ("new", "small"),
    ]
    probe_docs = [
        (n, make_code_like_text(rng), *group, None) for n, group in enumerate(groups)
    ]
    corpus_df = with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [*docs, *probe_docs, probe_docs[0], {"doc_id": 9}]
        )
    )

    rejected_rows = rows(
        evaluate_quality_rules(corpus_df).where("NOT kept"), "doc_id", "broken_rules"
    )
    assert [(doc_id, "symbols" in rules) for doc_id, rules in rejected_rows] == [
        (2, True),
        (3, True),
        (4, True),
        (9, False),
    ]
    assert rows(filter_documents(corpus_df)) == sort_records(
        (*doc, *INTERNAL_COLUMN_NAMES)
        for doc in [*docs, *probe_docs[:2], probe_docs[0]]
    )


def make_capitalized_text(rng, num_capitalized, num_words=200):
    """Return a text of random five-letter words with the first ``num_capitalized`` capitalized."""
    words = ("".join(rng.choices("abcdefghij", k=5)) for _ in range(num_words))
    return " ".join(
        word.capitalize() if i < num_capitalized else word
        for i, word in enumerate(words)
    )


def test_sources_with_same_median_but_different_spread_get_different_thresholds(spark):
    rng = random.Random(3)
    typical_counts = {"even": range(37, 44), "varied": range(25, 56, 5)}
    docs = [
        (n, make_capitalized_text(rng, n), "en", source, 0)
        for source, counts in typical_counts.items()
        for n in [*counts] * 10
    ]
    docs += [
        (n, make_capitalized_text(rng, n), "en", source, 0)
        for source in typical_counts
        for n in (50, 90)
    ]
    corpus_df = create_df(spark, DOCUMENTS_SCHEMA, docs)
    assert rows(
        corpus_df.exceptAll(filter_documents(corpus_df)), "source", "doc_id"
    ) == [("even", 90)]


def test_filter_decisions_match_reference_iqr_fences(spark):
    rng = random.Random(4)
    fraction_samplers = {
        "narrow": lambda: rng.lognormvariate(-3, 0.1),
        "wide": lambda: rng.lognormvariate(-3, 0.4),
        "often none": lambda: rng.choice([0, 0.03]),
        "none": lambda: 0,
    }
    docs, expected = [], []

    def reference_quartiles(samples):
        exact_quartiles = [
            sorted(samples)[math.ceil(len(samples) * quartile / 4) - 1]
            for quartile in (1, 2, 3)
        ]
        return [
            1.02 ** math.ceil(math.log(max(value, 1e-6), 1.02)) / 1.01
            for value in exact_quartiles
        ]

    for source, sample_fraction in fraction_samplers.items():
        lengths = [rng.randint(40, 400) for _ in range(100)]
        counts = [
            round(num_words * (sample_fraction() if n % 6 else rng.random()))
            for n, num_words in enumerate(lengths)
        ]
        ratios = [
            count / (5 * num_words)
            for count, num_words in zip(counts, lengths, strict=True)
        ]
        (q1, _, q3), (_, median_length, _) = reference_quartiles(
            ratios
        ), reference_quartiles(lengths)
        low, high = q1 / 1.02**0.5, q3 * 1.02**0.5
        for count, num_words, ratio in zip(counts, lengths, ratios, strict=True):
            iqr_multiplier = 3 * max(median_length / num_words, 1) ** 0.5
            upper_fences = {
                "none": high + iqr_multiplier * 0.04,
                "often none": high + iqr_multiplier * (high - low),
            }
            expected.append(
                (
                    len(docs),
                    ratio
                    <= upper_fences.get(source, high * (high / low) ** iqr_multiplier),
                )
            )
            docs.append(
                (
                    len(docs),
                    make_capitalized_text(rng, count, num_words),
                    "en",
                    source,
                    0,
                )
            )
    assert 20 < sum(not kept for _, kept in expected) < 60
    assert rows(
        evaluate_quality_rules(create_df(spark, DOCUMENTS_SCHEMA, docs)),
        "doc_id",
        "kept",
    ) == sort_records(expected)


@pytest.mark.parametrize("upper_quartile", [4.0, 5.0])
def test_value_at_threshold_is_not_an_outlier(spark, upper_quartile):
    signal = SIGNALS["word_length"]
    threshold_args = (F.lit(4.0), F.lit(upper_quartile), F.lit(3.0))
    low, high = signal.limits(*threshold_args)
    outlier_flags = [
        signal.is_outlier(value, *threshold_args)
        for value in (low - 1e-12, low, high, high + 1e-12)
    ]
    assert tuple(spark.range(1).select(*outlier_flags).first()) == (
        True,
        False,
        False,
        True,
    )


def test_sketches_merge_exactly_and_estimate_quartiles_within_one_percent(spark):
    rng = random.Random(2)
    lengths = [rng.randint(10, 2000) for _ in range(200)]
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, random_text(rng, count), "en", f"s{n % 3}", 0)
            for n, count in enumerate(lengths)
        ],
    )
    merged_df = quartiles(
        build_signal_sketches(docs_df.where("doc_id < 70")).union(
            build_signal_sketches(docs_df.where("doc_id >= 70"))
        )
    )
    assert rows(merged_df) == rows(quartiles(build_signal_sketches(docs_df)))
    (actual,) = rows(
        merged_df.where("signal = 'n_words' AND size(group) = 1"), "q1", "q2", "q3"
    )
    assert actual == pytest.approx(
        np.quantile(lengths, [0.25, 0.5, 0.75], method="inverted_cdf"), rel=0.01
    )

    new_doc_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, " ".join(make_code_like_text(rng) for _ in range(9)), "en", "s0", 0)],
    )
    assert values(evaluate_quality_rules(new_doc_df), "kept") == [True]
    assert values(
        evaluate_quality_rules(new_doc_df, earlier=build_signal_sketches(docs_df)),
        "kept",
    ) == [False]


def test_keeps_high_quality_and_rejects_low_quality_documents(spark):
    data_dir = sample_dir("sf0.01")
    evaluated_df = adaptive_quality_rules(spark, data_dir).where("NOT base_failed")
    confusion_matrix = Counter(
        rows(
            evaluated_df.join(read_table(spark, data_dir, "labels"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_empty_input_returns_empty_result(spark):
    assert evaluate_quality_rules(create_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
