"""Test hard negative mining against a brute-force search of each score window."""

import math
import random

import pytest
from pyspark.sql import functions as F

from feedyard.llm.hard_negatives import MiningConfig, mine_hard_negatives
from feedyard.llm.queries import training_triples
from tests.llm.support import with_conflicting_columns
from tests.support import sort_records, read_feed_records, create_df, rows, sample_dir

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label string"


def reference_triples(records, anchor_stride, config=MiningConfig()):
    points = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in records
    }
    triples = []
    for anchor_id, (anchor, label) in points.items():
        if anchor_id % anchor_stride:
            continue
        dot_products = {
            key: sum(a * b for a, b in zip(anchor, point, strict=False))
            for key, (point, _) in points.items()
        }
        scores = {
            key: max(min(product, 2**63 - 1), 1 - 2**63)
            for key, product in dot_products.items()
        }
        ranked = sorted(
            scores.keys() - {anchor_id}, key=lambda key: (-scores[key], key)
        )
        for positive in [key for key in ranked if points[key][1] == label][
            : config.positives
        ]:
            low, high = (
                config.floor_percent * scores[positive],
                config.ceiling_percent * scores[positive],
            )
            window = [
                key
                for key in ranked
                if points[key][1] != label and low <= 100 * scores[key] <= high
            ]
            for rank, negative in enumerate(window[: config.negatives], 1):
                triples.append(
                    (
                        anchor_id,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sort_records(triples)


def mine_triples(spark, records, anchor_stride, *args):
    return rows(
        mine_hard_negatives(
            create_df(spark, VECTORS_SCHEMA, records),
            F.col("vec_id") % anchor_stride == 0,
            *args
        )
    )


@pytest.mark.parametrize(
    ("mining", "block_bytes"),
    [
        (MiningConfig(), 1 << 20),
        (MiningConfig(scale=2), 2000),
        (MiningConfig(7, 3, floor_percent=40, ceiling_percent=95, scale=8), 4000),
    ],
)
def test_slot_search_matches_per_window_brute_force(spark, mining, block_bytes):
    rng = random.Random(1)
    vectors = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(200)]
    vectors += vectors[:1] * 100
    labels = [*"aaaaaabbc", *map(str, range(30))]
    records = [
        (n - 50, vector, rng.choice(labels[: 9 if n % 4 else None]))
        for n, vector in enumerate(vectors)
    ]
    expected = reference_triples(records, 3, mining)
    assert (
        len(expected) > 1000
        and mine_triples(spark, records, 3, mining, block_bytes) == expected
    )


def test_score_window_is_inclusive_and_spans_lower_slots(spark):
    same_label = {0: 1, 1: 100, 2: 90, 3: 90, 4: -10}
    other_label = {
        11: 101,
        12: 100,
        13: 90,
        14: 80,
        15: 79,
        16: 72,
        17: 71,
        18: -9,
        19: -10,
    }
    records = [
        (key, [float(x)], label)
        for label, group in (("a", same_label), ("b", other_label))
        for key, x in group.items()
    ]
    triples = mine_triples(spark, records, 1000, MiningConfig(scale=1))
    negatives_by_positive = {
        key: [triple[3] for triple in triples if triple[1] == key] for key in same_label
    }
    assert negatives_by_positive == {
        0: [],
        1: [12, 13, 14],
        2: [13, 14, 15, 16],
        3: [13, 14, 15, 16],
        4: [],
    }


def test_scores_beyond_double_precision_are_exact(spark):
    large_value = float(2**31 + 1)
    records = [
        (0, [large_value, 1.0], "a"),
        (1, [large_value, 1.0], "a"),
        (5, [1e30, 0.0], "a"),
        (6, [1e300, 0.0], "b"),
    ]
    records += [(n, [large_value, n - 2.0], "b") for n in (2, 3, 4)]
    triples = mine_triples(spark, records, 1000, MiningConfig(scale=1))
    assert triples == reference_triples(records, 1000, MiningConfig(scale=1))
    assert [triple[3] for triple in triples] == [3, 2, 6]


def test_handles_edge_case_rows(spark):
    valid_records = [
        (0, [1.0, 0.5], "a"),
        (1, [1.0], "a"),
        (2, [], "a"),
        (3, [0.0, 0.0], "b"),
        (4, [0.9, 0.0, 7.0], "b"),
    ]
    valid_records += [(10, [0.5] * 5000, "alone")]
    invalid_vectors = [[1.0, None], [1.0, math.nan], [1.0, -math.inf], None]
    ignored_records = [
        (None, [1.0], "b"),
        (20, [1.0], None),
        (4, [1.0], "c"),
        *valid_records,
    ]
    ignored_records += [
        (30 + 10 * n, vector, "b") for n, vector in enumerate(invalid_vectors)
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, valid_records + ignored_records)
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS is_anchor", "2 AS limits", "3 AS block", "4 AS score"
    )
    is_anchor = F.col("vec_id") % 10 == 0
    assert (
        rows(mine_hard_negatives(vectors_df, is_anchor))
        == reference_triples(valid_records, 10)
        != []
    )
    assert mine_hard_negatives(vectors_df.limit(0), is_anchor).isEmpty()
    assert mine_hard_negatives(vectors_df, F.lit(None).cast("boolean")).isEmpty()


def test_query_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    records = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_feed_records(data_dir, "embeddings")
    ]
    assert rows(training_triples(spark, data_dir)) == reference_triples(records, 100)
