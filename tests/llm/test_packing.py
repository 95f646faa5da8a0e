"""Test the cutting-stock solver and the sequence packing built on it."""

import itertools
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from feedyard.llm import cutting_stock
from feedyard.llm.cutting_stock import (
    find_best_pattern,
    solve_cutting_stock,
    solve_lp_relaxation,
)
from feedyard.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from feedyard.llm.queries import PACKING_VOCABULARY, cutting_stock_packing
from feedyard.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    create_texts_df,
    unpacked,
    with_conflicting_columns,
)
from tests.support import (
    sort_records,
    read_feed_records,
    create_df,
    rows,
    sample_dir,
    values,
)


def sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


def test_knapsack_finds_highest_value_pattern():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 4, 7, 11])
    patterns = np.array(
        [
            counts
            for counts in itertools.product(range(8), repeat=4)
            if sizes @ counts <= 23
        ]
    )
    for prices in rng.uniform(-1, 5, (200, 4)):
        best_pattern = find_best_pattern(sizes, prices, 23)
        assert sizes @ best_pattern <= 23 and prices @ best_pattern == pytest.approx(
            (patterns @ prices).max()
        )


def test_uses_fewer_bins_than_first_fit_decreasing():
    # First-fit decreasing needs 11 bins for every 9 in the optimal packing of these sizes.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    assert (
        sum(count for _, count in solve_cutting_stock(sizes, demand, 100)) == 9 * 10**9
    )


@pytest.mark.parametrize("most", [3, 10**10])
def test_rounded_plan_meets_demand_exactly_and_stays_near_lp_relaxation(most):
    sizes = np.arange(1, 65)
    demand = np.random.default_rng(1).integers(1, most, 64)
    plan = solve_cutting_stock(sizes, demand, 64)
    assert all(sizes @ pattern <= 64 for pattern, _ in plan)
    assert sum(pattern * count for pattern, count in plan).tolist() == demand.tolist()
    assert (
        sum(count for _, count in plan)
        <= solve_lp_relaxation(sizes, demand, 64)[1].sum() + 3
    )


def test_small_plans_are_within_one_bin_of_optimal():
    rng, extra_bins = np.random.default_rng(2), []
    for _ in range(40):
        sizes, demand = np.sort(
            rng.choice(np.arange(3, 20), 4, replace=False)
        ), rng.integers(1, 7, 4)
        patterns = [
            counts
            for counts in itertools.product(range(8), repeat=4)
            if 0 < sizes @ counts <= 23
        ]

        @cache
        def min_bins(remaining, patterns=tuple(patterns)):
            residuals = {
                tuple(max(a - b, 0) for a, b in zip(remaining, pattern, strict=True))
                for pattern in patterns
            }
            return (
                1 + min(map(min_bins, residuals - {remaining})) if any(remaining) else 0
            )

        extra_bins.append(
            sum(count for _, count in solve_cutting_stock(sizes, demand, 23))
            - min_bins(tuple(demand.tolist()))
        )
    assert set(extra_bins) <= {0, 1} and extra_bins.count(0) >= 36


def test_solver_raises_if_optimality_gap_is_not_reached(monkeypatch):
    monkeypatch.setattr(cutting_stock, "MAX_PIVOTS_PER_SIZE", 0)
    with pytest.raises(ArithmeticError, match="stuck"):
        solve_cutting_stock(np.array([3, 4]), np.array([9, 9]), 10)


def test_query_packs_every_token_once_with_little_padding(spark):
    docs = read_feed_records(sample_dir("sf0.001"), "documents")
    expected = [
        (
            doc["doc_id"],
            start,
            len(piece := ids[start : start + 2048]),
            zlib.crc32(np.array(piece, "<u4")),
            len(ids),
        )
        for doc, ids in zip(
            docs,
            reference_token_ids(PACKING_VOCABULARY, [doc["text"] for doc in docs]),
            strict=True,
        )
        for start in range(0, len(ids), 2048)
    ]
    packed_df = cutting_stock_packing(spark, sample_dir("sf0.001"))
    assert rows(packed_df.drop("sequence_id", "offset")) == sort_records(expected)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rng = random.Random(2)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "same")] * 40,
        *((20, " a" * rng.randint(0, 99)) for _ in range(40)),
    ]
    pieces_df = tokenize_and_split(
        create_texts_df(spark, docs),
        DocumentEncoder(get_tokenizer_path(PACKING_VOCABULARY), 1),
        50,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).selectExpr("*", "'stale' AS offset"),
        50,
        classes=16,
    )
    assert set(values(packed_df, "size")) == {"size"}

    sequences = {
        sequence_id: unpacked(ids)
        for sequence_id, ids, _ in rows(
            assemble_sequences(packed_df, 50, pad_id=50_256)
        )
    }
    for sequence_id, length in enumerate(sequence_lengths(packed_df)):
        assert sequences[sequence_id][length:] == [50_256] * (50 - length)
    placements = rows(packed_df, "doc_id", "start", "sequence_id", "offset", "length")
    encoded = zip(
        docs,
        reference_token_ids(PACKING_VOCABULARY, [text for _, text in docs]),
        strict=True,
    )
    assert sort_records(
        (doc_id, start, sequences[sequence_id][offset : offset + size])
        for doc_id, start, sequence_id, offset, size in placements
    ) == sort_records(
        (doc_id, start, ids[start : start + 50])
        for (doc_id, _), ids in encoded
        for start in range(0, len(ids), 50)
    )


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    schema = "doc_id long, start long, length long"
    assert pack_pieces(create_df(spark, schema, []), 8).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(create_df(spark, schema, [(1, 0, 9)]), 8)
