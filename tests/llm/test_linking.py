"""Test the shingling, tiling and union-find utilities shared by the three deduplication methods."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedyard.llm.arrays import ragged_ranges, sanitize_utf8
from feedyard.llm.frames import saved_steps
from feedyard.llm.shingles import (
    to_sorted_sets,
    characters,
    minhash,
    compute_shingles,
    words,
)
from feedyard.llm.tiles import map_tiles, assign_cross_label_tiles
from feedyard.llm.union_find import union_find
from tests.llm.support import (
    reference_connected_components,
    random_words,
    make_shingles,
)
from tests.support import sort_records, create_df, rows

MEMBERS_SCHEMA = "group int, node int, label int, weight int"


@settings(max_examples=100)
@given(
    st.lists(st.text("ab é\n\x00😀", max_size=12), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    for tokenize, reference_tokenize in (
        (characters, list),
        (words, lambda text: text.encode().split()),
    ):
        hashed = to_sorted_sets(compute_shingles(tokenize(pa.array(texts)), width))
        hashed_sets = [
            set(hashed.between(row, row + 1).values) for row in range(len(texts))
        ]
        reference_sets = [
            make_shingles(reference_tokenize(text), width) for text in texts
        ]
        assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
            len(a & b) for a in reference_sets for b in reference_sets
        ]


def test_minhash_match_rate_approximates_jaccard_similarity():
    vocabulary = [
        f"{word}{n}" for n, word in enumerate(random_words(random.Random(0), 400))
    ]
    signatures = minhash(
        words(pa.array([" ".join(vocabulary[:320]), "", " ".join(vocabulary[80:])])),
        4096,
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(0.6, abs=0.03)
    assert not signatures[1].any()


def test_replaces_invalid_utf8_bytes():
    # The first value is intentionally invalid UTF-8.
    assert sanitize_utf8(pa.array([b"a\xff", None, "é".encode()])).to_pylist() == [
        "a\ufffd",
        "",
        "é",
    ]


@pytest.mark.parametrize("links_per_task", [100, 1000])
def test_union_find_merges_chains_and_stars_split_across_tasks(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(n, 350) for n in range(300, 400)]
        + [(500, 501), (501, 500)]
    )
    with saved_steps(spark, "test") as save:
        labels = rows(
            union_find(
                create_df(spark, "node long, neighbour long", edges),
                save,
                links_per_task,
            )
        )
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and len({label for _, label in labels}) == 3
    assert reference_connected_components(
        nodes, labels
    ) == reference_connected_components(nodes, edges)


def test_members_with_different_labels_are_paired_exactly_once(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    members = [(0, node, rng.choice([-1, -1, -2, node]), 1) for node in range(70)]
    members += [(1, 100, 1, 1), (1, 101, 2, 1), (2, 102, 3, 1), (2, 103, 3, 1)]

    def generate_pairs(tiles):
        partner_starts = tiles.first_partners()
        partners = ragged_ranges(
            partner_starts,
            tiles.members.spread(tiles.members.offsets[1:]) - partner_starts,
        )
        endpoints = np.sort(
            tiles.rows["node"].to_numpy()[
                [partners.spread(tiles.members.values), partners.values]
            ],
            axis=0,
        )
        return pa.record_batch({"one": endpoints[0], "other": endpoints[1]})

    pairs = rows(
        map_tiles(
            assign_cross_label_tiles(create_df(spark, MEMBERS_SCHEMA, members), 8),
            generate_pairs,
            "one int, other int",
        )
    )
    group_labels = {node: (group, label) for group, node, label, _ in members}
    expected = [
        (a, b)
        for a, b in combinations(group_labels, 2)
        if group_labels[a][0] == group_labels[b][0]
        and group_labels[a] != group_labels[b]
    ]
    assert sort_records(
        pair for pair in pairs if group_labels[pair[0]] != group_labels[pair[1]]
    ) == sort_records(expected)


def test_large_group_of_known_duplicates_produces_few_small_tiles(spark):
    members = [(0, node, min(node, 3), 1) for node in range(5000)]
    tile_sizes = Counter(
        rows(
            assign_cross_label_tiles(create_df(spark, MEMBERS_SCHEMA, members), 50),
            "low",
            "high",
        )
    )
    assert len(tile_sizes) == 101 and max(tile_sizes.values()) < 100
