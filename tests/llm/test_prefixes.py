"""Tests that prefix filtering splits oversized groups without losing any similar pairs."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from feedyard.llm.frames import saved
from feedyard.llm.prefixes import split_oversized_groups
from feedyard.llm.shingles import words
from tests.llm.support import reference_similar_pairs
from tests.support import create_df, rows

SHARED_PASSAGE = [f"common{number}" for number in range(30)]


def make_doc_with_passage(name, num_extra_words):
    return " ".join(SHARED_PASSAGE + [f"{name}-{i}" for i in range(num_extra_words)])


def collect_candidate_pairs(spark, members):
    """Return the name pairs from ``members`` (group, name, label, text) that share a group after splitting."""
    records = [
        (len(group), name.encode(), label.encode(), 1, text)
        for group, name, label, text in members
    ]
    members_df = create_df(
        spark, "group long, node binary, label binary, weight int, text string", records
    )
    names_by_group = defaultdict(list)
    regrouped_df = split_oversized_groups(
        members_df.drop("text"),
        members_df.select("node", "text").distinct(),
        words,
        75,
        2,
        saved,
    )
    for group, name in rows(regrouped_df, "group", "node"):
        names_by_group[group].append(name.decode())
    return {
        pair
        for names in names_by_group.values()
        for pair in combinations(sorted(names), 2)
    }


@pytest.mark.parametrize("batch_rows", ["1", "1000"])
def test_prunes_pairs_that_cannot_reach_similarity_threshold(
    spark, set_conf, batch_rows
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    dissimilar_docs = [
        ("crowded", f"s{i}", f"s{i}", make_doc_with_passage(f"s{i}", 11))
        for i in range(40)
    ]
    same_component_docs = [
        ("crowded", name, "c", make_doc_with_passage("c", 30) + f" {name}")
        for name in ("c1", "c2")
    ]
    candidate_docs = [
        ("crowded", "bare", "bare", make_doc_with_passage("bare", 0)),
        (
            "crowded",
            "borderline",
            "borderline",
            make_doc_with_passage("borderline", 10),
        ),
        ("crowded", "t1", "t1", make_doc_with_passage("t", 30)),
        ("crowded", "t2", "t2", make_doc_with_passage("t", 31)),
        ("small", *dissimilar_docs[0][1:]),
        ("small", "twin", "twin", make_doc_with_passage("s0", 12)),
    ]
    expected = {("bare", "borderline"), ("t1", "t2"), ("s0", "twin")}
    assert (
        collect_candidate_pairs(
            spark, dissimilar_docs + same_component_docs + candidate_docs
        )
        == expected
    )


def test_preserves_all_similar_pairs_of_random_sets(spark):
    rng = random.Random(1)
    word_sets = {
        f"{n:03}": set(
            rng.choices(SHARED_PASSAGE[:14], range(1, 15), k=rng.randint(1, 16))
        )
        for n in range(300)
    }
    candidate_pairs = collect_candidate_pairs(
        spark,
        [("g", name, name, " ".join(word_set)) for name, word_set in word_sets.items()],
    )
    assert len(reference_similar_pairs(word_sets, 75)) > 300 and candidate_pairs >= set(
        reference_similar_pairs(word_sets, 75)
    )


def test_single_large_component_does_not_trigger_split(spark):
    members = [
        ("g", f"s{i}", "copies", make_doc_with_passage(f"s{i}", 30)) for i in range(40)
    ]
    members.append(("g", "other", "other", make_doc_with_passage("other", 30)))
    assert collect_candidate_pairs(spark, members) == set(
        combinations(sorted(member[1] for member in members), 2)
    )
    assert collect_candidate_pairs(spark, []) == set()
