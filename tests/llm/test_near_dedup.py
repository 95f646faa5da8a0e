"""Test near-duplicate document detection against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedyard.llm.near_dedup import (
    BitMinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from feedyard.llm.queries import bit_minhash_dedup
from tests.llm.support import (
    INTERNAL_COLUMN_NAMES,
    apply_random_edits,
    reference_connected_components,
    random_words,
    random_text,
    reference_similar_pairs,
    query_duckdb_rows,
    create_texts_df,
    make_shingles,
    with_conflicting_columns,
)
from tests.support import sort_records, rows, sample_dir


def adversarial_corpus():
    """Generate tight and loose duplicate clusters, a chain of overlapping texts, and unrelated texts sharing a passage."""
    rng = random.Random(0)
    tight_base = random_text(rng, 200)
    loose_base = random_text(rng, 100)
    passage = random_text(rng, 60)
    chain_words = random_words(rng, 400)
    texts = [apply_random_edits(rng, tight_base, 1) for _ in range(50)] + [
        tight_base
    ] * 20
    texts += [
        apply_random_edits(rng, loose_base, rng.randint(2, 4)) for _ in range(50)
    ] + [loose_base]
    texts += [f"{random_text(rng, rng.randint(5, 25))} {passage}" for _ in range(50)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_weight", [4, 512], ids=["many blocks", "one block"])
def test_components_match_brute_force(spark, set_conf, block_weight):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    docs = adversarial_corpus()
    shingle_sets = {doc_id: make_shingles(text.split(), 5) for doc_id, text in docs}
    components = reference_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets, 75)
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    ]
    assert 20 < len(set(components.values())) < 100
    assert rows(
        find_near_duplicates(create_texts_df(spark, docs), block_weight=block_weight)
    ) == sort_records(expected)


def test_query_matches_duckdb(spark):
    data_dir = sample_dir("sf0.001")
    assert rows(bit_minhash_dedup(spark, data_dir)) == query_duckdb_rows(
        bit_minhash_dedup, data_dir, "documents"
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_packed_signatures_estimate_similarity_without_bias(bits):
    config = BitMinHashConfig(width=1, bits=bits)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(100)
        for start in (0, 30)
    ]
    signatures = config.sketch(pa.array(texts)).field("signature")
    bit_planes = config.planes(signatures)
    assert len(signatures[0].as_py()) == 32 * bits
    assert config.estimate(bit_planes[::2], bit_planes[1::2]).mean() == pytest.approx(
        0.5, abs=0.02
    )
    assert config.estimate(
        bit_planes, np.roll(bit_planes, 2, axis=0)
    ).mean() == pytest.approx(0, abs=0.02)


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(1), 40_000)
    cases = [
        ((1, None), (0, 1, True)),
        ((2, ""), (0, 2, True)),
        ((3, ""), (0, 3, True)),
        ((4, "Two  Words"), (1, 4, True)),
        ((4, "Two  Words"), (1, 4, True)),
        ((5, "two\nwords "), (1, 4, False)),
        ((None, "two words"), (1, 4, False)),
        ((None, "alone"), (1, None, True)),
        ((6, "É"), (1, 6, True)),
        ((7, "é"), (1, 7, True)),
        ((8, "a b c d e f g"), (3, 8, True)),
        ((9, "a b c d e f g h"), (4, 8, False)),
        ((9, "another text under the same id"), (2, 9, True)),
        ((10, long_text), (39_996, 10, True)),
        ((11, f"start {long_text}"), (39_997, 10, False)),
    ]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, [doc for doc, _ in cases])
    )
    assert rows(find_near_duplicates(docs_df)) == sort_records(
        (doc[0], *result) for doc, result in cases
    )
    assert rows(drop_near_duplicates(docs_df)) == sort_records(
        {(*doc, *INTERNAL_COLUMN_NAMES) for doc, result in cases if result[2]}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_texts_df(spark, [])).isEmpty()
