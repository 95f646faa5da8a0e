"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from feedyard.llm import linking
from feedyard.llm.arrays import binary_to_matrix
from feedyard.llm.line_dedup import FuzzyLineConfig, dedup_lines
from tests.llm.support import (
    INTERNAL_COLUMN_NAMES,
    apply_random_edits,
    reference_connected_components,
    random_text,
    reference_similar_pairs,
    create_texts_df,
    make_shingles,
    with_conflicting_columns,
)
from tests.support import sort_records, rows, values


@pytest.mark.parametrize("block_weight", [4, 512], ids=["many blocks", "one block"])
def test_keeps_first_line_of_each_component(spark, block_weight):
    rng = random.Random(0)
    base_lines = [random_text(rng, 40) for _ in range(4)]

    def generate_line():
        is_duplicate = rng.random() < 0.6
        return (
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
            if is_duplicate
            else random_text(rng, 6)
        )

    docs = {
        doc_id: [generate_line() for _ in range(rng.randint(1, 8))]
        for doc_id in range(60)
    }
    shingle_sets = {
        (doc_id, position): make_shingles(text, 5)
        for doc_id, lines in docs.items()
        for position, text in enumerate(lines)
    }
    retained_keys = set(
        reference_connected_components(
            shingle_sets, reference_similar_pairs(shingle_sets, 80)
        ).values()
    )
    retained_lines = {
        doc_id: [text for n, text in enumerate(lines) if (doc_id, n) in retained_keys]
        for doc_id, lines in docs.items()
    }

    docs_df = create_texts_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in docs.items()]
    )
    expected = [
        (doc_id, "\n".join(lines), len(docs[doc_id]) - len(lines))
        for doc_id, lines in retained_lines.items()
    ]
    assert rows(dedup_lines(docs_df, block_weight=block_weight)) == sort_records(
        expected
    )


def generate_template_lines(count):
    """Generate blog bylines with synthetic names and dates. Every tenth line repeats an earlier one with a different year."""
    rng, lines = random.Random(3), []
    for i in range(count):
        date = f"{rng.randint(1, 28)}.{rng.randint(1, 12)}.20{rng.randint(10, 24)}"
        byline = f"This entry was posted by {random_text(rng, 3)} on {date}. Follow any responses through the news feed."
        lines.append(byline if i % 10 < 9 else rng.choice(lines).replace(".20", ".19"))
    return lines


def test_template_line_dedup_matches_brute_force_and_scales_linearly(
    spark, monkeypatch
):
    tile_row_counts = []
    original_map_tiles = linking.map_tiles

    def counting_map_tiles(tiles_df, *args):
        tile_row_counts[-1] += tiles_df.count()
        return original_map_tiles(tiles_df, *args)

    monkeypatch.setattr(linking, "map_tiles", counting_map_tiles)
    for count in (400, 1600):
        lines = dict(enumerate(generate_template_lines(count)))
        shingle_sets = {
            doc_id: set(map("".join, make_shingles(text, 5)))
            for doc_id, text in lines.items()
        }
        tile_row_counts.append(0)
        retained_df = dedup_lines(
            create_texts_df(spark, lines.items()), block_weight=4
        ).where("n_removed_lines = 0")
        assert set(values(retained_df, "doc_id")) == set(
            reference_connected_components(
                shingle_sets, reference_similar_pairs(shingle_sets, 80)
            ).values()
        )
    assert tile_row_counts[1] < 5 * tile_row_counts[0]


def test_lsh_banding_reaches_expected_recall_at_threshold():
    rng, config = random.Random(1), FuzzyLineConfig()
    lines = [
        text[:length]
        for text in (random_text(rng, 40) for _ in range(3000))
        for length in (104, 84)
    ]
    buckets = binary_to_matrix(config.buckets(pa.array(lines)), "<i8")
    assert (buckets[::2] == buckets[1::2]).any(axis=1).mean() == pytest.approx(
        config.banding.recall(0.8), abs=0.003
    )


def test_short_notice_with_different_year_is_duplicate(spark):
    # The copyright notice is fictional.
    notice = "Copyright {} Example Haulage Limited. All rights reserved."
    docs_df = create_texts_df(
        spark, [(1, notice.format(2023)), (2, f"own\n{notice.format(2024)}")]
    )
    assert rows(dedup_lines(docs_df)) == sort_records(
        [(1, notice.format(2023), 0), (2, "own", 1)]
    )
    assert FuzzyLineConfig().banding.recall(0.8) >= 0.998


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 30_000)
    cases = [
        ((1, None), (None, 0)),
        ((2, ""), ("", 0)),
        ((3, "ab\n\n \nab\nabc\n"), ("ab\n\n \nabc\n", 1)),
        ((3, "ab\n\n \nab\nabc\n"), ("ab\n\n \nabc\n", 1)),
        ((4, "abc"), ("", 1)),
        ((None, "abc\n \n梦😀"), (" \n梦😀", 1)),
        ((5, long_text), (long_text, 0)),
        ((6, f"own\nstart {long_text}"), ("own", 1)),
        ((7, "again\n" * 20_000), ("again\n", 19_999)),
    ]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, [doc for doc, _ in cases])
    )
    expected = [
        (doc[0], text, *INTERNAL_COLUMN_NAMES, num_removed)
        for doc, (text, num_removed) in cases
    ]
    assert rows(
        dedup_lines(docs_df.selectExpr("*", "'stale' AS n_removed_lines"))
    ) == sort_records(expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_texts_df(spark, [])).isEmpty()
