"""Tests for the corpus pipeline, per stage and end to end."""

import random

import pytest

import corpus_pipeline
from feedyard.llm.queries import PACKING_VOCABULARY
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_words,
    random_text,
    unpacked,
    with_conflicting_columns,
)
from tests.support import sort_records, create_df, rows, values, write_parquet

RNG = random.Random(0)
CLEAN_DOCS = {n: f"{random_text(RNG, 40)}\n{random_text(RNG, 40)}" for n in range(100)}
LOW_QUALITY_DOCS = {
    n: random_text(RNG, 80).upper().replace(" ", "!! ") for n in range(100, 160)
}
UNIQUE_LINE = random_text(RNG, 40)
INJECTED_DOCS = {
    200: " ".join(word * 3 for word in random_words(RNG, 80)),
    201: CLEAN_DOCS[1],
    202: f"{CLEAN_DOCS[2].splitlines()[0]} too\n{UNIQUE_LINE}",
    203: CLEAN_DOCS[3].replace("\n", " "),
    204: f"{CLEAN_DOCS[4]}\n{random_text(RNG, 9)}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        (n, text, "en", "web", len(text))
        for n, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    write_parquet(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, docs)
    write_parquet(
        data_dir / "labels.parquet",
        "doc_id long, quality int",
        [(n, int(n in CLEAN_DOCS)) for n in range(10, 155)],
    )
    return str(data_dir)


def test_pipeline_removes_injected_defects_and_packs_clean_documents(spark, corpus):
    expected_docs = CLEAN_DOCS | {202: UNIQUE_LINE}
    packed_rows = rows(corpus_pipeline.run(spark, corpus), "doc_id", "token_ids")
    expected = zip(
        expected_docs,
        reference_token_ids(PACKING_VOCABULARY, expected_docs.values()),
        strict=True,
    )
    assert sort_records(
        (doc_id, unpacked(ids)) for doc_id, ids in packed_rows
    ) == sort_records(expected)


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_classifier", [3, 3, 4, 6, None]),
        ("quality_rules", [3, 3, 4, 6, None]),
        ("line_dedup", [1, 2, 3, 3, 5, 6, None]),
        ("near_dedup", [1, 2, 3, 5, 6, None]),
    ],
)
def test_cleaning_stage_preserves_columns_for_edge_case_rows(
    spark, corpus, name, staying
):
    # Null and empty texts score the mean label (about 0.6 here), which is below the quality threshold.
    texts = [
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[2]),
        (3, CLEAN_DOCS[2]),
        (4, CLEAN_DOCS[2]),
        (5, LOW_QUALITY_DOCS[100]),
        (None, INJECTED_DOCS[202]),
    ]
    texts.append((6, random_text(random.Random(1), 30_000)))
    records = [
        (doc_id, text, None, None, len(text) if text else None)
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, records)
    ).selectExpr("*", "7 AS n_removed_lines")
    cleaned_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus)
    assert cleaned_df.dtypes == docs_df.dtypes
    actual = rows(cleaned_df, "doc_id", "text", "n_chars", "n_removed_lines")
    assert sort_records(doc_id for doc_id, *_ in actual) == staying
    assert all(
        (n_chars, n_removed_lines) == (len(text) if text else None, 7)
        for _, text, n_chars, n_removed_lines in actual
    )


def test_packing_retains_all_edge_case_rows(spark, corpus):
    docs_df = with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [{"text": text} for text in EDGE_CASE_TEXTS * 2]
        )
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus)
    assert sort_records(map(unpacked, values(packed_df, "token_ids"))) == sort_records(
        reference_token_ids(PACKING_VOCABULARY, EDGE_CASE_TEXTS * 2)
    )


def test_packing_splits_long_text_across_sequences(spark, corpus):
    text = random_text(random.Random(2), 3000)
    packed_df = corpus_pipeline.pack_sequences(
        spark, create_df(spark, DOCUMENTS_SCHEMA, [{"text": text}]), corpus
    )
    segments = sorted(rows(packed_df, "start", "sequence_id", "token_ids"))
    assert len({sequence_id for _, sequence_id, _ in segments}) == len(segments) > 2
    assert [
        [token for *_, ids in segments for token in unpacked(ids)]
    ] == reference_token_ids(PACKING_VOCABULARY, [text])


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_parquet(tmp_path / "labels.parquet", "doc_id long, quality int", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
