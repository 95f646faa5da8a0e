"""Tests for the k-nearest-neighbour quality classifier."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedyard.llm.binary_codes import l2_normalize_rows
from feedyard.llm.quality_classifier import (
    KnnQualityModel,
    fit_knn_model,
    predict_quality_score,
)
from feedyard.llm.queries import neighbour_quality_scores
from feedyard.llm.shingles import characters, compute_shingles, words
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import read_feed_records, create_df, rows, sample_dir, write_parquet

LABELS_SCHEMA = "doc_id long, quality int"


def test_blockwise_vote_matches_brute_force_knn():
    rng = np.random.default_rng(0)
    examples = l2_normalize_rows(rng.random((50, 6)))
    vectors = l2_normalize_rows(rng.random((600, 6)))
    labels = rng.integers(0, 2, 50).astype(float)
    neighbours = [
        sorted(zip(examples @ vector, labels, strict=True))[-7:] for vector in vectors
    ]
    expected = [
        sum(weight * label for weight, label in top_k)
        / sum(weight for weight, _ in top_k)
        for top_k in neighbours
    ]
    assert KnnQualityModel(np.eye(6), examples, labels, 7).vote(
        vectors
    ) == pytest.approx(expected)


def reference_term_counts(text):
    """Compute a text's term features naively, using the library only to hash individual terms."""
    shape = re.sub("[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))
    tokens = text.split()
    ngrams = [tuple(tokens[start : start + 4]) for start in range(len(tokens) - 3)]
    features = np.zeros(1024 + 512 + 2)
    for word, count in Counter(tokens).items():
        features[words(pa.array([word])).values[0] % 1024] += count / len(tokens)
    for trigram, count in Counter(
        shape[start : start + 3] for start in range(len(shape) - 2)
    ).items():
        features[
            1024 + compute_shingles(characters(pa.array([trigram])), 3).values[0] % 512
        ] += count / (len(shape) - 2)
    repeated_word_positions = {
        n + offset
        for n in range(len(tokens) - 1)
        if tokens[n] == tokens[n + 1]
        for offset in range(2)
    }
    repeated_ngram_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(4)
    }
    features[-2:] = len(repeated_word_positions) / len(tokens), len(
        repeated_ngram_positions
    ) / len(tokens)
    return np.sqrt(features)


def test_scores_match_reference_lsa_knn_end_to_end(spark):
    rng = random.Random(2)
    vocabulary = [*random_text(rng, 12).split(), "BUY!!", "NOW", "$9.99", "a b c d e"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(8, 30))) for _ in range(60)]
    labels = [rng.randrange(2) for _ in range(40)]

    features = np.array([reference_term_counts(text) for text in texts])
    tfidf = features * (np.log(41 / (1 + (features[:40] > 0).sum(axis=0))) + 1)
    lsa_vectors = l2_normalize_rows(
        tfidf @ np.linalg.svd(l2_normalize_rows(tfidf[:40]))[2][:6].T
    )
    neighbours = [
        sorted(zip(lsa_vectors[:40] @ vector, labels, strict=True))[-5:]
        for vector in lsa_vectors
    ]
    expected = [
        sum(weight * label for weight, label in top_k)
        / sum(weight for weight, _ in top_k)
        for top_k in neighbours
    ]

    docs_df = create_texts_df(spark, enumerate(texts))
    model = fit_knn_model(
        docs_df,
        create_df(spark, LABELS_SCHEMA, enumerate(labels)),
        dimensions=6,
        neighbours=5,
    )
    scores = [
        score
        for _, score in sorted(
            rows(docs_df.select("doc_id", predict_quality_score(spark, model)))
        )
    ]
    assert scores == pytest.approx(expected, abs=1e-4)


def test_vote_includes_all_tied_neighbours():
    model = KnnQualityModel(
        np.eye(2), np.array([[1.0, 0], [1, 0], [0, 1]]), np.array([0.0, 1, 1]), 1
    )
    assert model.vote(np.array([[1.0, 0], [-1, 0]])) == pytest.approx([1 / 2, 2 / 3])


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_feed_records(data_dir, "labels")
    }
    scored_rows = rows(neighbour_quality_scores(spark, data_dir))
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out
    }
    assert set(held_out) == {
        doc_id
        for doc_id, *_ in scored_rows
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    for label, min_recall in ((1, 0.95), (0, 0.85)):
        assert (
            np.mean(
                [held_out[n] == label for n in held_out if true_labels.get(n) == label]
            )
            >= min_recall
        )

    docs = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in read_feed_records(data_dir, "documents")
    ]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, docs)
    write_parquet(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [(n, label ^ (n in held_out)) for n, label in true_labels.items()],
    )
    assert rows(neighbour_quality_scores(spark, str(tmp_path))) == scored_rows


def test_fit_and_predict_handle_edge_case_rows(spark):
    rng = random.Random(1)

    def make_spam_text(num_words):
        return random_text(rng, num_words).upper().replace(" ", "!! ")

    training_docs = [
        (n, random_text(rng, 50) if n % 4 else make_spam_text(50)) for n in range(40)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(40)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (99, 0),
    ]
    train_df = with_conflicting_columns(
        create_texts_df(spark, [*training_docs, training_docs[0], (None, None)])
    )
    model = fit_knn_model(
        train_df,
        with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels)),
        neighbours=5,
    )
    assert len(model.labels) == 40
    assert (
        len(
            fit_knn_model(
                train_df, create_df(spark, LABELS_SCHEMA, labels), max_examples=7
            ).labels
        )
        == 7
    )

    clean_text = random_text(rng, 50)
    spam_with_clean_prefix = f"{random_text(rng, 2000)} {make_spam_text(200_000)}"
    test_df = with_conflicting_columns(
        create_texts_df(
            spark,
            enumerate(
                [*EDGE_CASE_TEXTS, clean_text, clean_text, spam_with_clean_prefix]
            ),
        )
    )
    scores = dict(rows(test_df.select("text", predict_quality_score(spark, model))))
    assert [
        scores[text] for text in (None, "", clean_text, spam_with_clean_prefix)
    ] == [0.75, 0.75, 1, 0]
    assert all(0 <= score <= 1 for score in scores.values())

    empty_model = fit_knn_model(
        train_df.limit(0), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert set(rows(test_df.select(predict_quality_score(spark, empty_model)))) == {
        (1.0,)
    }
    assert test_df.limit(0).select(predict_quality_score(spark, model)).isEmpty()
