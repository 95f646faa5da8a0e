"""Score document quality with a k-nearest-neighbours classifier in a latent semantic space.

The features are words, character-class trigrams and word repetition rates. Terms are hashed, weighted by inverse
document frequency (IDF) and reduced with a truncated SVD. The labelled vectors are broadcast, each document is compared
with all of them in an exact search, and its nearest neighbours vote, weighted by cosine similarity.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.arrays import (
    Ragged,
    binary_to_matrix,
    matrix_to_ragged,
    group_equal_runs,
)
from feedyard.llm.frames import make_text_udf
from feedyard.llm.shingles import flag_repeated_ngrams, compute_shingles, words

NUM_WORD_FEATURES = 1024
NUM_SHAPE_FEATURES = 512
NUM_FEATURES = NUM_WORD_FEATURES + NUM_SHAPE_FEATURES + 2

# Maximum number of labelled documents in a model. At 6 kB of features each, fitting collects up to 50 MB to the driver.
MAX_EXAMPLES = 8192

_REPEAT_WINDOW = 4
_BLOCK_ROWS = 256

# Map each byte to its character class: "a" for lowercase or non-ASCII, "A" for uppercase, "0" for digits.
_NON_ASCII_BYTES = bytes(range(128, 256))
_CHAR_CLASS_TABLE = bytes.maketrans(
    _NON_ASCII_BYTES
    + (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode(),
    b"a" * (len(_NON_ASCII_BYTES) + 26) + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class KnnQualityModel:
    """A fitted k-NN model. ``projection`` maps term weights to the latent space, where ``examples`` are unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of the nearest neighbours, or the global mean if none is similar."""
        if not len(self.labels):
            return np.ones(len(vectors))
        scores = np.full(len(vectors), self.labels.mean())
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            similarities = vectors[block] @ self.examples.T
            min_similarity = np.maximum(
                np.partition(similarities, -k, axis=1)[:, -k, None] - 1e-12, 1e-12
            )
            row_indices, neighbour_indices = np.nonzero(similarities >= min_similarity)
            weights = similarities[row_indices, neighbour_indices]
            total_weight = np.bincount(row_indices, weights, len(similarities))
            positive_weight = np.bincount(
                row_indices, weights * self.labels[neighbour_indices], len(similarities)
            )
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.vote(_l2_normalize(compute_term_weights(texts) @ self.projection))
        )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each text's term frequencies, normalised per feature type to be length-independent."""
    text_bytes = Ragged.of_bytes(texts)
    text_words = words(texts)
    char_classes = Ragged(
        np.frombuffer(
            text_bytes.values.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
        ),
        text_bytes.offsets,
    )
    word_runs = group_equal_runs(
        text_words.values + text_words.spread(np.arange(len(texts), dtype=np.uint64))
    )
    repeat_flags = [
        word_runs.spread(word_runs.sizes > 1),
        flag_repeated_ngrams(text_words, _REPEAT_WINDOW),
    ]
    repeat_rates = np.column_stack(
        [
            text_words.total(flags) / np.maximum(text_words.sizes, 1)
            for flags in repeat_flags
        ]
    )
    return np.sqrt(
        np.hstack(
            [
                _hashed_term_frequencies(text_words, NUM_WORD_FEATURES),
                _hashed_term_frequencies(
                    compute_shingles(char_classes, 3), NUM_SHAPE_FEATURES
                ),
                repeat_rates,
            ]
        )
    )


def fit_knn_model(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 48,
    neighbours: int = 31,
    max_examples: int = MAX_EXAMPLES,
) -> KnnQualityModel:
    """Fit a model on up to ``max_examples`` of the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Documents are sampled by a hash of their id. Labels with a null id, a null quality or no matching document are
    ignored. Multiple labels for the same id are averaged. If an id has multiple texts, the lexicographic max is used.
    """
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    grouped_texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
    )
    term_weights_udf = make_text_udf(
        docs.sparkSession, _serialize_term_weights, "binary"
    )
    table = (
        grouped_texts.agg(term_weights_udf(F.max("text")).alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(table):
        return KnnQualityModel(
            np.zeros((NUM_FEATURES, 0)), np.zeros((0, 0)), np.zeros(0), neighbours
        )

    term_weights = binary_to_matrix(table["terms"].combine_chunks(), "<f4")
    idf = (
        np.log(
            (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
        ).astype(np.float32)
        + 1
    )
    tfidf = _l2_normalize(term_weights * idf)
    projection = idf[:, None] * np.linalg.eigh(tfidf.T @ tfidf)[1][:, -dimensions:]
    examples = _l2_normalize((term_weights @ projection).astype(np.float64))
    return KnnQualityModel(
        projection.astype(np.float64), examples, table["label"].to_numpy(), neighbours
    )


def predict_quality_score(
    spark: SparkSession, model: KnnQualityModel, text: Column | str = "text"
) -> Column:
    """Return a quality score between 0 and 1 for ``text``, for use in a select or filter. Requires no shuffle.

    - Texts are never truncated. The score depends only on ``text``, so duplicate rows get the same score.
    - Null and empty texts match no example and get the mean label. A model with no examples scores every text 1.
    - All examples tied with the k-th nearest neighbour are included in the vote.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.score(texts), "double"
    )(text)


def _hashed_term_frequencies(terms: Ragged, num_buckets: int) -> np.ndarray:
    """Return each row's relative term frequency per hash bucket. ``num_buckets`` must be a power of two."""
    flat_indices = terms.values.view(np.int64) & (num_buckets - 1)
    flat_indices += terms.spread(np.arange(len(terms)) * num_buckets)
    return (
        np.bincount(flat_indices, minlength=len(terms) * num_buckets).reshape(
            -1, num_buckets
        )
        / np.maximum(terms.sizes, 1)[:, None]
    )


def _serialize_term_weights(texts: pa.Array) -> pa.Array:
    return matrix_to_ragged(compute_term_weights(texts).astype("<f4")).to_binary()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
