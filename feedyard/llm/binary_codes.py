"""Binary codes learned by iterative quantisation (ITQ; Gong and Lazebnik, CVPR 2011) for multi-index hashing.

Unit vectors are centred, projected onto their principal components and rotated to lie close to the vertices of a
hypercube; the sign bits form the code. Codes from several randomly initialised rotations are concatenated, then split
into substrings that each serve as the key of one hash table (Norouzi, Punjani and Fleet, CVPR 2012).
"""

import math
from dataclasses import dataclass

import numpy as np

PCA_COMPONENTS = 64
ITQ_ITERATIONS = 30

# Replicating a vector to one more hash table costs about as much as this many comparisons within the table.
_COMPARISONS_PER_COPY = 256
_KEY_BITS = range(6, 49)
_NUM_PROBE_PAIRS = 2000

# Fitting fails if the target recall is not reached with this multiple of the estimated number of tables.
MAX_TABLE_FACTOR = 16
_TABLE_TRIALS = 30

# Cap the centre's norm: fully centring a corpus of nearly identical vectors would leave only noise to encode.
_MAX_CENTRE_NORM = 0.8


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index hash over binary codes.

    Two vectors are a candidate pair if they share a key in any table and their Hamming distance is at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre) @ self.projection > 0

    def unpack(self, codes: np.ndarray) -> np.ndarray:
        return np.unpackbits(codes, axis=1, count=self.projection.shape[1])

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return each code's key in each hash table."""
        num_tables = bits.shape[1] // self.key_bits
        return bits.reshape(len(bits), num_tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, without overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_itq_rotation(
    points: np.ndarray, rng: np.random.Generator, num_iterations: int = ITQ_ITERATIONS
) -> np.ndarray:
    """Fit an ITQ rotation from a random start by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(num_iterations):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def fit_hamming_index(
    sample: np.ndarray, num_vectors: int, cosine: float, target_recall: float
) -> HammingIndex:
    """Fit an index for ``num_vectors`` vectors on a ``sample`` of unit vectors.

    A quarter of the sample is held out, since recall measured on the training vectors would be optimistic. Held-out
    vectors are paired with synthetic neighbours at exactly the given ``cosine`` similarity. The bit mismatch rate of
    these pairs determines the cheapest key length, and tables are added until recall reaches ``target_recall``.
    """
    rng = np.random.default_rng(0)
    held_out, sample = np.split(rng.permutation(sample), [len(sample) // 4])
    centre = sample.mean(axis=0)
    centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -PCA_COMPONENTS:]
    points = centred @ components
    anchors, neighbours = _generate_pairs_at_cosine(
        held_out if len(held_out) else sample, cosine, rng
    )

    def get_bit_mismatches(projection: np.ndarray) -> np.ndarray:
        return ((anchors - centre) @ projection > 0) != (
            (neighbours - centre) @ projection > 0
        )

    projection = components @ fit_itq_rotation(points, rng)
    bit_match_rate = np.clip(1 - get_bit_mismatches(projection).mean(), 0.5, 0.99)

    def estimate_num_tables(bits: int) -> int:
        return math.ceil(
            math.log(1 - target_recall) / math.log1p(-(bit_match_rate**bits))
        )

    key_bits = min(
        _KEY_BITS,
        key=lambda bits: estimate_num_tables(bits)
        * (_COMPARISONS_PER_COPY + num_vectors / 2**bits),
    )
    estimated_tables = estimate_num_tables(key_bits)
    for num_tables in np.unique(
        np.geomspace(
            estimated_tables, MAX_TABLE_FACTOR * estimated_tables, _TABLE_TRIALS
        )
        .round()
        .astype(int)
    ):
        while projection.shape[1] < num_tables * key_bits:
            # Learned rotations can coincide in low dimensions, so tables beyond the estimate use random rotations.
            num_iterations = ITQ_ITERATIONS if num_tables == estimated_tables else 0
            projection = np.hstack(
                [projection, components @ fit_itq_rotation(points, rng, num_iterations)]
            )
        mismatches = get_bit_mismatches(projection[:, : num_tables * key_bits])
        if (
            recall := 1
            - mismatches.reshape(len(mismatches), num_tables, key_bits)
            .any(axis=2)
            .all(axis=1)
            .mean()
        ) >= target_recall:
            break
    else:
        raise ValueError(
            f"{num_tables} tables retrieve only {recall:.4f} of the pairs; ask for a lower recall"
        )
    distances = mismatches.sum(axis=1)
    return HammingIndex(
        centre,
        projection[:, : mismatches.shape[1]],
        key_bits,
        math.ceil(distances.max() + distances.std()),
    )


def _generate_pairs_at_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample anchor vectors and rotate each towards a noisy random sample to get a pair with similarity ``cosine``."""
    anchors, targets = rng.choice(sample, (2, _NUM_PROBE_PAIRS))
    orthogonal = targets + rng.standard_normal(anchors.shape) / math.sqrt(
        anchors.shape[1]
    )
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
