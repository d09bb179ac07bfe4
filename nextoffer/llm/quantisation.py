"""Binary codes for multi-index search, using iterative quantisation (Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

ROTATION_BITS = 64
MAX_TABLES = 64
_MIN_CODE_BITS = 128
_RADIUS_DEVIATIONS = 5
_ITERATIONS = 20
_PROBES = 4_000


@dataclass(frozen=True)
class Quantiser:
    """Maps unit vectors to binary codes whose leading bits form the hash table keys.

    With high probability, the codes of neighbours are within Hamming distance ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    bits: int
    radius: int

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of packed 64-bit words."""
        sign_bits = (
            folded(unit_vectors, len(self.centre)) - self.centre
        ) @ self.projection > 0
        padded = np.pad(sign_bits, ((0, 0), (0, -sign_bits.shape[1] % 64)))
        return np.ascontiguousarray(np.packbits(padded, axis=1)).view(np.uint64)

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a row of hash table keys for each vector."""
        return table_keys(self.codes(unit_vectors), self.tables, self.bits)


def table_keys(codes: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """Convert consecutive bit substrings of each code to integer keys, one per table."""
    sign_bits = np.unpackbits(codes.view(np.uint8), axis=1)[:, : tables * bits]
    return sign_bits.reshape(len(codes), tables, bits) @ (1 << np.arange(bits))


def fit_quantiser(
    unit_vectors: np.ndarray, bits: int, cosine: float, target_recall: float
) -> Quantiser:
    """Fit rotations on a sample until recall at similarity ``cosine`` reaches ``target_recall``.

    Recall is estimated on synthetic neighbours at exactly that similarity, the worst case. If
    ``MAX_TABLES`` tables are not enough, keys are shortened, down to one bucket for all vectors.
    """
    rng = np.random.default_rng(0)
    centre = unit_vectors.mean(axis=0)
    # Centring balances the bits, but a centre inside a cluster of neighbours would split it.
    max_centre_norm = max(0.0, 1 - math.sqrt(2 - 2 * cosine))
    centre *= min(1.0, max_centre_norm / max(np.linalg.norm(centre), 1e-12))
    centred = unit_vectors - centre
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :ROTATION_BITS]
    probes, neighbours = _generate_neighbour_pairs(unit_vectors, cosine, rng)

    rotations = []

    def get_projection(num_bits: int) -> np.ndarray:
        while len(rotations) * principal_axes.shape[1] < num_bits:
            rotations.append(
                principal_axes @ learn_rotation(centred @ principal_axes, rng)
            )
        return np.hstack(rotations)[:, :num_bits]

    def bit_mismatches(projection: np.ndarray) -> np.ndarray:
        return ((probes - centre) @ projection > 0) != (
            (neighbours - centre) @ projection > 0
        )

    def build_quantiser(tables: int, key_bits: int) -> Quantiser:
        projection = get_projection(max(tables * key_bits, _MIN_CODE_BITS))
        distances = bit_mismatches(projection).sum(axis=1)
        radius = max(
            distances.max(), distances.mean() + _RADIUS_DEVIATIONS * distances.std()
        )
        return Quantiser(centre, projection, tables, key_bits, math.ceil(radius))

    for key_bits in range(bits, 0, -1):
        has_collision = np.zeros(len(probes), bool)
        for tables in range(1, MAX_TABLES + 1):
            has_collision |= ~bit_mismatches(
                get_projection(tables * key_bits)[:, -key_bits:]
            ).any(axis=1)
            if has_collision.mean() >= target_recall:
                return build_quantiser(tables, key_bits)
    return build_quantiser(1, 0)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises binary quantisation error, from a random initialisation."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        binary_codes = np.where(points @ rotation > 0, 1.0, -1.0)
        # Light regularisation keeps the initial rotation in directions the sample does not span.
        u, _, vt = np.linalg.svd(points.T @ binary_codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def folded(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Resize vectors to ``dim`` components by zero-padding, or by wrapping around and summing."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dim)))
    return padded.reshape(len(vectors), -1, dim).sum(axis=1)


def _generate_neighbour_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled vectors and a synthetic neighbour for each at similarity ``cosine``.

    Each vector is rotated towards another sample, so the offsets follow the data distribution.
    """
    probes, targets = unit_vectors[rng.integers(len(unit_vectors), size=(2, _PROBES))]
    targets = targets + 1e-6 * rng.standard_normal(targets.shape)
    orthogonal = targets - probes * (targets * probes).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return probes, cosine * probes + math.sqrt(1 - cosine**2) * orthogonal
