"""Random-hyperplane LSH (Charikar, 2002): vectors with high cosine similarity share most signature bits."""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from talekin.functions.arrays import slice_by_cost

SIGNATURE_BITS = 512
# Length of the signature prefix used as a cheap prefilter to reject most pairs.
LEADING_BITS = 128
# Signatures with at least this many prefix matches skip the full comparison, which is not worth its cost.
LARGE_BUCKET_THRESHOLD = 256
# Number of pairs compared per batch, so that memory does not grow quadratically with bucket size.
PAIR_BATCH_SIZE = 1 << 17

# Probability of missing a pair exactly at the threshold. It is lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-3
# Bands are sized so that a vector collides with about BUCKET_MATES unrelated vectors per band, assuming
# unrelated texts agree on each bit with probability UNRELATED_AGREEMENT.
BUCKET_MATES, UNRELATED_AGREEMENT = 512, 0.6
MIN_BAND_BITS = 4


@lru_cache(maxsize=1)
def _generate_hyperplanes(dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((dimensions, count))


@dataclass(frozen=True)
class CosineLSH:
    """Banded LSH for finding pairs with cosine similarity of at least `threshold` among `points` vectors."""

    threshold: float
    points: int

    @property
    def flip_chance(self) -> float:
        return math.acos(self.threshold) / math.pi

    @property
    def band_bits(self) -> int:
        return max(
            MIN_BAND_BITS,
            math.ceil(
                math.log(BUCKET_MATES / max(self.points, 1), UNRELATED_AGREEMENT)
            ),
        )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (1 - self.flip_chance) ** self.band_bits
        return (
            math.ceil(math.log(FALSE_NEGATIVE_RATE, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's signature as 64-bit words and its bucket id per band. Bucket ids are unique across bands."""
        band_bits, num_bands = self.band_bits, self.bands
        sign_bits = (
            vectors
            @ _generate_hyperplanes(
                vectors.shape[1], SIGNATURE_BITS + num_bands * band_bits
            )
            > 0
        )
        signatures = np.packbits(sign_bits[:, :SIGNATURE_BITS], axis=1).view(np.int64)
        buckets = sign_bits[:, SIGNATURE_BITS:].reshape(
            len(vectors), num_bands, band_bits
        ) @ (1 << np.arange(band_bits))
        return signatures, buckets + (np.arange(num_bands) << band_bits)

    def band_of(self, bucket: int) -> int:
        return bucket >> self.band_bits

    def count_plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each left signature, return an upper bound on the number of candidate matches in `right` by Hamming distance."""
        left, right = (
            np.ascontiguousarray(side.T).view(np.uint64) for side in (left, right)
        )
        counts = np.zeros(left.shape[1], np.int64)
        for chunk in slice_by_cost(
            np.full(len(counts), right.shape[1]), PAIR_BATCH_SIZE
        ):
            counts[chunk] = self._count_plausible(left[:, chunk], right)
        return counts

    def _count_plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distances = sum(
            np.bitwise_count(left[word, :, None] ^ right[word])
            for word in range(LEADING_BITS // 64)
        )
        is_prefix_match = distances <= self._most_flips(LEADING_BITS)
        prefix_counts = is_prefix_match.sum(axis=1, dtype=np.int32)
        skip_full_check = prefix_counts >= LARGE_BUCKET_THRESHOLD
        is_prefix_match[skip_full_check] = False
        left_indices, right_indices = np.divmod(
            np.flatnonzero(is_prefix_match), is_prefix_match.shape[1]
        )
        distances = np.bitwise_count(
            left[:, left_indices] ^ right[:, right_indices]
        ).sum(axis=0)
        verified_counts = np.bincount(
            left_indices[distances <= self._most_flips(SIGNATURE_BITS)],
            minlength=len(is_prefix_match),
        )
        return np.where(skip_full_check, prefix_counts, verified_counts)

    def _most_flips(self, num_bits: int) -> int:
        """Return the Hamming distance cutoff: five standard deviations above the mean for a pair at the threshold."""
        return math.ceil(
            num_bits * self.flip_chance
            + 5 * math.sqrt(num_bits * self.flip_chance * (1 - self.flip_chance))
        )
