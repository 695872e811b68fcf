"""Document-level word shingles and MinHash signatures."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, substring, transform, xxhash64
from xxhash import xxh3_128_digest

from flightlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    distinct_per_segment,
    lengths_to_offsets,
)
from flightlens.llm.tasks import map_values
from flightlens.llm.words import GOLDEN_GAMMA, Words, mix64, window_hashes

_BYTES_PER_MINHASH = 4


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter
    text forms a single shingle. Two sets match when their Jaccard similarity is at least ``min_percent`` percent.
    Signatures use enough bands of ``band_rows`` hashes to keep the false negative rate at that threshold at or below
    ``miss_rate``.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.min_percent < 100:
            raise ValueError("min_percent must lie between 0 and 100.")

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.min_percent / 100) ** self.band_rows))
        )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Required number of matching hashes. A pair at the threshold has fewer with probability <= ``miss_rate``."""
        n, p = self.n_hashes, self.min_percent / 100
        log_probs = (
            math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            for k in range(n + 1)
        )
        return sum(
            cdf <= self.miss_rate for cdf in accumulate(map(math.exp, log_probs))
        )

    def alike(self, n_shared, size, other_size):
        """Check the Jaccard threshold from set sizes using exact arithmetic. Accepts columns or NumPy arrays."""
        return 100 * n_shared >= self.min_percent * (size + other_size - n_shared)

    def shingles(self, spark: SparkSession, text: Column) -> Column:
        """Return the shingle set of ``text`` as an array of 64-bit hashes."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            shingles, offsets = self._sets(texts)
            return to_list_array(shingles.view(np.int64), offsets)

        return map_values(spark, compute_shingles, text, "array<bigint>")

    def sketch(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the shingle count, a 128-bit ``fingerprint`` of the full set, and its ``signature``."""
        return map_values(
            spark,
            self._sketches,
            text,
            "struct<n_shingles:bigint,fingerprint:binary,signature:binary>",
        )

    def buckets(self, signature: Column) -> Column:
        """Return one LSH bucket hash per band of ``signature``."""
        width = self.band_rows * _BYTES_PER_MINHASH
        bands = sequence(lit(0), lit(self.n_bands - 1))
        return transform(
            bands,
            lambda band: xxhash64(band, substring(signature, band * width + 1, width)),
        )

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures have enough matching hashes to justify comparing their full shingle sets."""
        positions = sequence(
            lit(1), lit(self.n_hashes * _BYTES_PER_MINHASH), lit(_BYTES_PER_MINHASH)
        )
        matches = F.filter(
            positions,
            lambda i: substring(left, i, _BYTES_PER_MINHASH)
            == substring(right, i, _BYTES_PER_MINHASH),
        )
        return F.size(matches) >= self.min_agreement

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        n_windows = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        shingles = window_hashes(
            words.hashes(), words.offsets, self.shingle_words, n_windows
        )
        return distinct_per_segment(shingles, lengths_to_offsets(n_windows))

    def _sketches(self, texts: pa.Array) -> pa.Array:
        """Compute MinHash sketches using the universal hash family ``(a * x + b) mod 2^64 >> 32`` with odd ``a``."""
        shingles, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        non_empty = np.flatnonzero(sizes)
        starts = offsets[non_empty]
        hashed = np.empty_like(shingles)
        min_hashes = np.zeros((len(texts), self.n_hashes), "<u4")
        coefficients = mix64(
            np.arange(1, 2 * self.n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(-1, 2)
        for hash_index, (a, b) in enumerate(coefficients):
            np.multiply(shingles, a | 1, out=hashed)
            hashed += b
            min_hashes[non_empty, hash_index] = (
                np.minimum.reduceat(hashed, starts) >> 32
            )
        fingerprints = [
            xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        signatures = to_binary_array(
            min_hashes.ravel(), np.arange(len(texts) + 1) * self.n_hashes
        )
        return pa.StructArray.from_arrays(
            [sizes, fingerprints, signatures],
            ["n_shingles", "fingerprint", "signature"],
        )
