"""MinHash signatures over word shingles, with a sequential Bayesian test for comparing them.

The test follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012): it is used only to prune candidate
pairs. The remaining pairs are verified against their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.arrays import ngram_hashes, run_starts, mix64, word_tokens
from fleetgauge.settings import SEED

_SHINGLE_BATCH_SIZE = 256
_LOOKUP_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A pair exactly at ``threshold`` shares no band with probability at most ``miss_probability``. A pair
    is pruned only when its posterior probability of reaching the threshold is below that same value.
    The false negative rate is far lower for more similar pairs.
    """

    threshold: float = 0.8  # minimum Jaccard similarity of the shingle sets
    shingle_words: int = 5
    miss_probability: float = 1e-6
    hashes: int = 256  # signature length
    batch: int = 32  # hashes compared between posterior checks
    seed: int = SEED

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.hashes % self.batch == 0
        ):
            raise ValueError(
                "threshold and miss probability lie in 0..1, and batches divide the signature"
            )
        if self._miss_of_banding(rows=1) > self.miss_probability:
            raise ValueError(
                f"{self.hashes} hashes are too few for this threshold and miss probability"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``miss_probability``, which minimises false positives."""
        return max(
            rows
            for rows in range(1, self.hashes + 1)
            if self._miss_of_banding(rows) <= self.miss_probability
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching hashes needed to avoid pruning after each batch.

        With a uniform prior, m matches in n hashes give the posterior Beta(m + 1, n - m + 1). Its
        mass above t is the probability of at most m successes in n + 1 trials of probability t.
        """
        bounds = []
        for num_compared in range(self.batch, self.hashes + 1, self.batch):
            trials, p = num_compared + 1, self.threshold
            pmf = [
                math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
                for m in range(num_compared)
            ]
            bounds.append(int(np.searchsorted(np.cumsum(pmf), self.miss_probability)))
        return bounds

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words forms a single shingle. A text with no words has none.
        """
        words = word_tokens(pc.ascii_lower(texts))
        shingles = ngram_hashes(words.codes, self.shingle_words)
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= self.shingle_words:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                yield doc_shingles[run_starts(doc_shingles)]
            else:
                yield ngram_hashes(words.codes[start:end], max(end - start, 1))

    def sketch(self, shingles: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return a shingle set's signature (one byte per hash) and its LSH bucket for each band.

        Different hashes collide in that byte with probability 1/256, which can only reduce pruning.
        """
        minima = np.full(self.hashes, 2**32 - 1, np.uint32)
        values = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                (values[start : start + _SHINGLE_BATCH_SIZE] * self._multipliers).min(
                    axis=0
                ),
                out=minima,
            )
        mixed = mix64(minima + (np.arange(self.hashes, dtype=np.uint64) << 32))
        bands = mixed[: self.hashes - self.hashes % self.band_rows].reshape(
            -1, self.band_rows
        )
        return mixed.astype(np.uint8).tobytes(), bands.sum(axis=1).view(np.int64)

    def survivors(
        self, signatures: np.ndarray, query_row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Compare signatures with ``query_row`` batch by batch and return the candidate rows not pruned."""
        matches = np.zeros(len(candidates), np.int64)
        for step, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch = signatures[:, step * self.batch : (step + 1) * self.batch]
            matches += (batch[candidates] == batch[query_row]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def are_similar(
        self, query: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Check which candidate sets meet the Jaccard threshold with ``query``, using exact integer arithmetic."""
        sizes = np.array([len(candidate) for candidate in candidates])
        overlap_sizes = np.empty(len(candidates), np.int64)
        chunk_size = max(_LOOKUP_BATCH_SIZE // int(sizes.max()), 1)
        for start in range(0, len(candidates), chunk_size):
            chunk = slice(start, start + chunk_size)
            shingles = np.concatenate(candidates[chunk])
            is_shared = (
                query[np.minimum(np.searchsorted(query, shingles), len(query) - 1)]
                == shingles
            )
            overlap_sizes[chunk] = np.add.reduceat(
                is_shared, np.cumsum(sizes[chunk]) - sizes[chunk], dtype=np.int64
            )
        union_sizes = len(query) + sizes - overlap_sizes
        return (
            overlap_sizes * self._exact_threshold.denominator
            >= union_sizes * self._exact_threshold.numerator
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per hash function, each defining a permutation of the 32-bit integers."""
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.hashes, dtype=np.uint32
            )
            | 1
        )

    def _miss_of_banding(self, rows: int) -> float:
        return (1 - self.threshold**rows) ** (self.hashes // rows)
