"""Small models over sparse rows, each fitted to a bounded sample and then sent to every task."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetgauge.llm.arrays import run_starts, text_bytes

# A sparse row is stored as a binary value made of these entries.
ENTRY_DTYPE = np.dtype([("feature", "<u4"), ("value", "<f2")])

# Number of feature hashing buckets, each with one weight.
NUM_WEIGHTS = 2**17

# Rows processed per batch during fitting, to keep intermediate arrays small.
ROW_BATCH_SIZE = 256


class SparseRows(NamedTuple):
    """A sparse matrix of ``count`` rows in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def unpack(cls, column: pa.Array | pa.ChunkedArray) -> "SparseRows":
        """Deserialise rows written by :meth:`pack`."""
        data, offsets = text_bytes(column)
        entries = data.view(ENTRY_DTYPE)
        rows = np.repeat(
            np.arange(len(column)), np.diff(offsets) // ENTRY_DTYPE.itemsize
        )
        return cls(
            len(column),
            rows,
            entries["feature"].astype(np.int64),
            entries["value"].astype(np.float64),
        )

    @classmethod
    def in_parts(cls, column: pa.Array | pa.ChunkedArray) -> Iterator["SparseRows"]:
        """Deserialise rows in batches of ``ROW_BATCH_SIZE``."""
        return (
            cls.unpack(column.slice(offset, ROW_BATCH_SIZE))
            for offset in range(0, len(column), ROW_BATCH_SIZE)
        )

    def pack(self) -> pa.Array:
        """Serialise each row to one binary value."""
        entries = np.empty(len(self.rows), ENTRY_DTYPE)
        entries["feature"], entries["value"] = self.features, self.values
        offsets = (
            np.searchsorted(self.rows, np.arange(self.count + 1)) * ENTRY_DTYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(entries.tobytes()),
        ]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers)


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression over hashed features."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        batches: Iterable[SparseRows],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        penalty: float,
    ) -> "LinearModel":
        """Minimise the log loss, weighted by ``sample_weights``, plus an L2 penalty."""
        compact_batches = [
            SparseRows(
                count,
                rows.astype(np.int32),
                (features % NUM_WEIGHTS).astype(np.int32),
                values.astype(np.float32),
            )
            for count, rows, features, values in batches
        ]

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss = penalty * (params @ params) / 2
            gradient = penalty * params
            batch_slice = slice(0)
            for count, rows, features, values in compact_batches:
                batch_slice = slice(batch_slice.stop, batch_slice.stop + count)
                log_odds = (
                    np.bincount(rows, params.take(features) * values, count)
                    + params[-1]
                )
                errors = sample_weights[batch_slice] * (
                    probability(log_odds) - labels[batch_slice]
                )
                loss += sample_weights[batch_slice] @ (
                    np.logaddexp(0, log_odds) - labels[batch_slice] * log_odds
                )
                np.add.at(gradient, features, errors.take(rows) * values)
                gradient[-1] += errors.sum()
            return loss, gradient

        fitted_params = _minimise_lbfgs(loss_and_gradient, np.zeros(NUM_WEIGHTS + 1))
        return cls(fitted_params[:-1], float(fitted_params[-1]))

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return each row's log odds of the positive class."""
        return (
            np.bincount(
                rows.rows,
                self.weights[rows.features % NUM_WEIGHTS] * rows.values,
                rows.count,
            )
            + self.intercept
        )

    def calibrated(
        self, batches: Iterable[SparseRows], labels: np.ndarray
    ) -> "LinearModel":
        """Return a copy of the model calibrated on held-out rows with Platt scaling.

        The fit is regularised towards the identity, so fewer rows give a smaller adjustment.
        """
        inputs = np.column_stack(
            [np.concatenate([[], *map(self.log_odds, batches)]), np.ones(len(labels))]
        )
        identity_params = np.array([1.0, 0.0])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = inputs @ params
            delta = params - identity_params
            loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum() + delta @ delta
            return loss, (probability(log_odds) - labels) @ inputs + 2 * delta

        slope, shift = _minimise_lbfgs(loss_and_gradient, identity_params)
        return replace(
            self, weights=slope * self.weights, intercept=slope * self.intercept + shift
        )


@dataclass(frozen=True)
class TelltaleTerms:
    """A keyword classifier over rows whose values are square roots of relative term frequencies.

    Any one of the ``terms`` flags a text, regardless of its length. The ``hints`` are less precise and also
    occur in negative texts, so they count only if their combined relative frequency reaches ``least_share``.
    """

    terms: np.ndarray
    hints: np.ndarray
    least_share: float

    @classmethod
    def fit(
        cls,
        packed: pa.ChunkedArray,
        labels: np.ndarray,
        min_precision: float = 0.9,
        hint_precision: float = 0.7,
    ) -> "TelltaleTerms":
        """Greedily select significant, high-precision terms that cover a new positive row, most frequent first.

        Every term that meets looser precision and significance thresholds is a hint. ``least_share`` is
        the 5th percentile of the combined hint frequency among positive rows that contain any hint.
        """
        features = np.sort(text_bytes(packed)[0].view(ENTRY_DTYPE)["feature"])
        starts = run_starts(features)
        vocabulary = features[starts]
        doc_freqs = np.diff(starts, append=len(features))
        positives = SparseRows.unpack(packed.filter(labels.astype(bool)))
        positive_terms, hits = np.unique(positives.features, return_counts=True)

        support = doc_freqs[np.searchsorted(vocabulary, positive_terms)]
        hit_rate = hits.sum() / max(len(features), 1)
        n_tests = len(doc_freqs) - np.searchsorted(np.sort(doc_freqs), hits)
        candidates = np.flatnonzero(
            (hits >= min_precision * support) & (n_tests * hit_rate**hits < 0.1)
        )
        hints = positive_terms[
            (hits >= hint_precision * support)
            & (n_tests * _chernoff_bound(hits, support, hit_rate) < 1)
        ]

        uncovered = np.ones(positives.count, bool)
        terms = []
        for term in positive_terms[
            candidates[np.argsort(-hits[candidates], kind="stable")]
        ]:
            matching_rows = positives.rows[positives.features == term]
            if uncovered[matching_rows].any():
                uncovered[matching_rows] = False
                terms.append(term)
        shares = _term_share(hints, positives)
        return cls(
            np.array(terms, np.int64),
            hints,
            np.quantile(shares[shares > 0], 0.05) if shares.any() else 1.0,
        )

    def are_in(self, rows: SparseRows) -> np.ndarray:
        """Return whether each row contains any of the terms or reaches the hint frequency threshold."""
        return (_term_share(self.terms, rows) > 0) | (
            _term_share(self.hints, rows) >= self.least_share
        )


def _term_share(terms: np.ndarray, rows: SparseRows) -> np.ndarray:
    is_match = np.isin(rows.features, terms)
    return np.bincount(rows.rows[is_match], rows.values[is_match] ** 2, rows.count)


def _chernoff_bound(hits: np.ndarray, trials: np.ndarray, rate: float) -> np.ndarray:
    """Return the Chernoff bound on ``P(X >= hits)`` for ``X ~ Binomial(trials, rate)``."""
    misses = trials - hits
    log_bound = hits * np.log(rate * trials / hits)
    log_bound += misses * np.log(
        np.maximum((1 - rate) * trials, 1) / np.maximum(misses, 1)
    )
    return np.exp(np.where(hits > rate * trials, log_bound, 0))


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history = deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        if -(gradient @ direction) <= 1e-5 * max(loss, 1):
            break
        while (trial := loss_and_gradient(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
