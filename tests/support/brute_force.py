"""Brute-force reference implementations of the library's statistics, using lists and dense arrays."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def deduplicate_traces(traces):
    return sorted(
        {trace["trace_id"]: trace for trace in traces}.values(),
        key=lambda trace: trace["trace_id"],
    )


def labelled(traces):
    return [
        trace
        for trace in deduplicate_traces(traces)
        if trace["status"] == "ok" and trace["is_hallucination"] is not None
    ]


def baseline_mask(rows):
    days = sorted({row["ts"].date() for row in rows})
    baseline_days = set(days[: max(2, 2 * len(days) // 5)])
    return np.array([row["ts"].date() in baseline_days for row in rows])


def term_counts(text):
    words = re.findall(r"\w{2,}", (text or "").lower())
    return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])


def tfidf_matrix(texts, is_baseline):
    """Return the L2-normalised TF-IDF matrix and vocabulary of all texts, with IDF fitted on the baseline."""
    counts = [term_counts(text) for text in texts]
    terms = sorted(set().union(*counts))
    matrix = np.array(
        [[doc_counts[term] for term in terms] for doc_counts in counts], dtype=float
    )
    matrix *= 1 + np.log(
        (1 + is_baseline.sum()) / (1 + (matrix[is_baseline] > 0).sum(axis=0))
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1), terms


def text_scores(texts, is_baseline, zero_threshold=1e-6):
    matrix, _ = tfidf_matrix(texts, is_baseline)
    top_component = np.abs(
        np.linalg.svd(matrix[is_baseline], full_matrices=False).Vh[0]
    )
    scores = np.array([math.fsum(row * top_component) for row in matrix])
    return np.where(scores < zero_threshold, 0.0, scores)


def decile_shares(baseline):
    """Return a function that computes the proportion of values in each baseline decile bin, floored at 1e-6."""
    edges = np.interp(
        np.arange(1, 10) * (len(baseline) - 1) / 10,
        np.arange(len(baseline)),
        np.sort(baseline),
    )
    return lambda values: np.maximum(
        np.bincount((values[:, None] >= edges).sum(axis=1), minlength=10) / len(values),
        1e-6,
    )


def drift_timeline(rows, values):
    """Return one (date, n, mean, PSI, KL divergence, alert, watch) tuple per day."""
    values = np.asarray(values)
    baseline = np.sort(values[baseline_mask(rows)])
    bin_shares = decile_shares(baseline)
    days = np.array([row["ts"].date() for row in rows])
    timeline = []
    for day in sorted(set(days)):
        day_values = values[days == day]
        log_ratios = np.log(bin_shares(day_values) / bin_shares(baseline))
        psi = float((bin_shares(day_values) - bin_shares(baseline)) @ log_ratios)
        kl = float(bin_shares(day_values) @ log_ratios)
        timeline.append(
            (
                day,
                len(day_values),
                float(day_values.mean()),
                psi,
                kl,
                psi >= 0.25,
                0.1 <= psi < 0.25,
            )
        )
    return timeline


def features(trace, hedge_terms):
    prompt_words = (trace["prompt"] or "").split()
    response_words = (trace["response"] or "").split()
    jaccard = len(set(prompt_words) & set(response_words)) / (
        len({*prompt_words, *response_words}) or 1
    )
    log_token_counts = [
        math.log(1 + max(trace[column] or 0, 0))
        for column in ("completion_tokens", "prompt_tokens")
    ]
    return [
        jaccard,
        sum(map(response_words.count, hedge_terms)),
        len(response_words),
        *log_token_counts,
        max(trace["n_tool_calls"] or 0, 0),
    ]


def build_features_and_labels(traces, hedge_terms):
    """Return the feature matrix and label vector for labelled traces."""
    labels = np.array([trace["is_hallucination"] for trace in traces])
    return np.array([features(trace, hedge_terms) for trace in traces]), labels


class ReferenceLogisticRegression:
    """Class-balanced L2 logistic regression on standardised inputs, fitted iteratively with a fixed Hessian bound."""

    def __init__(self, inputs, labels):
        self.means = inputs.mean(axis=0)
        self.deviations = np.where(np.ptp(inputs, axis=0), inputs.std(axis=0), 0)
        design_matrix = self._design(inputs)
        sample_weights = len(labels) / (
            2 * np.where(labels, labels.sum(), (~labels).sum())
        )
        penalty = np.append(np.ones(inputs.shape[1]), 0)
        inv_hessian_bound = np.linalg.inv(
            design_matrix.T * sample_weights @ design_matrix / 4 + np.diag(penalty)
        )
        self.coefficients = np.zeros(len(penalty))
        gradient = np.ones(1)
        while np.abs(gradient).max() > 1e-10:
            gradient = (
                design_matrix.T
                @ (sample_weights * (self.probabilities(inputs) - labels))
                + penalty * self.coefficients
            )
            self.coefficients -= inv_hessian_bound @ gradient

    def probabilities(self, inputs):
        return np.exp(-np.logaddexp(0, -self._design(inputs) @ self.coefficients))

    def _design(self, inputs):
        scaled = (inputs - self.means) / np.where(
            self.deviations, self.deviations, np.inf
        )
        return np.column_stack([scaled, np.ones(len(inputs))])


def roc_auc(scores, labels):
    pairwise_diffs = scores[labels][:, None] - scores[~labels]
    return float(np.mean((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2))


def average_precision(scores, labels):
    return float(np.mean([labels[scores >= score].mean() for score in scores[labels]]))


def f1_at_threshold(threshold, scores, labels):
    predictions = scores >= threshold
    return 2 * (predictions & labels).sum() / (predictions.sum() + labels.sum())
