"""Class-balanced logistic regression with an L2 penalty, for a small number of features.

With few features, Newton's method reaches full precision in under ten iterations, where a quasi-Newton
solver takes dozens. Each iteration is a single aggregation, shared by all models being fitted.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetgauge.functions.literals import double_array
from fleetgauge.sources.scratch import cached

MAX_PASSES = 100

# Convergence is quadratic, so the remaining error is roughly the square of the final step size.
STEP_TOLERANCE = 1e-5


def sigmoid(margin: Column) -> Column:
    """Convert a linear margin to a probability."""
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose coefficients apply to features standardised by ``means`` and ``deviations``.

    A feature that was constant in training has a standard deviation of 0 and is standardised to 0.
    """

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def unscaled(self) -> tuple[float, dict[str, float]]:
        """Return the intercept and weights that give the same margin on the raw features."""
        weights = np.multiply(self.coefficients, _reciprocal_or_zero(self.deviations))
        return float(self.intercept - weights @ self.means), dict(
            zip(self.features, weights.tolist())
        )

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the raw feature columns."""
        return sigmoid(linear_margin(*self.unscaled()))


def linear_margin(intercept: float, weights: Mapping[str, float]) -> Column:
    """Return the intercept plus the weighted sum of the columns named in ``weights``."""
    return F.expr(
        " + ".join(
            [
                f"{intercept!r}D",
                *(f"{weight!r}D * {name}" for name, weight in weights.items()),
            ]
        )
    )


def fit_logistic(examples: DataFrame, features: Sequence[str]) -> LogisticModel | None:
    """Fit a model on the feature columns and a boolean ``label``. Return None unless both classes occur.

    Minimises the log loss, each row weighted ``n / (2 * class size)``, plus half the squared
    coefficients of the standardised features. The intercept is not penalised.
    """
    with cached(examples.select(F.lit(0).alias("key"), "label", *features)) as train_df:
        return fit_logistic_per_key(train_df, features, "key").get(0)


def fit_logistic_per_key(
    examples: DataFrame, features: Sequence[str], key: str
) -> dict[Hashable, LogisticModel]:
    """Fit one model per value of a low-cardinality ``key``, as in :func:`fit_logistic`.

    Keys without both classes are skipped. Every iteration scans ``examples``, so it should be
    cheap to compute from a cached DataFrame.
    """
    rows = examples.selectExpr(
        f"{key} as key", "label", *(f"double({name}) as {name}" for name in features)
    )
    states = {
        row.key: _FitState(row)
        for row in _collect_feature_stats(rows, features)
        if 0 < row.positives < row.n
    }
    for _ in range(MAX_PASSES):
        unconverged = {
            group: state for group, state in states.items() if not state.converged
        }
        if not unconverged:
            return {group: state.model(features) for group, state in states.items()}
        for aggregates in _loss_derivatives(rows, features, unconverged):
            unconverged[aggregates.key].advance(aggregates)
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )


class _FitState:
    """Optimiser state for one model. ``point`` holds the intercept followed by the coefficients."""

    def __init__(self, description: Row):
        self.means = np.array(description.means)
        self.deviations = np.array(description.deviations)
        class_sizes = np.array(
            [description.n - description.positives, description.positives]
        )
        self.class_weights = description.n / (2 * class_sizes)
        self.point = np.zeros(len(self.means) + 1)
        self.converged = False
        self._best_point = self.point
        self._best_loss = np.inf

    def advance(self, aggregates: Row) -> None:
        """Take a Newton step using the derivatives at ``point``, or halve the last step if the loss increased."""
        num_params = len(self.point)
        penalty = np.diag([0.0] + [1.0] * (num_params - 1))
        loss = aggregates.loss + self.point @ penalty @ self.point / 2
        if loss > self._best_loss * (1 + 1e-9):
            self.point = (self.point + self._best_point) / 2
            return
        hessian_upper = np.zeros((num_params, num_params))
        hessian_upper[np.triu_indices(num_params)] = aggregates.hessian
        step = np.linalg.solve(
            hessian_upper + np.triu(hessian_upper, 1).T + penalty,
            aggregates.gradient + penalty @ self.point,
        )
        self._best_point, self._best_loss = self.point, loss
        self.point = self.point - step
        self.converged = np.abs(step).max() < STEP_TOLERANCE

    def constants(self) -> Column:
        """Return the feature scaling, class weights and current parameters as a literal struct."""
        return F.struct(
            double_array(self.means).alias("means"),
            double_array(_reciprocal_or_zero(self.deviations)).alias("scales"),
            double_array(self.class_weights).alias("class_weights"),
            double_array(self.point).alias("point"),
        )

    def model(self, features: Sequence[str]) -> LogisticModel:
        intercept, *coefficients = self.point.tolist()
        means = tuple(self.means.tolist())
        deviations = tuple(self.deviations.tolist())
        return LogisticModel(
            tuple(features), means, deviations, tuple(coefficients), intercept
        )


def _reciprocal_or_zero(deviations: Sequence[float]) -> np.ndarray:
    return np.array([1 / deviation if deviation else 0.0 for deviation in deviations])


def _collect_feature_stats(rows: DataFrame, features: Sequence[str]) -> list[Row]:
    means_sql = ", ".join(f"avg({name})" for name in features)
    stddevs_sql = ", ".join(
        f"if(min({name}) = max({name}), 0D, stddev_pop({name}))" for name in features
    )
    stats_df = rows.groupBy("key").agg(
        F.expr("count(*) as n"),
        F.expr("count_if(label) as positives"),
        F.expr(f"array({means_sql}) as means"),
        F.expr(f"array({stddevs_sql}) as deviations"),
    )
    return stats_df.collect()


def _loss_derivatives(
    rows: DataFrame, features: Sequence[str], states: Mapping[Hashable, _FitState]
) -> list[Row]:
    """Compute each model's weighted log loss, gradient and Hessian upper triangle at its current parameters."""
    constants = F.create_map(
        *(
            col
            for key, state in states.items()
            for col in (F.lit(key), state.constants())
        )
    )
    input_exprs = [
        "1D",
        *(
            f"({name} - fit.means[{i}]) * fit.scales[{i}]"
            for i, name in enumerate(features)
        ),
    ]
    indices = range(len(input_exprs))
    gradient_sql = ", ".join(f"sum(slope * x{i})" for i in indices)
    hessian_sql = ", ".join(
        f"sum(curvature * x{i} * x{j})" for i in indices for j in indices[i:]
    )
    return (
        rows.withColumn("fit", F.try_element_at(constants, "key"))
        .filter("fit is not null")
        .selectExpr(
            "key",
            "int(label) as y",
            "fit.class_weights[int(label)] as weight",
            *(f"{expr} as x{i}" for i, expr in enumerate(input_exprs)),
            " + ".join(f"fit.point[{i}] * x{i}" for i in indices) + " as margin",
            "1 / (1 + exp(-margin)) as p",
            "weight * (p - y) as slope",
            "weight * p * (1 - p) as curvature",
        )
        .groupBy("key")
        .agg(
            F.expr(
                "sum(weight * (greatest(margin, 0) - y * margin - ln(greatest(p, 1 - p)))) as loss"
            ),
            F.expr(f"array({gradient_sql}) as gradient"),
            F.expr(f"array({hessian_sql}) as hessian"),
        )
        .collect()
    )
