"""Ridge-penalised logistic regression for a small number of features.

Newton's method reaches the exact minimum in about six passes over the data, and unlike `pyspark.ml` it keeps the weight
of a constant feature. Each pass is one Spark aggregation that returns a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LogisticModel:
    """Fitted weights by feature, with the total and positive training example counts."""

    weights: dict[str, float]
    examples: int
    positives: int

    def margin(self, prefix: str = "") -> str:
        """Return SQL for the log-odds, over the feature columns or the fields of the struct given by `prefix`."""
        return (
            "("
            + " + ".join(
                f"{weight!r}D * {prefix}{name}" for name, weight in self.weights.items()
            )
            + ")"
        )


def sigmoid(margin: str) -> str:
    """Return SQL that converts log-odds to a probability."""
    return f"(1 / (1 + exp(-({margin}))))"


def fit_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float,
    tolerance: float = 1e-12,
) -> LogisticModel:
    """Minimise the mean log loss plus `penalty` times the sum of squared weights. No intercept is added.

    `label_col` is a boolean column. `train_df` is read once per pass, so it should be materialized. Training stops
    after the first step whose expected loss reduction is below `tolerance`.
    """
    n_features = len(feature_cols)
    upper_indices = np.triu_indices(n_features)
    stat_exprs = [
        "1D",
        f"double({label_col})",
        f"greatest(margin, 0) + log1p(exp(-abs(margin))) - IF({label_col}, margin, 0)",
        *(f"(p - double({label_col})) * {name}" for name in feature_cols),
        *(
            f"p * (1 - p) * {feature_cols[i]} * {feature_cols[j]}"
            for i, j in zip(*upper_indices)
        ),
    ]
    agg_expr = "array(" + ", ".join(f"sum({expr})" for expr in stat_exprs) + ")"

    def build_model(
        weights: np.ndarray, count: float = 0, positives: float = 0
    ) -> LogisticModel:
        return LogisticModel(
            dict(zip(feature_cols, weights.tolist())), int(count), int(positives)
        )

    weights, step, best_loss = np.zeros(n_features), np.zeros(n_features), np.inf
    for _ in range(_MAX_ITERATIONS):
        scored_df = train_df.selectExpr(
            "*",
            f"{build_model(weights).margin()} AS margin",
            f"{sigmoid('margin')} AS p",
        )
        count, positives, log_loss, *sums = scored_df.selectExpr(agg_expr).first()[0]
        if not count:
            return build_model(weights)
        loss = log_loss / count + penalty * weights @ weights
        if loss > best_loss:
            step /= 2
            weights = weights + step
            continue
        gradient = np.array(sums[:n_features]) / count + 2 * penalty * weights
        hessian = np.zeros((n_features, n_features))
        hessian[upper_indices] = hessian.T[upper_indices] = (
            np.array(sums[n_features:]) / count
        )
        step = np.linalg.solve(hessian + 2 * penalty * np.eye(n_features), gradient)
        weights, best_loss = weights - step, loss
        if gradient @ step / 2 < tolerance:
            return build_model(weights, count, positives)
    raise ArithmeticError(f"the fit did not converge in {_MAX_ITERATIONS} passes")
