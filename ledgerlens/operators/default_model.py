"""A logistic model of which clients fall behind, fitted on scoring datasets.

Fitting takes a few Newton steps. In each, every task reduces its training rows to
the sums of the loss, its slope and its curvature, and one row of totals reaches
the driver."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("constant", "ln_loans", "closed_share", "has_overdue", "ln_max_days", "overdue_dates_year")


def features() -> dict[str, Column]:
    """The model's inputs as columns over :func:`client_scoring_dataset` rows."""
    return dict(zip(FEATURES, (
        F.lit(1.0), F.log(F.col("loans").cast("double")), F.col("closed_loans") / F.col("loans"),
        (F.col("overdue_amount") > 0).cast("double"), F.log1p(F.greatest("max_days", F.lit(0)).cast("double")),
        F.col("overdue_dates_year").cast("double"))))


def _likelihood(x: Sequence[Column], weights: Sequence[float]) -> Column:
    return 1 / (1 + F.exp(-reduce(add, (float(w) * c for w, c in zip(weights, x)))))


def fit_default_model(dataset: DataFrame, penalty: float = 1.0, steps: int = 50) -> dict[str, float]:
    """Weights that minimise the log loss over rows with an outcome plus half the
    ``penalty`` times the sum of their squares, the constant's included.

    A step is halved while it does not lower the loss, so the fit converges from
    any data; without training rows all weights are 0."""
    rows = dataset.where("outcome is not null").select(
        *[c.alias(name) for name, c in features().items()], F.col("outcome").cast("double").alias("outcome"))
    n = len(FEATURES)

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + n + n * n)
            for batch in batches:
                x = np.column_stack([batch.column(name).to_numpy() for name in FEATURES])
                outcome, z = batch.column("outcome").to_numpy(), x @ weights
                p = 1 / (1 + np.exp(-z))
                loss = np.logaddexp(0, z) - outcome * z
                total += np.concatenate([[loss.sum()], (p - outcome) @ x, ((x.T * (p * (1 - p))) @ x).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

        totals = rows.mapInArrow(add_up, "sums array<double>").agg(*[F.sum(F.col("sums")[i]) for i in range(1 + n + n * n)])
        found = np.array([v or 0.0 for v in totals.first()])
        return (found[0] + penalty / 2 * weights @ weights, found[1:1 + n] + penalty * weights,
                found[1 + n:].reshape(n, n) + penalty * np.eye(n))

    weights = np.zeros(n)
    loss, slope, curve = sums(weights)
    for _ in range(steps):
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-9:
            break
        tried = sums(weights - step)
        while tried[0] > loss + 1e-9 * abs(loss) and np.abs(step).max() >= 1e-9:
            step /= 2
            tried = sums(weights - step)
        weights, (loss, slope, curve) = weights - step, tried
    return dict(zip(FEATURES, weights.tolist()))


def score_clients(dataset: DataFrame, model: dict[str, float]) -> DataFrame:
    """Probability of falling behind in the year after the dataset's observation date."""
    x = features()
    return dataset.select("Client_id", _likelihood([x[name] for name in FEATURES], [model[name] for name in FEATURES])
                          .alias("probability"), "outcome")
