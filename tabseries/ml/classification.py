"""L2-regularized logistic regression, with hyperparameter tuning by cross-validation.

Training DataFrames have a `features` vector column and a zero-based class index in `label`. An
optional `weight` column gives the number of records that each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from statistics import fmean
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabseries.concurrency import map_concurrently
from tabseries.functions.aggregates import fraction_where
from tabseries.ml.training import LABEL, WEIGHT


class StoppingCriteria(NamedTuple):
    """The optimizer's relative convergence tolerance and maximum number of iterations."""

    tol: float
    max_iter: int

    @classmethod
    def at_optimum(cls, rows: int) -> StoppingCriteria:
        """Return criteria strict enough for the coefficients of rare categories to converge.

        Those coefficients change the mean loss by only about 1/rows.
        """
        return cls(min(1e-6, 0.01 / max(rows, 1)), 2000)


def fit_logistic(
    train: DataFrame,
    rows: int,
    stopping: StoppingCriteria,
    family: Literal["binomial", "multinomial"] = "binomial",
) -> LogisticRegressionModel:
    """Fit a model minimizing total log loss + 0.5 * ||w||^2. Intercepts are not regularized."""
    if rows == 0:
        raise ValueError("there are no labelled rows to train on")
    # MLlib averages the loss and, by default, regularizes coefficients on the standardized scale.
    estimator = LogisticRegression(
        family=family,
        regParam=1 / rows,
        standardization=False,
        tol=stopping.tol,
        maxIter=stopping.max_iter,
    )
    if WEIGHT in train.columns:
        estimator.setWeightCol(WEIGHT)
    return estimator.fit(train)


def compute_accuracy(model: LogisticRegressionModel, df: DataFrame) -> float | None:
    return (
        model.transform(df)
        .agg(fraction_where(col("prediction") == col(LABEL)))
        .first()[0]
    )


def cross_validate(
    train: DataFrame, tolerances: Sequence[float], max_iters: Sequence[int]
) -> dict[StoppingCriteria, float]:
    """Return the mean validation accuracy of each parameter combination, refitting per `fold`."""
    fold_sizes = dict(train.groupBy("fold").count().collect())
    if len(fold_sizes) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")

    def evaluate_trial(trial: tuple[StoppingCriteria, int]) -> float:
        params, fold = trial
        is_holdout = col("fold") == fold
        n_train = sum(fold_sizes.values()) - fold_sizes[fold]
        return compute_accuracy(
            fit_logistic(train.filter(~is_holdout), n_train, params),
            train.filter(is_holdout),
        )

    param_grid = [
        StoppingCriteria(tol, max_iter)
        for tol, max_iter in product(tolerances, max_iters)
    ]
    scores = map_concurrently(
        train.sparkSession, evaluate_trial, product(param_grid, fold_sizes)
    )
    return {
        params: fmean(scores[params, fold] for fold in fold_sizes)
        for params in param_grid
    }


def select_best_params(scores: dict[StoppingCriteria, float]) -> StoppingCriteria:
    """Return the top-scoring params. Ties go to the cheapest: min `max_iter`, then max `tol`."""
    return max(
        scores, key=lambda params: (scores[params], -params.max_iter, params.tol)
    )
