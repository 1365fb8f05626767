"""Logistic regression, the interpretable baseline model for regulatory review."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.values import (
    array_literal,
    with_optimiser_barrier,
    double,
    feature_vector,
    number,
)
from riskspark.operators.fitted import Fitted
from riskspark.operators.validation import (
    drop_incomplete_rows,
    count_labels,
    require_columns,
)
from riskspark.operators.woe import WoeEncoder
from riskspark.schema import LABEL, PROBABILITY, RFM
from riskspark.sources.scratch import materialise
from riskspark.sources.tables import create_small_df

MAX_ITERATIONS = 1000

# A fit has converged when a step would lower the objective by less than this.
TOLERANCE = 1e-9

BACKTRACKING_STEP_SIZES = tuple(2.0**-exponent for exponent in range(1, 41))


@dataclass(frozen=True)
class LogisticModel(Fitted):
    """Logistic regression with an intercept and one coefficient per feature, in high-risk log-odds per raw unit."""

    model_type: ClassVar[str] = "logistic_regression"

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, customers: DataFrame, features: Sequence[str] = RFM, penalty: float = 1.0
    ) -> Self:
        """Minimise the summed log loss plus ``penalty`` times half the sum of squared coefficients.

        Customers with missing features are dropped, and duplicate rows are aggregated into sample weights.
        """
        customers = drop_incomplete_rows(customers, features)
        row_count = sum(count_labels(customers, at_least=1))
        weighted_df = materialise(customers.groupBy(*features, LABEL).count())
        estimator = build_regularised_estimator(row_count, penalty).setWeightCol(
            "count"
        )
        model = estimator.fit(
            weighted_df.select(
                feature_vector(features).alias("features"), LABEL, "count"
            )
        )
        initial_weights = np.array([model.intercept, *model.coefficients])
        intercept, *coefficients = _refine_with_newton(
            weighted_df, features, initial_weights, penalty
        ).tolist()
        return cls(intercept, dict(zip(features, coefficients)))

    @property
    def features(self) -> list[str]:
        return list(self.coefficients)

    def log_odds(self) -> Column:
        return sum(
            (weight * number(name) for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the high-risk probability, or null if any feature is missing."""
        require_columns(df, self.features)
        return df.withColumn(output_col, 1 / (1 + F.exp(-self.log_odds())))

    def explain(
        self, df: DataFrame, training_df: DataFrame, output_cols: Sequence[str]
    ) -> DataFrame:
        """Add ``log_odds`` and each feature's log-odds contribution relative to the training mean.

        ``top_reason`` is the feature with the largest positive contribution (first on ties), or null if there is none.
        """
        means = training_df.agg(
            *(F.avg(number(name)).alias(name) for name in self.features)
        ).first()
        contributions = {
            column: weight * (number(name) - double(means[name]))
            for column, (name, weight) in zip(
                output_cols, self.coefficients.items(), strict=True
            )
        }
        max_contribution = F.array_max(F.array(*output_cols))
        top_feature = F.coalesce(
            *(
                F.when(F.col(column) == max_contribution, name)
                for column, name in zip(output_cols, self.features)
            )
        )
        explained_df = df.withColumns({"log_odds": self.log_odds(), **contributions})
        return explained_df.withColumn(
            "top_reason", F.when(max_contribution > 0, top_feature)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``coefficient`` and ``odds_ratio``."""
        terms = {"intercept": self.intercept, **self.coefficients}
        rows = [(term, value, math.exp(value)) for term, value in terms.items()]
        return create_small_df(
            spark, rows, "term string, coefficient double, odds_ratio double"
        )


@dataclass(frozen=True)
class Scorecard(Fitted):
    """Logistic regression on weight-of-evidence (WoE) features. Supports scoring rows with missing features."""

    model_type: ClassVar[str] = "woe_scorecard"

    encoder: WoeEncoder
    regression: LogisticModel

    @classmethod
    def fit(cls, customers: DataFrame, features: Sequence[str] = RFM) -> Self:
        encoder = WoeEncoder.fit(customers, features)
        encoded_df = customers.select(LABEL, with_optimiser_barrier(encoder.weights()))
        return cls(encoder, LogisticModel.fit(encoded_df, encoder.output_columns))

    @property
    def features(self) -> list[str]:
        return list(self.encoder.bins)

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the high-risk probability."""
        return self.regression.score(self.encoder.transform(df), output_col).drop(
            *self.encoder.output_columns
        )


def build_regularised_estimator(row_count: int, penalty: float) -> LogisticRegression:
    """Build an MLlib estimator that minimises the summed loss plus an L2 penalty on unscaled coefficients."""
    # MLlib averages the loss, and by default penalises the coefficients of scaled features.
    return LogisticRegression(
        labelCol=LABEL,
        regParam=penalty / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )


def _refine_with_newton(
    weighted_df: DataFrame, features: Sequence[str], weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Refine the weights with Newton's method until they converge, taking at least one step.

    MLlib scales each feature by its standard deviation. A single outlier, such as a reseller, can inflate it until
    the other values are nearly identical and the solver stops early. Newton's method is scale-invariant.
    """
    ridge = np.diag([0.0, *[penalty] * len(features)])
    inputs = [F.lit(1.0), *map(number, features)]
    for _ in range(MAX_ITERATIONS):
        gradient, hessian = _gradient_and_hessian(weighted_df, inputs, weights)
        gradient += ridge @ weights
        step = -np.linalg.solve(hessian + ridge, gradient)
        if -gradient @ step < TOLERANCE:
            return weights + step
        weights = _backtracking_line_search(weighted_df, inputs, weights, step, ridge)
    raise ArithmeticError(
        f"The logistic regression did not converge in {MAX_ITERATIONS} steps"
    )


def _gradient_and_hessian(
    weighted_df: DataFrame, inputs: Sequence[Column], weights: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradient and Hessian of the summed log loss in a single aggregation."""
    input_exprs = {f"_x{index}": value for index, value in enumerate(inputs)}
    scored_df = weighted_df.withColumns(
        {**input_exprs, "_p": 1 / (1 + F.exp(-_dot(weights, inputs)))}
    )

    def sum_per_input(factor: str) -> Column:
        return F.array(
            *(F.expr(f"sum(count * {factor} * {name})") for name in input_exprs)
        )

    hessian = F.array(
        *(sum_per_input(f"_p * (1 - _p) * {name}") for name in input_exprs)
    )
    return [
        np.array(total)
        for total in scored_df.agg(sum_per_input(f"(_p - {LABEL})"), hessian).first()
    ]


def _backtracking_line_search(
    weighted_df: DataFrame,
    inputs: Sequence[Column],
    weights: np.ndarray,
    step: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    """Apply the full step, or if it increases the objective, the best backtracking step (all evaluated in one pass)."""
    z = _dot(weights, inputs) + F.col("_fraction") * _dot(step, inputs)
    loss = F.greatest(z, F.lit(0.0)) - F.col(LABEL) * z + F.log1p(F.exp(-F.abs(z)))
    for step_sizes in ([1.0], BACKTRACKING_STEP_SIZES):
        candidate_weights = {
            step_size: weights + step_size * step for step_size in (0.0, *step_sizes)
        }
        exploded_df = weighted_df.withColumn(
            "_fraction", F.explode(array_literal(candidate_weights, "double"))
        )
        losses = dict(
            exploded_df.groupBy("_fraction").agg(F.sum(F.col("count") * loss)).collect()
        )
        objective = {
            step_size: losses[step_size] + w @ ridge @ w / 2
            for step_size, w in candidate_weights.items()
        }
        best_step_size = min(step_sizes, key=objective.get)
        if objective[best_step_size] <= objective[0.0] * (1 + TOLERANCE):
            break
    return candidate_weights[best_step_size]


def _dot(weights: np.ndarray, inputs: Sequence[Column]) -> Column:
    return sum(weight * value for weight, value in zip(weights.tolist(), inputs))
