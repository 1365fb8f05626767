"""Logistic regression on the full feature matrix, with one vector per transaction."""

from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.values import array_literal
from riskspark.models.logistic import build_regularised_estimator
from riskspark.operators.customers import drop_null_customers
from riskspark.operators.feature_matrix import MatrixEncoder
from riskspark.operators.fitted import Fitted
from riskspark.operators.validation import count_labels
from riskspark.schema import CUSTOMER, LABEL, PROBABILITY

# Use a tight tolerance: coefficients of rare categories converge last and barely affect the objective.
TOLERANCE = 1e-13


@dataclass(frozen=True)
class MatrixModel(Fitted):
    """A feature encoder with an intercept and one coefficient per encoded feature."""

    model_type: ClassVar[str] = "matrix_logistic"

    encoder: MatrixEncoder
    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(
        cls, encoder: MatrixEncoder, vectors: DataFrame, penalty: float = 1.0
    ) -> Self:
        """Minimise the summed log loss on the encoder's labelled ``vectors``, with ``LogisticModel``'s L2 penalty."""
        estimator = build_regularised_estimator(
            sum(count_labels(vectors, at_least=1)), penalty
        ).setTol(TOLERANCE)
        model = estimator.fit(
            vectors.select(array_to_vector("features").alias("features"), LABEL)
        )
        return cls(encoder, model.intercept, model.coefficients.toArray().tolist())

    @property
    def features(self) -> list[str]:
        return self.encoder.feature_names

    def score(
        self, transactions: DataFrame, output_col: str = PROBABILITY
    ) -> DataFrame:
        """Return each customer's high-risk probability, averaged over their transactions."""
        return self.score_vectors(
            drop_null_customers(self.encoder.vectors(transactions, keep=[CUSTOMER])),
            output_col,
        )

    def score_vectors(
        self, vectors: DataFrame, output_col: str = PROBABILITY
    ) -> DataFrame:
        """Return each customer's mean high-risk probability from already encoded transactions."""
        terms = F.zip_with(
            "features",
            array_literal(self.coefficients, "double"),
            lambda value, weight: value * weight,
        )
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        return vectors.groupBy(CUSTOMER).agg(
            F.avg(1 / (1 + F.exp(-log_odds))).alias(output_col)
        )
