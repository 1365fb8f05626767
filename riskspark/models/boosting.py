"""Gradient-boosted trees, used as a benchmark for the accuracy of the simpler model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from riskspark.functions.values import feature_vector
from riskspark.operators.validation import drop_incomplete_rows, count_labels
from riskspark.schema import LABEL, PROBABILITY, RFM, SEED

# Use a few shallow trees: there are only three features, and each tree level costs a pass over the data.
BOOSTING_SETTINGS = {
    "maxIter": 15,
    "maxDepth": 3,
    "stepSize": 0.2,
    "minInstancesPerNode": 10,
    "maxBins": 64,
}


@dataclass(frozen=True)
class BoostedModel:
    """Wrapper that adapts MLlib's gradient-boosted trees to the common model interface."""

    model_type: ClassVar[str] = "gradient_boosting"

    trees: GBTClassificationModel
    features: Sequence[str] = RFM

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        features: Sequence[str] = RFM,
        seed: int = SEED,
        **params
    ) -> Self:
        """Fit the model. ``params`` are passed to ``GBTClassifier`` and override ``BOOSTING_SETTINGS``."""
        customers = drop_incomplete_rows(customers, features)
        count_labels(customers, at_least=1)
        estimator = GBTClassifier(
            featuresCol="_features",
            labelCol=LABEL,
            predictionCol="_prediction",
            seed=seed,
            **(BOOSTING_SETTINGS | params),
        )
        estimator.setProbabilityCol("_probabilities").setRawPredictionCol("_margins")
        return cls(
            estimator.fit(
                customers.select(feature_vector(features).alias("_features"), LABEL)
            ),
            features,
        )

    @classmethod
    def load(cls, path: str, features: Sequence[str] = RFM) -> Self:
        return cls(GBTClassificationModel.load(path), features)

    def save(self, path: str) -> None:
        self.trees.save(path)

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the high-risk probability. Input rows must have no missing features."""
        scored_df = self.trees.transform(
            df.withColumn("_features", feature_vector(self.features))
        )
        return scored_df.select(
            *df.columns, vector_to_array("_probabilities")[1].alias(output_col)
        )
