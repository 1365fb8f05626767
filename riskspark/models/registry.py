"""Model registry for selecting and loading the saved model to serve.

Models are stored in two tables. ``model_runs`` has one row per training run, with logistic model
weights in dedicated columns; ``forest_trees`` has one row per tree of a saved forest. Neither
grows with the number of transactions.
"""

from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskspark.functions.risk import DECISION_THRESHOLD
from riskspark.functions.values import any_null, number
from riskspark.models.forest import Forest, forest_size, check_broadcast_size
from riskspark.models.logistic import LogisticModel
from riskspark.operators.concurrency import run_concurrently
from riskspark.operators.validation import require_columns
from riskspark.schema import RFM
from riskspark.sources.tables import create_small_df

COEFFICIENT_COLUMNS = dict(
    zip(RFM, ("coef_recency", "coef_frequency", "coef_monetary"))
)

Policy = Literal["latest", "best"]


class NoModelError(LookupError):
    """Raised when there is no saved model to serve. No fallback is created, as its scores would be meaningless."""


@dataclass(frozen=True)
class SavedModel:
    """A loaded model and the id of its training run."""

    run_id: int
    model: Forest | LogisticModel

    @property
    def version(self) -> str:
        return str(self.run_id)


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of the saved models in a run table. Without ``trees``, only logistic models are available."""

    runs: DataFrame
    trees: DataFrame | None = None

    def servable_runs(self) -> DataFrame:
        """Return saved runs with a complete model: forests with trees, or logistic models with all weights."""
        saved_runs = self.runs.filter(F.col("saved_at").isNotNull())
        has_weights = ~any_null(
            map(number, ("intercept", *COEFFICIENT_COLUMNS.values()))
        )
        logistic_runs = saved_runs.filter(
            (F.col("model_type") == LogisticModel.model_type) & has_weights
        )
        if self.trees is None:
            return logistic_runs
        forest_runs = saved_runs.filter(F.col("model_type") == Forest.model_type).join(
            self.trees, "run_id", "left_semi"
        )
        return logistic_runs.unionByName(forest_runs)

    def choose(self, model_type: str | None = None, policy: Policy = "latest") -> Row:
        """Select the run to serve, optionally filtering by ``model_type``.

        ``latest`` selects the most recently saved forest, falling back to a logistic model if there is none.
        ``best`` ranks by the highest recorded ``roc_auc`` first. Remaining ties go to the lowest run id.
        """
        candidates = self.servable_runs()
        if model_type:
            candidates = candidates.filter(F.col("model_type") == model_type)
        metric_cols = {"latest": [], "best": ["roc_auc"]}[policy]
        require_columns(candidates, metric_cols)
        is_forest = F.col("model_type") == Forest.model_type
        run = candidates.orderBy(
            *map(F.desc, metric_cols), is_forest.desc(), F.desc("saved_at"), "run_id"
        ).first()
        if run is None:
            raise NoModelError(f"There is no saved {model_type or 'model'} to serve")
        return run

    def load(
        self, model_type: str | None = None, policy: Policy = "latest"
    ) -> SavedModel:
        """Load the model selected by ``choose``."""
        return self._load(self.choose(model_type, policy))

    def load_all(self) -> list[SavedModel]:
        """Load every servable model. Raises ``ValueError`` if the combined forests exceed the broadcast limit."""
        if self.trees is not None:
            check_broadcast_size(
                forest_size(
                    self.trees.join(self.servable_runs(), "run_id", "left_semi")
                )[1]
            )
        runs = sorted(self.servable_runs().collect(), key=lambda run: run.run_id)
        return run_concurrently(
            self.runs.sparkSession, [partial(self._load, run) for run in runs]
        )

    def describe(self, policy: Policy = "latest") -> DataFrame:
        """Return one row with the serving model's metadata, features and decision threshold."""
        run = self.choose(policy=policy)
        return create_small_df(
            self.runs.sparkSession,
            [
                (
                    str(run.run_id),
                    run.model_type,
                    run.saved_at,
                    list(RFM),
                    DECISION_THRESHOLD,
                )
            ],
            "model_version string, model_type string, saved_at timestamp_ntz,"
            " features_used array<string>, threshold double",
        )

    def _load(self, run: Row) -> SavedModel:
        if run.model_type == Forest.model_type:
            return SavedModel(
                run.run_id, Forest(self.trees.filter(F.col("run_id") == run.run_id))
            )
        coefficients = {
            feature: run[column] for feature, column in COEFFICIENT_COLUMNS.items()
        }
        return SavedModel(run.run_id, LogisticModel(run.intercept, coefficients))
