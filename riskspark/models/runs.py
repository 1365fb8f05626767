"""Experiment tracking for training runs: parameters, test metrics and saved models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.values import double
from riskspark.models.boosting import BoostedModel
from riskspark.models.forest import Forest
from riskspark.models.logistic import LogisticModel, Scorecard
from riskspark.models.matrix_model import MatrixModel
from riskspark.models.registry import COEFFICIENT_COLUMNS, NoModelError, ModelRegistry
from riskspark.models.tuning import TuningResult
from riskspark.operators.metrics import METRICS, evaluate
from riskspark.sources import files
from riskspark.sources.outputs import Edition, Output
from riskspark.sources.tables import read_table, create_small_df, table_path

EXPERIMENT = "customer_risk"
COMPARISON_DECIMALS = 3

RUN_SCHEMA = (
    "run_id bigint, session_id bigint, experiment string, run_name string, model_type string,"
    " started_at timestamp_ntz, saved_at timestamp_ntz, params array<struct<param: string, setting: string>>,"
    " intercept double, coef_recency double, coef_frequency double, coef_monetary double, best_cv_score double"
)

Model = LogisticModel | Forest | Scorecard | BoostedModel | MatrixModel


@dataclass(frozen=True)
class Trial:
    """A fitted model and the metadata for its run record."""

    run_name: str
    model: Model
    params: Mapping[str, object]
    tuning: TuningResult | None = None


class RunStore(Output):
    """An output folder with the tables ``model_runs``, ``forest_trees`` and ``holdout_scores``.

    Each training session commits its records and models atomically as one ``Edition``, so
    scoring never selects a partially saved model.
    """

    def registry(self) -> ModelRegistry:
        """Return a registry of the models this store can serve."""
        if "model_runs" not in self:
            raise NoModelError(f"No run has been recorded in {self.path}")
        return ModelRegistry(
            self.read("model_runs"),
            self.read("forest_trees") if "forest_trees" in self else None,
        )

    def training_customers(self) -> DataFrame:
        """Return the training set of the most recently evaluated session."""
        return self.read("predictions").filter(F.col("subset") == "train")

    def next_id(self, table: str, column: str) -> int:
        """Return the maximum existing id plus one, or 1 if there are no ids yet."""
        max_id = (
            self.read(table).agg(F.max(column)).first()[0] if table in self else None
        )
        return (max_id or 0) + 1

    def record(
        self, edition: Edition, runs: DataFrame, scores: DataFrame | None = None
    ) -> DataFrame:
        """Upsert run records by ``run_id``, with test metrics computed from ``scores`` if provided."""
        records = runs if scores is None else with_metrics(runs, scores)
        metric_cols = ("best_cv_score", *METRICS)
        null_metrics = {
            name: double(None) for name in metric_cols if name not in records.columns
        }
        metadata_cols = [name for name in records.columns if name not in metric_cols]
        return edition.upsert(
            "model_runs",
            records.withColumns(null_metrics).select(*metadata_cols, *metric_cols),
            ["run_id"],
        )

    def save_models(
        self,
        edition: Edition,
        trials: Mapping[int, Trial],
        started_at: datetime,
        experiment: str = EXPERIMENT,
    ) -> DataFrame:
        """Save the models of one session under their run ids, and return the runs to pass to ``record``."""
        forests = {
            run_id: trial.model
            for run_id, trial in trials.items()
            if isinstance(trial.model, Forest)
        }
        if forests:
            edition.append(
                "forest_trees",
                _assign_tree_ids(forests, self.next_id("forest_trees", "tree_id")),
            )
        session_id = self.next_id("model_runs", "session_id")
        rows = []
        for run_id, trial in trials.items():
            if isinstance(trial.model, BoostedModel):
                trial.model.save(edition.reserve(f"model-{run_id}"))
            elif isinstance(trial.model, Scorecard | MatrixModel):
                edition.write_text(
                    f"model-{run_id}-{trial.model.file_name()}", trial.model.to_json()
                )
            if trial.tuning:
                edition.replace(
                    f"tuning-{run_id}", trial.tuning.table(self.spark).coalesce(1)
                )
            run_metadata = (
                run_id,
                session_id,
                experiment,
                trial.run_name,
                trial.model.model_type,
            )
            rows.append((*run_metadata, started_at, utc_now(), *_run_details(trial)))
        return create_small_df(self.spark, rows, RUN_SCHEMA)

    def load_model(self, run_id: int) -> Model:
        """Load the model of any saved run, including comparison-only model types that are never served."""
        if f"model-{run_id}" in self:
            return BoostedModel.load(self.location(f"model-{run_id}"))
        for model_cls in (Scorecard, MatrixModel):
            if (name := f"model-{run_id}-{model_cls.file_name()}") in self:
                return model_cls.from_json(self.read_text(name))
        registry = self.registry()
        return (
            ModelRegistry(
                registry.runs.filter(F.col("run_id") == run_id), registry.trees
            )
            .load()
            .model
        )


def open_registry(spark: SparkSession, path: str) -> ModelRegistry:
    """Open the registry of a run store, or of a data folder with ``model_runs`` and ``forest_trees`` tables."""
    if files.exists(spark, table_path(path, "model_runs")):
        return ModelRegistry(
            read_table(spark, path, "model_runs"),
            read_table(spark, path, "forest_trees"),
        )
    return RunStore(spark, path).registry()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime for run records."""
    return datetime.now(UTC).replace(tzinfo=None)


def with_metrics(runs: DataFrame, scores: DataFrame, how: str = "left") -> DataFrame:
    """Join test metrics to runs. Runs without scores get null metrics, or are dropped if ``how`` is inner."""
    return runs.drop(*METRICS).join(
        evaluate(scores).select("run_id", *METRICS), "run_id", how
    )


def compare_runs(records: DataFrame) -> DataFrame:
    """Flag each session's top run by ROC-AUC as ``is_best``. Ties prefer a forest, then the lowest run id."""
    is_forest = F.col("model_type").eqNullSafe(Forest.model_type)
    rank_window = Window.partitionBy("session_id").orderBy(
        F.desc_nulls_last("roc_auc"), is_forest.desc(), "run_id"
    )
    is_best = F.row_number().over(rank_window) == 1
    return records.select(
        "run_id", "session_id", "model_type", *METRICS, is_best.alias("is_best")
    )


def round_metrics(comparison: DataFrame) -> DataFrame:
    """Round the metrics in a run comparison. ``is_best`` still reflects the unrounded values."""
    return comparison.withColumns(
        {name: F.bround(name, COMPARISON_DECIMALS) for name in METRICS}
    )


def _assign_tree_ids(forests: Mapping[int, Forest], first_tree_id: int) -> DataFrame:
    """Union the trees of new forests, offsetting their zero-based ids to be unique in the store."""
    tree_dfs = []
    for run_id, forest in forests.items():
        tree_id = (F.col("tree_id") + first_tree_id).alias("tree_id")
        tree_dfs.append(
            forest.trees.select(
                tree_id, F.lit(run_id).cast("bigint").alias("run_id"), "nodes"
            )
        )
        first_tree_id += forest.tree_count
    return reduce(DataFrame.unionByName, tree_dfs)


def _run_details(trial: Trial) -> Sequence:
    """Return the trial's values for the ``RUN_SCHEMA`` fields from ``params`` onwards."""
    params = {**trial.params, "features": ",".join(trial.model.features)}
    weights = [None] * (1 + len(COEFFICIENT_COLUMNS))
    if isinstance(trial.model, LogisticModel):
        weights = [
            trial.model.intercept,
            *(trial.model.coefficients[name] for name in COEFFICIENT_COLUMNS),
        ]
    cv_score = trial.tuning.cv_auc(trial.tuning.best) if trial.tuning else None
    return [[(name, str(value)) for name, value in params.items()], *weights, cv_score]
