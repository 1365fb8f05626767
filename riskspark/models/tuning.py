"""Random forest hyperparameter tuning by cross-validation.

A smaller forest is a prefix of a larger one, and stricter depth or split limits can be applied by pruning, so
only one forest is fitted per fold and leaf size: 6 rather than 72 for the default grid. Every held-out
customer is scored, and one traversal of a fitted forest scores all the candidates derived from it.

Customers that no split threshold separates get identical scores. They are pre-aggregated, then scored and
ranked as one row, so only the aggregation scales with the number of customers.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial, reduce
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.values import number
from riskspark.models.forest import check_broadcast_size
from riskspark.models.forest_training import (
    MAX_TRAINING_ROWS,
    UNLIMITED,
    ForestSettings,
    FittedForest,
)
from riskspark.models.trees import Trees, to_feature_matrix
from riskspark.operators.concurrency import run_concurrently
from riskspark.operators.metrics import evaluate_label_counts
from riskspark.operators.ranking import with_bin_index
from riskspark.operators.split import stratified_folds
from riskspark.operators.validation import drop_incomplete_rows
from riskspark.schema import CUSTOMER, LABEL, PROBABILITY, RFM, SEED
from riskspark.sources.scratch import materialise
from riskspark.sources.tables import create_small_df

CV_FOLDS = 3

# Minimum number of held-out customers that justifies sending the forest to an additional task.
MIN_SCORED_PER_TASK = 5_000

# Hyperparameter grid: number of trees, maximum depth, minimum rows per split and minimum rows per leaf.
GRID = tuple(
    itertools.starmap(
        ForestSettings,
        itertools.product((100, 200), (10, 20, UNLIMITED), (2, 5), (1, 2)),
    )
)


@dataclass(frozen=True)
class TuningResult:
    """Per-fold ROC-AUC scores for each candidate."""

    fold_aucs: dict[ForestSettings, list[float]]

    def cv_auc(self, settings: ForestSettings) -> float:
        return fmean(self.fold_aucs[settings])

    @property
    def best(self) -> ForestSettings:
        """The candidate with the highest mean ROC-AUC. Ties resolve to the earliest in the grid."""
        return max(self.fold_aucs, key=self.cv_auc)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per candidate."""
        rows = [
            (*astuple(settings), aucs, self.cv_auc(settings), settings == self.best)
            for settings, aucs in self.fold_aucs.items()
        ]
        settings_ddl = "trees int, max_depth int, min_split int, min_leaf int"
        return create_small_df(
            spark,
            rows,
            f"{settings_ddl}, fold_aucs array<double>, cv_auc double, is_best boolean",
        )


def cross_validate(
    customers: DataFrame,
    grid: Sequence[ForestSettings] = GRID,
    num_folds: int = CV_FOLDS,
    features: Sequence[str] = RFM,
    seed: int = SEED,
    max_rows: int = MAX_TRAINING_ROWS,
) -> TuningResult:
    """Evaluate every candidate on the same stratified folds, excluding customers with missing features.

    Each fold is scored by the same forest that ``fit_forest`` returns for the remaining folds and this grid.
    """
    spark, grid = customers.sparkSession, list(dict.fromkeys(grid))
    complete_df = drop_incomplete_rows(customers, features).select(
        CUSTOMER, *features, LABEL
    )
    folds_df = materialise(stratified_folds(complete_df, num_folds, seed))
    num_rows = folds_df.count()
    num_tasks = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / (num_folds * MIN_SCORED_PER_TASK)),
    )

    def fit_and_score(fold: int, base_settings: ForestSettings) -> DataFrame:
        forest = FittedForest.fit(
            folds_df.filter(F.col("fold") != fold),
            base_settings,
            features,
            seed,
            max_rows,
        )
        candidates = {
            str(index): settings
            for index, settings in enumerate(grid)
            if settings.grown_for(grid) == base_settings
        }
        scores = _candidate_probabilities(spark, forest, candidates, features).alias(
            "scores"
        )
        held_out = _aggregate_equivalent_rows(
            folds_df.filter(F.col("fold") == fold), forest.trees, features
        ).repartition(num_tasks)
        id_columns = ["fold", "positives", "negatives"]
        scored = materialise(
            held_out.withColumn("fold", F.lit(fold)).select(*id_columns, scores)
        )
        return scored.select(*id_columns, "scores.*").unpivot(
            id_columns, None, "candidate", PROBABILITY
        )

    fit_args = list(
        itertools.product(
            range(num_folds),
            dict.fromkeys(settings.grown_for(grid) for settings in grid),
        )
    )
    heap_per_fit = max(
        base_settings.heap(min(num_rows, max_rows)) for _, base_settings in fit_args
    )
    label_counts = reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(fit_and_score, *args) for args in fit_args], heap_per_fit
        ),
    )
    metrics = evaluate_label_counts(label_counts, ["candidate", "fold"]).select(
        "candidate", "fold", "roc_auc"
    )
    auc = {(int(row.candidate), row.fold): row.roc_auc for row in metrics.collect()}
    return TuningResult(
        {
            settings: [auc[index, fold] for fold in range(num_folds)]
            for index, settings in enumerate(grid)
        }
    )


def _aggregate_equivalent_rows(
    customers: DataFrame, trees: Trees, features: Sequence[str]
) -> DataFrame:
    """Bin customers by the split thresholds and return one representative row per group, with its label counts."""
    bin_columns = [f"_{name}_bin" for name in features]
    customers = customers.withColumns({name: number(name) for name in features})
    for index, (name, bin_column) in enumerate(zip(features, bin_columns)):
        customers = with_bin_index(
            customers, name, trees.cuts(index).tolist(), bin_column
        )
    return customers.groupBy(*bin_columns).agg(
        *(F.min(name).alias(name) for name in features),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )


def _candidate_probabilities(
    spark: SparkSession,
    forest: FittedForest,
    candidates: dict[str, ForestSettings],
    features: Sequence[str],
) -> Column:
    """Return a struct of probabilities by candidate name. Candidates differing only in tree count share a node map."""
    check_broadcast_size(len(forest.rows))
    pruning_keys = {
        name: astuple(replace(settings, trees=len(forest.trees.roots)))
        for name, settings in candidates.items()
    }
    node_maps = {
        key: forest.trees.stops(forest.cut_back(ForestSettings(*key)))
        for key in set(pruning_keys.values())
    }
    broadcast = spark.sparkContext.broadcast((vars(forest.trees), node_maps))
    tree_counts = {name: settings.trees for name, settings in candidates.items()}

    @F.arrow_udf(", ".join(f"`{name}` double" for name in candidates))
    def walk_trees(*columns: pa.Array) -> pa.Array:
        trees = Trees(**broadcast.value[0])
        leaves = trees.leaves(to_feature_matrix(columns))
        means = []
        for name, num_trees in tree_counts.items():
            probabilities = trees.probability.take(
                broadcast.value[1][pruning_keys[name]].take(leaves[:num_trees])
            )
            means.append(probabilities.sum(axis=0) / num_trees)
        return pa.StructArray.from_arrays(means, list(tree_counts))

    return walk_trees(*map(number, features))
