"""Scoring with saved models, model comparison and feature importance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.risk import DECISION_THRESHOLD, decision_columns, is_high_risk
from riskspark.models.forest import Forest
from riskspark.models.logistic import LogisticModel
from riskspark.models.registry import SavedModel
from riskspark.operators.concurrency import ensure_min_partitions
from riskspark.operators.metrics import ACTUAL_LABEL, evaluate, roc_auc
from riskspark.operators.validation import drop_incomplete_rows
from riskspark.schema import CUSTOMER, LABEL, PROBABILITY, RFM, SEED
from riskspark.sources.scratch import materialise
from riskspark.sources.tables import create_small_df

RESPONSE_COLUMNS = (LABEL, "risk_probability", "model_version")
EFFECT_COLUMNS = ("recency_effect", "frequency_effect", "monetary_effect")

# Probabilities are rounded to this precision so that floating-point error does not break ties.
BACKTEST_DECIMALS = 9

# Approximate size of the random customer groups within which feature values are permuted.
PERMUTATION_GROUP_SIZE = 1000


def predict_risk(
    df: DataFrame, saved_model: SavedModel, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add the probability, decision and model version to a batch or streaming DataFrame, without a shuffle."""
    output_columns = {
        **decision_columns(F.col(PROBABILITY), threshold),
        "model_version": F.lit(saved_model.version),
    }
    return saved_model.model.score(df).withColumns(output_columns)


def backtest(customers: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Evaluate every model on the same labelled customers, reading and scoring them in a single pass."""
    scored = ensure_min_partitions(
        drop_incomplete_rows(customers).select(*RFM, F.col(LABEL).alias(ACTUAL_LABEL))
    )
    for saved in models:
        scored = saved.model.score(scored, f"run {saved.run_id}")
    scale = 10.0**BACKTEST_DECIMALS
    rounded = F.array(
        *(F.rint(F.col(f"run {saved.run_id}") * scale) / scale for saved in models)
    )
    materialised = materialise(
        scored.select(
            ACTUAL_LABEL, rounded.cast("array<double>").alias("probabilities")
        )
    )
    predictions = materialised.select(
        ACTUAL_LABEL, F.posexplode("probabilities").alias("index", PROBABILITY)
    )
    metrics = evaluate(predictions, ["index"], _high_cardinality_condition(predictions))
    runs = create_small_df(
        customers.sparkSession,
        [
            (index, saved.run_id, saved.model.model_type)
            for index, saved in enumerate(models)
        ],
        "index int, run_id bigint, model_type string",
    )
    customer_count = F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0))
    return (
        runs.join(metrics, "index", "left")
        .withColumn("customers", customer_count)
        .drop("index")
    )


def compare_model_decisions(
    requests: DataFrame, forest: Forest, logistic: LogisticModel
) -> DataFrame:
    """Return the request count, share and mean absolute probability difference for each pair of model decisions."""
    forest_probability = F.col("by_forest")
    logistic_probability = F.col("by_logistic")
    decision_counts = (
        logistic.score(forest.score(requests, "by_forest"), "by_logistic")
        .groupBy(
            is_high_risk(forest_probability).cast("int").alias("forest_flag"),
            is_high_risk(logistic_probability).cast("int").alias("logistic_flag"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.avg(F.abs(forest_probability - logistic_probability)).alias("mean_gap"),
        )
    )
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy())
    return decision_counts.select(
        "forest_flag", "logistic_flag", "requests", share.alias("share"), "mean_gap"
    )


def feature_importance(
    forest: Forest, train: DataFrame, test: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the impurity-based and permutation importance of each feature.

    ``importance`` is the share of the impurity decrease on the training set and determines the rank, ``place``.
    It is biased towards high-cardinality features, so ``auc_drop`` also reports the decrease in test ROC-AUC
    when the feature's values are randomly permuted between customers.
    """
    importances = forest.impurity_importance(train)
    num_groups = max(1, test.count() // PERMUTATION_GROUP_SIZE)
    customer_hash = F.xxhash64(F.lit(seed), CUSTOMER)
    window = Window.partitionBy(F.pmod(customer_hash, F.lit(num_groups))).orderBy(
        customer_hash
    )
    shifted = {
        f"_other_{name}": F.coalesce(
            F.lead(name).over(window), F.first(name).over(window)
        )
        for name in importances
    }
    variants = test.withColumns(shifted).withColumn(
        "swapped", F.explode(F.lit(["", *importances]))
    )
    permuted = {
        name: F.when(F.col("swapped") == name, F.col(f"_other_{name}")).otherwise(
            F.col(name)
        )
        for name in importances
    }
    scored = forest.score(variants.withColumns(permuted)).select(
        "swapped", PROBABILITY, F.col(LABEL).alias(ACTUAL_LABEL)
    )
    auc = dict(
        roc_auc(materialise(scored), ["swapped"]).select("swapped", "roc_auc").collect()
    )
    rows = [
        (
            name,
            importances[name],
            None if auc.get("") is None else auc[""] - auc[name],
            rank,
        )
        for rank, name in enumerate(
            sorted(importances, key=importances.get, reverse=True), start=1
        )
    ]
    return create_small_df(
        train.sparkSession,
        rows,
        "feature string, importance double, auc_drop double, place int",
    )


def _high_cardinality_condition(predictions: DataFrame) -> Column | None:
    """Return a predicate for models whose distinct probability count exceeds half their row count, if any.

    Pre-aggregating ties before ranking shuffles each distinct probability at least twice, so it cannot benefit them.
    """
    distinct_ratio = F.approx_count_distinct(PROBABILITY) / F.count("*")
    models = (
        predictions.groupBy("index")
        .agg(distinct_ratio.alias("share"))
        .filter("share > 0.5")
        .collect()
    )
    return F.col("index").isin([model["index"] for model in models]) if models else None
