"""Queries for scoring with, explaining and monitoring the saved models."""

from pyspark.sql import DataFrame, SparkSession

from riskspark.models.forest import Forest
from riskspark.models.logistic import LogisticModel
from riskspark.models.registry import ModelRegistry
from riskspark.models.runs import open_registry
from riskspark.models.scoring import EFFECT_COLUMNS, backtest, compare_model_decisions
from riskspark.operators.concurrency import ensure_min_partitions
from riskspark.operators.drift import population_stability_index
from riskspark.operators.requests import valid_requests
from riskspark.operators.validation import drop_incomplete_rows
from riskspark.plans import scoring
from riskspark.schema import CUSTOMER, PROBABILITY, RFM
from riskspark.sources.scratch import new_scratch_path
from riskspark.sources.tables import read_table, table_path


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the serving model, including its features and decision threshold."""
    return open_registry(spark, data_dir).describe()


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed values or the validation error for each request."""
    output = scoring.check_requests(
        spark,
        table_path(data_dir, "score_requests"),
        new_scratch_path(spark, "requests"),
    )
    return output.read("requests").select("request_id", CUSTOMER, *RFM, "error")


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch scoring job and return the serving model's response to each valid request."""
    source = table_path(data_dir, "score_requests")
    registry = open_registry(spark, data_dir)
    return scoring.score_requests(
        spark, source, registry, new_scratch_path(spark, "responses")
    ).read("responses")


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer in the payments table with the serving model."""
    source = table_path(data_dir, "payments")
    registry = open_registry(spark, data_dir)
    return scoring.score_customers(
        spark, source, registry, new_scratch_path(spark, "scores")
    ).read("scores")


def score_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer in the CSV exports with the serving model, keeping customer IDs as strings."""
    source = table_path(data_dir, "export_lines")
    registry = open_registry(spark, data_dir)
    return scoring.score_exports(
        spark, source, registry, new_scratch_path(spark, "scores")
    ).read("scores")


def verify_request_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request body and check whether the customer's transaction history gives the same decision."""
    source = table_path(data_dir, "score_requests")
    history_path = table_path(data_dir, "payments")
    registry = open_registry(spark, data_dir)
    output_path = new_scratch_path(spark, "verify")
    return scoring.verify_requests(
        spark, source, history_path, registry, output_path
    ).read("responses")


def replay_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment with the serving model, using point-in-time features to avoid look-ahead bias."""
    source = table_path(data_dir, "payments")
    registry = open_registry(spark, data_dir)
    output = scoring.replay_decisions(
        spark, source, registry, new_scratch_path(spark, "replay")
    )
    return output.read("decisions").drop("model_version")


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the same labelled customers so that training runs can be compared."""
    metrics_df = backtest(
        read_table(spark, data_dir, "labelled_customers"),
        open_registry(spark, data_dir).load_all(),
    )
    return metrics_df.select(
        "run_id", "model_type", "customers", "mean_probability", "accuracy", "roc_auc"
    )


def logistic_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logistic model's feature contributions per request, relative to the training mean."""
    model = (
        ModelRegistry(read_table(spark, data_dir, "model_runs"))
        .load(LogisticModel.model_type)
        .model
    )
    training_df = read_table(spark, data_dir, "labelled_customers")
    explanations_df = model.explain(
        _read_valid_requests(spark, data_dir), training_df, EFFECT_COLUMNS
    )
    return explanations_df.select(
        "request_id", "log_odds", *EFFECT_COLUMNS, "top_reason"
    )


def forest_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the latest forest's probability per labelled customer into a base rate and three feature contributions."""
    forest = open_registry(spark, data_dir).load(Forest.model_type).model
    customers_df = ensure_min_partitions(
        drop_incomplete_rows(read_table(spark, data_dir, "labelled_customers"))
    )
    return forest.explain(customers_df, EFFECT_COLUMNS).select(
        CUSTOMER, "base_rate", *EFFECT_COLUMNS, PROBABILITY
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests on which the latest forest and the latest logistic model agree and disagree."""
    registry = open_registry(spark, data_dir)
    forest, logistic = (
        registry.load(model_cls.model_type).model
        for model_cls in (Forest, LogisticModel)
    )
    return compare_model_decisions(
        _read_valid_requests(spark, data_dir), forest, logistic
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift from the training set to the requests with the population stability index (PSI)."""
    return population_stability_index(
        read_table(spark, data_dir, "labelled_customers"),
        _read_valid_requests(spark, data_dir),
    )


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_requests(read_table(spark, data_dir, "score_requests"))
