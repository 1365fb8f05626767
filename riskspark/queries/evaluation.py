"""Evaluation queries for past training runs on their holdout sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.risk import decision_columns
from riskspark.models.forest import Forest
from riskspark.models.logistic import LogisticModel
from riskspark.operators import metrics
from riskspark.operators.significance import compare_aucs
from riskspark.plans import training
from riskspark.schema import CUSTOMER, PROBABILITY
from riskspark.sources.scratch import new_scratch_path
from riskspark.sources.tables import read_table


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix counts, accuracy, precision, recall and F1."""
    return metrics.classification_metrics(_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC-AUC."""
    return metrics.roc_auc(_scores(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC-AUC to within 0.005 without sorting its rows."""
    return metrics.approximate_roc_auc(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each run's ROC curve."""
    return metrics.roc_curve(_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's flagged customers, false positives and false negatives at thresholds from 5% to 95%."""
    return metrics.threshold_sweep(_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed high-risk rates."""
    return metrics.calibration(_scores(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the model comparison, flagging the best model in each session."""
    runs = read_table(spark, data_dir, "model_runs")
    return training.compare_sessions(
        runs, _scores(spark, data_dir), new_scratch_path(spark, "comparison")
    )


def model_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether ROC-AUC differs significantly between each session's random forest and logistic regression."""
    runs = read_table(spark, data_dir, "model_runs")
    logistic_runs, forest_runs = (
        runs.filter(F.col("model_type") == model_cls.model_type).select(
            "session_id", F.col("run_id").alias(f"{role}_run_id")
        )
        for role, model_cls in (("baseline", LogisticModel), ("challenger", Forest))
    )
    auc_gaps = compare_aucs(
        _scores(spark, data_dir), logistic_runs.join(forest_runs, "session_id")
    )
    return auc_gaps.toDF(
        *(
            name.replace("baseline", "logistic").replace("challenger", "forest")
            for name in auc_gaps.columns
        )
    )


def record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every past run and its metrics to a run store, and return the stored records."""
    runs = read_table(spark, data_dir, "model_runs")
    records = training.record_runs(
        runs, _scores(spark, data_dir), new_scratch_path(spark, "runs")
    ).read("model_runs")
    has_model = F.col("saved_at").isNotNull().alias("has_model")
    return records.select(
        "run_id", "experiment", "model_type", "params", has_model, *metrics.METRICS
    )


def risk_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caller-facing decision, risk level and rounded probability for each logged prediction."""
    decision_cols = decision_columns(F.col(PROBABILITY))
    return (
        _scores(spark, data_dir)
        .dropna(subset=[PROBABILITY])
        .withColumns(decision_cols)
        .select("run_id", CUSTOMER, *decision_cols)
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")
