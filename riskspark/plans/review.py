"""Reports for model validation and production drift monitoring."""

from functools import partial

from pyspark.sql import SparkSession

from riskspark.models.runs import RunStore
from riskspark.operators import metrics
from riskspark.operators.concurrency import run_concurrently
from riskspark.operators.drift import population_stability_index
from riskspark.operators.requests import valid_requests
from riskspark.operators.woe import WoeEncoder
from riskspark.sources.outputs import Output
from riskspark.sources.requests import read_requests


def write_validation(spark: SparkSession, store_path: str, output_path: str) -> Output:
    """Write the model validation tables for a run store.

    ``metrics``, ``roc_curve``, ``thresholds`` and ``calibration`` cover the holdout set of every
    run. ``evidence`` contains the WoE bins and information values for the latest session's training set.
    """
    store = RunStore(spark, store_path)
    scores = store.read("holdout_scores")
    tables = {
        "metrics": metrics.evaluate(scores),
        "roc_curve": metrics.roc_curve(scores),
        "thresholds": metrics.threshold_sweep(scores),
        "calibration": metrics.calibration(scores),
        "evidence": WoeEncoder.fit(store.training_customers()).table(spark),
    }
    output = Output(spark, output_path)
    with output.edition("validation") as edition:
        run_concurrently(
            spark,
            [partial(edition.replace, name, table) for name, table in tables.items()],
        )
    return output


def write_drift(
    spark: SparkSession, source: str, store_path: str, output_path: str
) -> Output:
    """Write the feature ``drift`` between a request log and the latest training set, with a summary in ``drift.txt``."""
    training = RunStore(spark, store_path).training_customers()
    requests = valid_requests(read_requests(spark, source))
    output = Output(spark, output_path)
    with output.edition("drift") as edition:
        drift = edition.replace("drift", population_stability_index(training, requests))
        psi_rows = sorted(drift.select("feature", "feature_psi").distinct().collect())
        edition.report(
            "drift.txt",
            [
                f"{feature}: population stability index {psi:.4f}"
                for feature, psi in psi_rows
            ],
        )
    return output
