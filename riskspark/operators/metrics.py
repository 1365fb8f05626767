"""Evaluation metrics for predicted probabilities, per run.

The input has ``probability``, ``actual_label`` and the grouping columns ``by``. Grouping columns
must not be null. Rows with a missing probability or label are skipped, and duplicate rows are
counted. No metric requires all the rows of a run in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskspark.functions.risk import DECISION_THRESHOLD, is_high_risk
from riskspark.functions.values import ratio_or_zero, total
from riskspark.operators.ranking import (
    ON_BOUNDARY,
    RANGE_BUCKET,
    running_totals,
    bucket_by_value,
)
from riskspark.operators.skew import lookup_join
from riskspark.operators.validation import require_columns
from riskspark.schema import PROBABILITY
from riskspark.sources.scratch import materialise

ACTUAL_LABEL = "actual_label"
RUN_KEYS = ("run_id",)
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

SWEEP_PERCENTS = tuple(range(5, 100, 5))
CALIBRATION_BANDS = 10
AUC_GRID_CELLS = 4096


def classification_metrics(
    predictions: DataFrame, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, and the precision, recall and F1 of the positive class.

    A row is predicted positive only if its probability exceeds 0.5, so exactly 0.5 is negative
    here even though serving flags it. Metrics with a zero denominator are 0.
    """
    counts = _to_label_counts(predictions, by).groupBy(*by).agg(*_confusion_counts())
    return counts.withColumns(_confusion_metrics())


def evaluate(
    predictions: DataFrame,
    by: Sequence[str] = RUN_KEYS,
    rarely_tied: Column | None = None,
) -> DataFrame:
    """Compute all ``METRICS``, their underlying counts and the mean probability.

    Tied probabilities are aggregated in one shuffle and ranked in a second. ``rarely_tied`` is a predicate on ``by``
    that selects runs with mostly distinct probabilities. These skip the first shuffle, which only affects performance.
    """
    return evaluate_label_counts(_to_label_counts(predictions, by), by, rarely_tied)


def roc_auc(predictions: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute the exact ROC AUC, counting tied pairs as half. The AUC is null if either class is absent."""
    return evaluate(predictions, by).select(*by, "positives", "negatives", "roc_auc")


def evaluate_label_counts(
    label_counts: DataFrame, by: Sequence[str], rarely_tied: Column | None = None
) -> DataFrame:
    """Compute the same metrics as ``evaluate`` from pre-aggregated ``positives`` and ``negatives`` counts.

    Concordant pairs are counted from the totals of each probability range bucket, treating all rows
    in a bucket as tied, then corrected for the ordering within each bucket.
    """
    score_counts = _bucket_scores(label_counts, by, rarely_tied)
    row_count = F.col("positives") + F.col("negatives")
    bucket_totals = (
        score_counts.withColumn(
            "wins",
            _net_concordant_pairs(
                Window.partitionBy(*by, RANGE_BUCKET).orderBy(PROBABILITY)
            ),
        )
        .groupBy(*by, RANGE_BUCKET)
        .agg(
            *_label_count_aggregates(),
            *_confusion_counts(),
            F.sum(row_count * F.col(PROBABILITY)).alias("probability_sum"),
            F.sum("wins").alias("wins"),
        )
        .withColumn(
            "wins",
            F.col("wins")
            + _doubled_concordant_pairs(Window.partitionBy(*by).orderBy(RANGE_BUCKET)),
        )
    )
    run_totals = bucket_totals.groupBy(*by).agg(
        *(
            F.sum(name).alias(name)
            for name in bucket_totals.drop(*by, RANGE_BUCKET).columns
        )
    )
    metrics = {
        "mean_probability": F.col("probability_sum") / row_count,
        "roc_auc": _share_of_pairs("wins"),
    }
    return run_totals.withColumns(_confusion_metrics() | metrics).drop(
        "wins", "probability_sum"
    )


def approximate_roc_auc(
    predictions: DataFrame, by: Sequence[str] = RUN_KEYS, tolerance: float = 0.005
) -> DataFrame:
    """Compute an ``auc_estimate`` guaranteed to be within ``tolerance`` of the exact ROC AUC.

    Probabilities are counted in fixed-width bins to avoid sorting the predictions. Only pairs within
    the same bin contribute error. Runs whose probabilities are so concentrated that the error bound
    exceeds the tolerance fall back to the exact computation.
    """
    histogram = (
        _to_label_counts(predictions, by)
        .groupBy(*by, F.floor(F.col(PROBABILITY) * AUC_GRID_CELLS).alias("cell"))
        .agg(
            *_label_count_aggregates(),
            (F.min(PROBABILITY) < F.max(PROBABILITY)).alias("is_mixed"),
        )
    )
    estimates = materialise(
        histogram.withColumn(
            "wins", _doubled_concordant_pairs(Window.partitionBy(*by).orderBy("cell"))
        )
        .withColumn(
            "unsure",
            F.when(
                F.col("is_mixed"), _to_decimal("positives") * _to_decimal("negatives")
            ),
        )
        .groupBy(*by)
        .agg(
            *_label_count_aggregates(),
            F.sum("wins").alias("wins"),
            F.sum("unsure").alias("unsure"),
        )
        .withColumn(
            "is_close", F.coalesce(_share_of_pairs("unsure") <= tolerance, F.lit(True))
        )
    )
    result = estimates.filter("is_close").select(
        *by, "positives", "negatives", _share_of_pairs("wins").alias("roc_auc")
    )
    fallback_runs = estimates.filter(~F.col("is_close")).select(*by)
    if not fallback_runs.isEmpty():
        run_hash = F.xxhash64(*by).alias("_run")
        fallback_predictions = lookup_join(
            predictions.select("*", run_hash),
            fallback_runs.select(run_hash).distinct(),
            "_run",
            "inner",
        )
        result = result.unionByName(
            roc_auc(fallback_predictions, by).join(fallback_runs, list(by), "left_semi")
        )
    return result.withColumnRenamed("roc_auc", "auc_estimate")


def roc_curve(predictions: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Return one ROC point per distinct probability, counting the rows of each class at or above that ``threshold``."""
    bucketed_df = bucket_by_value(
        _to_label_counts(predictions, by), PROBABILITY
    ).withColumn(RANGE_BUCKET, -F.col(RANGE_BUCKET))
    score_counts = bucketed_df.groupBy(*by, RANGE_BUCKET, PROBABILITY).agg(
        *_label_count_aggregates()
    )
    points = running_totals(
        score_counts,
        by,
        [F.desc(PROBABILITY)],
        {"tp": F.col("positives"), "fp": F.col("negatives")},
    )
    return points.select(
        *by,
        F.col(PROBABILITY).alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "tp_total").alias("tpr"),
        F.try_divide("fp", "fp_total").alias("fpr"),
    )


def threshold_sweep(
    predictions: DataFrame,
    by: Sequence[str] = RUN_KEYS,
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute false positives, false negatives and the approval rate at each serving threshold.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are exploded.
    """
    max_threshold_met = F.coalesce(
        *(
            F.when(is_high_risk(F.col(PROBABILITY), percent / 100), percent)
            for percent in sorted(percents, reverse=True)
        ),
        F.lit(min(percents) - 1),
    )
    threshold_counts = (
        _to_label_counts(predictions, by)
        .groupBy(*by, max_threshold_met.alias("reached"))
        .agg(*_label_count_aggregates())
    )
    is_flagged = F.col("reached") >= F.col("threshold_percent")
    row_count = F.col("positives") + F.col("negatives")
    approved_count = total(F.when(~is_flagged, row_count))
    false_negatives = total(F.when(~is_flagged, F.col("positives")))
    return (
        threshold_counts.withColumn(
            "threshold_percent", F.explode(F.lit(list(percents)))
        )
        .groupBy(*by, "threshold_percent")
        .agg(
            total(F.when(is_flagged, row_count)).alias("flagged"),
            total(F.when(is_flagged, F.col("negatives"))).alias("good_flagged"),
            false_negatives.alias("risky_missed"),
            (approved_count / F.sum(row_count)).alias("approval_rate"),
            F.try_divide(false_negatives, approved_count).alias("approved_risk_rate"),
        )
    )


def calibration(
    predictions: DataFrame,
    by: Sequence[str] = RUN_KEYS,
    num_bins: int = CALIBRATION_BANDS,
) -> DataFrame:
    """Compute predicted and observed high-risk rates and the Brier score per equal-width probability bin."""
    bin_index = F.greatest(
        F.least(F.floor(num_bins * F.col(PROBABILITY)), F.lit(num_bins - 1)), F.lit(0)
    )
    error = F.col(PROBABILITY) - F.col("positives")
    return (
        _to_label_counts(predictions, by)
        .groupBy(*by, bin_index.cast("int").alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(PROBABILITY).alias("mean_probability"),
            F.avg("positives").alias("observed_rate"),
            F.avg(error * error).alias("brier"),
        )
    )


def _to_label_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    require_columns(predictions, [*by, PROBABILITY, ACTUAL_LABEL])
    probability = F.col(PROBABILITY)
    label = F.col(ACTUAL_LABEL)
    return predictions.filter(
        probability.isNotNull() & ~probability.isNaN() & label.isin(0, 1)
    ).select(
        *by,
        probability,
        label.cast("bigint").alias("positives"),
        (1 - label).cast("bigint").alias("negatives"),
    )


def _bucket_scores(
    label_counts: DataFrame, by: Sequence[str], rarely_tied: Column | None
) -> DataFrame:
    """Range-bucket label counts and sum them per probability. ``rarely_tied`` runs are summed only at bucket boundaries."""
    if rarely_tied is None:
        return (
            bucket_by_value(label_counts, PROBABILITY)
            .groupBy(*by, RANGE_BUCKET, PROBABILITY)
            .agg(*_label_count_aggregates())
        )
    bucketed_df = bucket_by_value(label_counts, PROBABILITY, mark_edges=True)
    skip_aggregation = rarely_tied.eqNullSafe(True) & ~F.col(ON_BOUNDARY)
    aggregated_df = (
        bucketed_df.filter(~skip_aggregation)
        .groupBy(*by, RANGE_BUCKET, PROBABILITY)
        .agg(*_label_count_aggregates())
    )
    # There can be two rows per distinct probability, so spread the sort across up to twice as many tasks.
    num_partitions = 2 * int(
        label_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        bucketed_df.filter(skip_aggregation)
        .drop(ON_BOUNDARY)
        .unionByName(aggregated_df)
        .hint("rebalance", num_partitions, *by, RANGE_BUCKET)
    )


def _label_count_aggregates() -> list[Column]:
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    ]


def _confusion_counts() -> list[Column]:
    predicted_positive = F.col(PROBABILITY) > DECISION_THRESHOLD
    return [
        total(F.when(predicted_positive, F.col("positives"))).alias("tp"),
        total(F.when(predicted_positive, F.col("negatives"))).alias("fp"),
        total(F.when(~predicted_positive, F.col("positives"))).alias("fn"),
        total(F.when(~predicted_positive, F.col("negatives"))).alias("tn"),
    ]


def _confusion_metrics() -> dict[str, Column]:
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal, since products of counts overflow 64 bits at a few billion rows."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(18, 0)")


def _doubled_concordant_pairs(ascending_window: WindowSpec) -> Column:
    """Count each of a row's positives twice per lower-ranked negative and once per tied negative in the same row."""
    negatives_below = F.sum("negatives").over(ascending_window) - F.col("negatives")
    return _to_decimal("positives") * _to_decimal(
        2 * negatives_below + F.col("negatives")
    )


def _net_concordant_pairs(ascending_window: WindowSpec) -> Column:
    """Return per-row terms that sum to concordant minus discordant pairs. Ties cancel out, even across rows."""
    concordant_or_tied = _to_decimal("positives") * _to_decimal(
        F.sum("negatives").over(ascending_window)
    )
    discordant_or_tied = _to_decimal("negatives") * _to_decimal(
        F.sum("positives").over(ascending_window)
    )
    return concordant_or_tied - discordant_or_tied


def _share_of_pairs(doubled_pairs_column: str) -> Column:
    return F.try_divide(
        F.col(doubled_pairs_column).cast("double"),
        2.0 * F.col("positives") * F.col("negatives"),
    )
