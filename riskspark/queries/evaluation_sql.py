"""DuckDB SQL equivalents of the evaluation queries."""

_SCORES = "SELECT * FROM holdout_scores WHERE NOT isnan(probability) AND actual_label IS NOT NULL"


def roc_auc_sql(scores_sql: str) -> str:
    """Build SQL for each run's ROC-AUC using the rank-sum formula, with average ranks for ties."""
    return f"""
    SELECT run_id, sum(actual_label)::BIGINT AS positives, sum(1 - actual_label)::BIGINT AS negatives,
           (sum(mean_rank * actual_label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
        FROM ({scores_sql}) WINDOW rising AS (PARTITION BY run_id ORDER BY probability)
    )
    GROUP BY run_id
    """


def round_probability_sql(probability: str) -> str:
    """Build SQL that rounds a probability half-even to four places, based on its decimal representation."""
    return f"round_even(({probability}::DECIMAL(18, 16)::DECIMAL(38, 16) * 10000)::DOUBLE, 0) / 10000"


ROC_AUC = roc_auc_sql(_SCORES)

CLASSIFICATION_METRICS = f"""
SELECT run_id, count(*) FILTER (probability > 0.5 AND actual_label = 1) AS tp,
       count(*) FILTER (probability > 0.5 AND actual_label = 0) AS fp,
       count(*) FILTER (probability <= 0.5 AND actual_label = 1) AS fn,
       count(*) FILTER (probability <= 0.5 AND actual_label = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM ({_SCORES}) GROUP BY run_id
"""

ROC_CURVE = f"""
SELECT run_id, probability AS threshold,
       (sum(ones) OVER falling)::BIGINT AS tp, (sum(zeros) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(ones) OVER run, 0) AS tpr, fp / nullif(sum(zeros) OVER run, 0) AS fpr
FROM (
    SELECT run_id, probability, sum(actual_label) AS ones, sum(1 - actual_label) AS zeros FROM ({_SCORES}) GROUP BY ALL
)
WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY probability DESC)
"""

THRESHOLD_SWEEP = f"""
SELECT run_id, threshold_percent, count(*) FILTER (is_flagged) AS flagged,
       count(*) FILTER (is_flagged AND actual_label = 0) AS good_flagged,
       count(*) FILTER (NOT is_flagged AND actual_label = 1) AS risky_missed,
       1 - flagged / count(*) AS approval_rate, risky_missed / nullif(count(*) - flagged, 0) AS approved_risk_rate
FROM (
    SELECT *, probability >= threshold_percent / 100 AS is_flagged
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_percent FROM ({_SCORES}))
)
GROUP BY run_id, threshold_percent
"""

CALIBRATION = f"""
SELECT run_id, greatest(0, least(9, floor(10 * probability)))::INT AS band, count(*) AS row_count,
       avg(probability) AS mean_probability, avg(actual_label) AS observed_rate,
       avg(pow(probability - actual_label, 2)) AS brier
FROM ({_SCORES}) GROUP BY ALL
"""

_METRICS = f"({CLASSIFICATION_METRICS}) JOIN ({ROC_AUC}) USING (run_id)"

MODEL_COMPARISON = f"""
SELECT run_id, session_id, model_type, accuracy, precision, recall, f1, roc_auc,
       row_number() OVER (
           PARTITION BY session_id
           ORDER BY roc_auc DESC NULLS LAST, model_type IS DISTINCT FROM 'random_forest', run_id
       ) = 1 AS is_best
FROM {_METRICS} JOIN model_runs USING (run_id)
"""

RUN_RECORDS = f"""
SELECT run_id, experiment, model_type, params, saved_at IS NOT NULL AS has_model,
       accuracy, precision, recall, f1, roc_auc
FROM {_METRICS} RIGHT JOIN model_runs USING (run_id)
"""

RISK_DECISIONS = f"""
SELECT run_id, customer_id, (probability >= 0.5)::INT AS is_high_risk,
       CASE WHEN probability >= 0.5 THEN 'high' ELSE 'low' END AS risk_level, {round_probability_sql("probability")} AS risk_probability
FROM holdout_scores WHERE NOT isnan(probability)
"""

AUC_GAPS = f"""
WITH clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM ({_SCORES})) JOIN model_runs USING (run_id)
    QUALIFY count(*) OVER (PARTITION BY run_id, customer_id) = 1
),
shared AS (
    SELECT l.run_id AS logistic_run_id, f.run_id AS forest_run_id, session_id, customer_id, actual_label AS y,
           l.probability AS by_logistic, f.probability AS by_forest
    FROM clean l JOIN clean f USING (session_id, customer_id, actual_label)
    WHERE l.model_type = 'logistic_regression' AND f.model_type = 'random_forest'
),
placed AS (
    SELECT logistic_run_id, forest_run_id, own.session_id, own.customer_id, own.y,
           avg((1 + sign(own.by_logistic - other.by_logistic) * (own.y - other.y)) / 2) AS logistic,
           avg((1 + sign(own.by_forest - other.by_forest) * (own.y - other.y)) / 2) AS forest
    FROM shared own JOIN shared other USING (logistic_run_id, forest_run_id) WHERE own.y <> other.y GROUP BY ALL
)
SELECT logistic_run_id, forest_run_id, session_id, count(*) AS customers,
       avg(logistic) FILTER (y = 1) AS logistic_auc, avg(forest) FILTER (y = 1) AS forest_auc,
       forest_auc - logistic_auc AS auc_gap,
       sqrt(var_samp(forest - logistic) FILTER (y = 1) / sum(y)
            + var_samp(forest - logistic) FILTER (y = 0) / sum(1 - y)) AS std_error,
       abs(auc_gap) > 1.96 * std_error + 1e-9 AS is_significant
FROM placed GROUP BY logistic_run_id, forest_run_id, session_id HAVING sum(y) >= 2 AND sum(1 - y) >= 2
"""
