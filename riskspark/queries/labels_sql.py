"""DuckDB SQL equivalents of the label queries."""

from riskspark.queries.features_sql import RFM

BEHAVIOUR_SCORES = """
SELECT customer_id, 10 * (coalesce(sum(fraud_result), 0) / count(*)) AS fraud_term,
       1 / nullif(count(DISTINCT product_id), 0) AS product_term,
       abs(avg(hour(transaction_start_time)) - 12) / 12 AS hour_term,
       fraud_term + product_term + hour_term AS risk_score
FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

BEHAVIOUR_LABEL = f"""
SELECT customer_id, risk_score, threshold,
       CASE WHEN hour_term IS NULL THEN 0 WHEN product_term IS NULL THEN 1
            ELSE (risk_score >= threshold - 1e-9)::INT END AS is_high_risk
FROM (SELECT *, quantile_cont(risk_score, 0.7) OVER () AS threshold FROM ({BEHAVIOUR_SCORES}))
"""

TRAINING_DATASET = f"SELECT rfm.*, is_high_risk FROM ({RFM}) rfm JOIN ({BEHAVIOUR_LABEL}) USING (customer_id)"

SUPPLIED_LABELS = f"SELECT rfm.*, is_high_risk FROM ({RFM}) rfm JOIN labelled_customers USING (customer_id)"

LABEL_DISTRIBUTION = f"""
WITH sizes AS (
    SELECT is_high_risk, count(*) AS c, sum(count(*)) OVER () AS n FROM ({BEHAVIOUR_LABEL}) GROUP BY is_high_risk
),
floors AS (SELECT *, (n + 4) // 5 AS t, t * c // n AS sure, t * c % n AS remainder FROM sizes),
quotas AS (
    SELECT *, sure + (row_number() OVER (ORDER BY remainder DESC, is_high_risk) <= t - sum(sure) OVER ())::INT AS held
    FROM floors
),
subsets AS (
    SELECT unnest(['all', 'train', 'test']) AS subset, is_high_risk, unnest([c, c - held, held])::BIGINT AS customers
    FROM quotas
)
SELECT *, customers / sum(customers) OVER (PARTITION BY subset) AS share FROM subsets WHERE customers > 0
"""

LABEL_MIGRATION = f"""
SELECT CASE earlier.is_high_risk WHEN 1 THEN 'high' WHEN 0 THEN 'low' ELSE 'absent' END AS earlier_state,
       CASE today.is_high_risk WHEN 1 THEN 'high' WHEN 0 THEN 'low' ELSE 'absent' END AS current_state,
       count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY earlier_state) AS share
FROM labelled_customers earlier FULL JOIN ({BEHAVIOUR_LABEL}) today USING (customer_id)
GROUP BY earlier_state, current_state
"""

HIGH_RISK_EXPOSURE = f"""
SELECT provider_id, channel_id, count(*) AS row_count, sum(debit) AS debit_total,
       count(*) FILTER (is_high_risk = 1) AS high_risk_rows,
       coalesce(sum(debit) FILTER (is_high_risk = 1), 0) AS high_risk_debit_total,
       count(DISTINCT customer_id) FILTER (is_high_risk = 1) AS high_risk_customers
FROM (SELECT *, CASE WHEN amount > 0 AND NOT isnan(amount) THEN amount ELSE 0 END AS debit FROM payments)
LEFT JOIN ({BEHAVIOUR_LABEL}) USING (customer_id)
GROUP BY provider_id, channel_id
"""

SEGMENT_RISK_SCORES = f"""
WITH segments AS (
    SELECT customer_id, product_category AS segment FROM payments WHERE product_category IS NOT NULL
    GROUP BY customer_id, product_category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category) = 1
),
means AS (
    SELECT segment, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
           avg(monetary_total) AS mean_monetary
    FROM ({RFM}) JOIN segments USING (customer_id) WHERE recency IS NOT NULL GROUP BY segment
),
scored AS (
    SELECT *, coalesce(mean_recency / nullif(max(mean_recency) OVER (), 0), 0)
              - coalesce(mean_frequency / nullif(max(mean_frequency) OVER (), 0), 0)
              - coalesce(mean_monetary / nullif(max(mean_monetary) OVER (), 0), 0) AS risk_score
    FROM means
)
SELECT *, row_number() OVER (ORDER BY risk_score DESC, segment) = 1 AS is_riskiest FROM scored
"""

LABEL_OUTCOMES = """
WITH timed AS (
    SELECT *, date_trunc('month', transaction_start_time)::DATE AS month,
           if(amount > 0 AND NOT isnan(amount), amount, 0) AS debit
    FROM payments WHERE customer_id IS NOT NULL AND transaction_start_time IS NOT NULL
),
scores AS (
    SELECT snapshot_date, customer_id,
           10 * (coalesce(sum(fraud_result), 0) / count(*)) + 1 / nullif(count(DISTINCT product_id), 0)
           + abs(avg(hour(transaction_start_time)) - 12) / 12 AS score
    FROM timed JOIN (SELECT DISTINCT month AS snapshot_date FROM timed) ON month < snapshot_date GROUP BY ALL
),
outcomes AS (
    SELECT month AS snapshot_date, customer_id, sum(debit) AS debits, sum(debit) FILTER (fraud_result = 1) AS frauds
    FROM timed GROUP BY ALL
)
SELECT snapshot_date, coalesce((score >= threshold - 1e-9)::INT, 1) AS is_high_risk, threshold, count(*) AS customers,
       count(debits) AS active_customers, count(frauds) AS fraud_customers,
       coalesce(sum(debits), 0) AS debit_total, coalesce(sum(frauds), 0) AS fraud_debit_total
FROM (SELECT *, quantile_cont(score, 0.7) OVER (PARTITION BY snapshot_date) AS threshold FROM scores)
LEFT JOIN outcomes USING (snapshot_date, customer_id) GROUP BY ALL
"""
