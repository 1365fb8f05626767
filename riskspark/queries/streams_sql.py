"""DuckDB SQL for the final output of streaming jobs that have no equivalent batch query."""

from riskspark.queries.scoring_sql import (
    RESPONSE_COLUMNS,
    VALID_REQUESTS,
    score_rows_sql,
)

DAILY_FRAUD = """
SELECT transaction_start_time::DATE AS transaction_date, provider_id, count(*) AS row_count,
       coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS total_amount,
       coalesce(sum(fraud_result), 0)::BIGINT AS fraud_count, 100 * avg(fraud_result) AS fraud_percent
FROM payments WHERE transaction_start_time IS NOT NULL GROUP BY ALL
"""

LATEST_DECISIONS = f"""
SELECT customer_id, request_id, received_at, {RESPONSE_COLUMNS} FROM ({score_rows_sql(VALID_REQUESTS)}) WHERE named_customer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, request_id DESC) = 1
"""

HOURLY_HEALTH = f"""
SELECT date_trunc('hour', score_requests.received_at) AS hour_start, count(*) AS requests,
       count(*) - count(p) AS rejected, count(*) FILTER (p >= 0.5) AS high_risk,
       avg((p >= 0.5)::INT) AS high_risk_share, avg(p) AS mean_probability
FROM score_requests LEFT JOIN ({score_rows_sql(VALID_REQUESTS)}) USING (request_id) GROUP BY ALL
"""
