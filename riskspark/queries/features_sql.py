"""DuckDB SQL equivalents of the feature queries."""


def customer_features_sql(table: str, snapshot: str | None = None) -> str:
    """Build SQL that aggregates a transaction table into per-customer features."""
    snapshot = snapshot or f"(SELECT max(transaction_start_time) FROM {table})"
    return f"""
    SELECT customer_id, coalesce(sum(x), 0) AS total_amount, avg(x) AS avg_amount,
           coalesce(stddev_samp(x), 0) AS std_amount, count(x) AS transaction_count, count(*) AS frequency,
           floor((epoch_us({snapshot}) - epoch_us(max(transaction_start_time))) / 86400e6)::BIGINT AS recency
    FROM (SELECT *, CASE WHEN NOT isnan(amount) THEN amount END AS x FROM {table})
    WHERE customer_id IS NOT NULL GROUP BY customer_id
    """


CUSTOMER_FEATURES = customer_features_sql("payments")

RFM = f"SELECT customer_id, recency, frequency, abs(total_amount) AS monetary_total FROM ({CUSTOMER_FEATURES})"

RFM_SNAPSHOT = f"""
SELECT customer_id, recency, frequency, abs(total_amount) AS monetary_total
FROM ({customer_features_sql("payments", "TIMESTAMP '2024-03-01'")})
"""

TIME_FEATURES = """
SELECT transaction_id, t AS transaction_start_time, hour(t)::INT AS transaction_hour, day(t)::INT AS transaction_day,
       month(t)::INT AS transaction_month, year(t)::INT AS transaction_year,
       (isodow(t) - 1)::INT AS transaction_dayofweek, CASE WHEN isodow(t) > 5 THEN 1 ELSE 0 END AS transaction_weekend
FROM (SELECT transaction_id, transaction_start_time AS t FROM payments)
"""

FRAUD_STATS = """
SELECT customer_id, coalesce(sum(fraud_result), 0)::BIGINT AS fraud_count, count(*) AS total_transactions,
       fraud_count / total_transactions AS fraud_rate
FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

BEHAVIOUR_PATTERNS = """
SELECT customer_id, count(DISTINCT product_id) AS unique_products, count(DISTINCT channel_id) AS unique_channels,
       avg(hour(transaction_start_time)) AS avg_transaction_hour
FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def correlation_sql(table: str, col_a: str, col_b: str) -> str:
    """Build SQL returning one row with both column names, their ``pair_count`` and Pearson correlation ``r``."""
    return f"""
    SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS pair_count,
           CASE WHEN min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}) THEN corr({col_a}, {col_b}) END AS r
    FROM {table} WHERE NOT isnan({col_a}::DOUBLE) AND NOT isnan({col_b}::DOUBLE)
    """


_FEATURES = (
    "total_amount",
    "avg_amount",
    "std_amount",
    "transaction_count",
    "frequency",
    "recency",
)

CUSTOMER_FEATURE_CORRELATION = f"""
WITH features AS ({CUSTOMER_FEATURES})
SELECT column_a AS feature_a, column_b AS feature_b, pair_count, r
FROM ({" UNION ALL ".join(correlation_sql("features", a, b) for a in _FEATURES for b in _FEATURES if a < b)})
"""

DOMINANT_CUSTOMERS = """
SELECT customer_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id
QUALIFY row_estimate * 200 >= total_rows
"""

MONTH_END_RFM = """
WITH snapshots AS (
    SELECT DISTINCT (date_trunc('month', transaction_start_time) + INTERVAL 1 MONTH)::TIMESTAMP AS taken FROM payments
)
SELECT taken::DATE AS snapshot_date, customer_id,
       floor((epoch_us(taken) - epoch_us(max(transaction_start_time))) / 86400e6)::BIGINT AS recency,
       count(*) AS frequency, abs(coalesce(sum(amount) FILTER (NOT isnan(amount)), 0)) AS monetary_total
FROM payments JOIN snapshots ON transaction_start_time < taken
WHERE customer_id IS NOT NULL GROUP BY taken, customer_id
"""
