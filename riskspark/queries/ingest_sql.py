"""DuckDB SQL equivalents of the CSV ingestion queries."""

from riskspark.queries.features_sql import customer_features_sql

_VALIDATED_LINES = r"""
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM export_lines
),
headers AS (SELECT file_name, fields AS names FROM split WHERE line_no = 1),
cells AS (
    SELECT line_id, file_name, line_no, names, list_transform(
        fields, lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN f END
    ) AS cell
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no <> 1 AND line_text <> ''
),
timed AS (
    SELECT *, cell[list_position(names, 'TransactionStartTime')] AS written,
           CASE WHEN regexp_full_match(
               written, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?'
           ) THEN try_cast(regexp_extract(written, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP) END AS clock
    FROM cells
),
checked AS (
    SELECT file_name, count(line_id) AS data_rows,
           coalesce(array_to_string(list_filter(
               ['CustomerId', 'Amount', 'TransactionStartTime'],
               lambda needed: NOT list_contains(coalesce(headers.names, []), needed)
           ), ','), '') AS missing_columns,
           count(written) - count(clock) AS bad_times,
           min(line_no) FILTER (written IS NOT NULL AND clock IS NULL) AS first_bad_line
    FROM (SELECT DISTINCT file_name FROM export_lines)
    LEFT JOIN headers USING (file_name) LEFT JOIN timed USING (file_name)
    GROUP BY file_name, headers.names
)
"""


def _string_field_sql(header: str) -> str:
    return f"cell[list_position(names, '{header}')]"


def _integer_field_sql(header: str, data_type: str) -> str:
    return rf"try_cast(regexp_extract({_string_field_sql(header)}, '^\s*[+-]?\d+\s*$') AS {data_type})"


def _finite_double_field_sql(header: str) -> str:
    value = rf"try_cast(regexp_extract({_string_field_sql(header)}, '^[\s\d.eE+-]+$') AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


TYPED_LINES = f"""
{_VALIDATED_LINES},
typed AS (
    SELECT file_name, line_id, {_string_field_sql("TransactionId")} AS transaction_id, {_string_field_sql("BatchId")} AS batch_id,
           {_string_field_sql("AccountId")} AS account_id, {_string_field_sql("SubscriptionId")} AS subscription_id,
           {_integer_field_sql("CustomerId", "BIGINT")} AS customer_id, {_integer_field_sql("CountryCode", "INT")} AS country_code,
           {_string_field_sql("ProviderId")} AS provider_id, {_string_field_sql("ProductId")} AS product_id,
           {_string_field_sql("ProductCategory")} AS product_category, {_string_field_sql("ChannelId")} AS channel_id,
           {_finite_double_field_sql("Amount")} AS amount, {_finite_double_field_sql("Value")} AS abs_value, clock AS transaction_start_time,
           {_integer_field_sql("PricingStrategy", "INT")} AS pricing_strategy, {_integer_field_sql("FraudResult", "INT")} AS fraud_result
    FROM timed JOIN checked USING (file_name) WHERE missing_columns = '' AND bad_times = 0
)
"""

# Normalise the raw timestamp: convert slash-separated dates to ISO format and add missing seconds.
_NORMALISED_TIME = r"""regexp_replace(regexp_replace(regexp_replace(
    cell[list_position(names, 'TransactionStartTime')], '^(\d{4})/(\d\d)/(\d\d)', '\1-\2-\3'),
    '^(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2'), '^(.{11}\d\d:\d\d)($|[Z+-])', '\1:00\2')"""

EXPORTED_RFM = f"""
WITH {_VALIDATED_LINES.replace(_string_field_sql("TransactionStartTime"), _NORMALISED_TIME)},
typed AS (
    SELECT {_string_field_sql("CustomerId")} AS customer_id, {_finite_double_field_sql("Amount")} AS amount, clock AS transaction_start_time
    FROM timed JOIN checked USING (file_name) WHERE missing_columns = '' AND bad_times = 0
)
SELECT customer_id, recency, frequency, abs(total_amount) AS monetary_total FROM ({customer_features_sql("typed")})
"""

LOADED_TRANSACTIONS = f"WITH {TYPED_LINES} SELECT * EXCLUDE (file_name) FROM typed"

LOADED_CUSTOMER_FEATURES = f"WITH {TYPED_LINES} {customer_features_sql('typed')}"

FILE_TOTALS = f"""
WITH {TYPED_LINES}
SELECT file_name, count(*) AS loaded_rows, count(DISTINCT customer_id) AS customers,
       coalesce(sum(amount), 0) AS total_amount,
       min(transaction_start_time) AS first_time, max(transaction_start_time) AS last_time
FROM typed GROUP BY file_name
"""

FILE_VERDICTS = f"""
WITH {_VALIDATED_LINES}
SELECT *, CASE WHEN missing_columns <> '' THEN 'missing_columns' WHEN bad_times > 0 THEN 'bad_times'
               WHEN data_rows = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM checked
"""

PARSED_TIMES = f"""
WITH {_VALIDATED_LINES}
SELECT line_id, clock AS transaction_start_time,
       CASE WHEN written IS NULL THEN 'missing' WHEN clock IS NULL THEN 'bad' ELSE 'parsed' END AS outcome
FROM timed WHERE list_contains(names, 'TransactionStartTime')
"""
