"""DuckDB SQL equivalents of the data profiling queries."""

from collections.abc import Iterable

from riskspark.queries.features_sql import correlation_sql
from riskspark.schema import TRANSACTION_FIELDS

_COLUMN_TYPES = {field.name: field.data_type for field in TRANSACTION_FIELDS} | {
    "load_date": "date"
}
_NUMERIC_COLUMNS = (
    "amount",
    "abs_value",
    "country_code",
    "pricing_strategy",
    "fraud_result",
)
_STRING_COLUMNS = [
    name for name, data_type in _COLUMN_TYPES.items() if data_type == "string"
]


def _union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(queries)


def _completeness_sql(column_no: int, name: str) -> str:
    role = (
        "categorical"
        if name in _STRING_COLUMNS
        else "numeric" if name in _NUMERIC_COLUMNS else "other"
    )
    nan_filter = (
        f"FILTER (NOT isnan({name}))" if _COLUMN_TYPES[name] == "double" else ""
    )
    return f"""
    SELECT '{name}' AS column_name, {column_no} AS column_no, '{_COLUMN_TYPES[name]}' AS data_type, '{role}' AS column_role,
           count(*) AS total_rows, count({name}) {nan_filter} AS present_count
    FROM payments
    """


_COMPLETENESS = _union_all(
    _completeness_sql(column_no, name)
    for column_no, name in enumerate(_COLUMN_TYPES, start=1)
)
_NUMERIC_VALUES = _union_all(
    f"SELECT '{name}' AS column_name, if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE) AS x FROM payments"
    for name in _NUMERIC_COLUMNS
)
_STRING_VALUES = _union_all(
    f"SELECT '{name}' AS column_name, {name} AS category FROM payments"
    for name in _STRING_COLUMNS
)

_STATISTICS = f"""
WITH numbers AS ({_NUMERIC_VALUES}),
boxes AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM numbers GROUP BY column_name
)
SELECT boxes.*, count(x) AS present_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, max(x) AS maximum,
       CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew,
       least(min(x) FILTER (x >= low_fence), q1) AS whisker_low,
       greatest(max(x) FILTER (x <= high_fence), q3) AS whisker_high,
       count(*) FILTER (x < low_fence OR x > high_fence) AS outlier_count,
       100 * outlier_count / count(*) AS outlier_percent
FROM numbers JOIN boxes USING (column_name) GROUP BY boxes.column_name, q1, median, q3, low_fence, high_fence
"""

_FREQUENCIES = f"""
SELECT column_name, category, count(*) AS row_count, count(*) OVER (PARTITION BY column_name) AS distinct_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT AS place
FROM ({_STRING_VALUES}) WHERE category IS NOT NULL GROUP BY column_name, category
"""

OVERVIEW = f"""
SELECT column_name, column_no, data_type, column_role,
       (count(*) OVER (PARTITION BY data_type))::INT AS same_type_columns, total_rows, present_count
FROM ({_COMPLETENESS})
"""

MISSING_VALUES = f"""
SELECT column_name, total_rows - present_count AS missing_count, 100 * missing_count / total_rows AS missing_percent,
       (row_number() OVER (ORDER BY present_count, column_name))::INT AS place
FROM ({_COMPLETENESS}) WHERE present_count < total_rows
"""

NUMERIC_SUMMARY = f"SELECT column_name, present_count, mean, std, minimum, q1, median, q3, maximum FROM ({_STATISTICS})"

SHAPE = f"SELECT column_name, mean, median, skew FROM ({_STATISTICS})"

BOX_PLOTS = f"SELECT column_name, q1, median, q3, whisker_low, whisker_high, outlier_count FROM ({_STATISTICS})"

OUTLIER_SUMMARY = f"""
SELECT column_name, outlier_count, outlier_percent, minimum, q1, median, q3, maximum FROM ({_STATISTICS})
"""

OUTLIER_ROWS = f"""
SELECT transaction_id, customer_id, amount, CASE WHEN amount < low_fence THEN 'low' ELSE 'high' END AS side,
       CASE WHEN amount < low_fence THEN low_fence ELSE high_fence END AS fence
FROM payments JOIN ({_STATISTICS}) ON amount NOT BETWEEN low_fence AND high_fence
WHERE column_name = 'amount' AND NOT isnan(amount)
"""

HISTOGRAMS = f"""
WITH numbers AS (SELECT * FROM ({_NUMERIC_VALUES}) WHERE x IS NOT NULL),
spans AS (
    SELECT column_name, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM numbers GROUP BY column_name
),
counts AS (
    SELECT column_name, least(floor(30 * (x - lo) / (hi - lo)) + 1, 30)::INT AS bin_no, count(*) AS n
    FROM numbers JOIN spans USING (column_name) GROUP BY ALL
)
SELECT column_name, bin_no, lo + (bin_no - 1) * (hi - lo) / 30 AS bin_low, lo + bin_no * (hi - lo) / 30 AS bin_high,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(1, 31))::INT AS bin_no FROM spans) LEFT JOIN counts USING (column_name, bin_no)
"""

CARDINALITY = f"SELECT column_name, count(DISTINCT category) AS distinct_count FROM ({_STRING_VALUES}) GROUP BY ALL"

VALUE_COUNTS = f"SELECT column_name, category, row_count FROM ({_FREQUENCIES}) WHERE distinct_count <= 10"

TOP_CATEGORIES = f"""
SELECT column_name, place, category, row_count FROM ({_FREQUENCIES}) WHERE distinct_count <= 20 AND place <= 10
"""

CONCENTRATION = f"""
SELECT column_name, category, row_count, row_count / sum(row_count) OVER whole AS share, place,
       sum(row_count) OVER (whole ORDER BY place) / sum(row_count) OVER whole AS cumulative_share
FROM ({_FREQUENCIES}) WHERE column_name IN ('provider_id', 'channel_id', 'product_category')
WINDOW whole AS (PARTITION BY column_name)
"""

CORRELATIONS = f"""
WITH half AS MATERIALIZED ({_union_all(correlation_sql("payments", a, b) for a in _NUMERIC_COLUMNS for b in _NUMERIC_COLUMNS if a <= b)})
SELECT * FROM half UNION SELECT column_b, column_a, pair_count, r FROM half
"""

STRONG_CORRELATIONS = f"""
SELECT (row_number() OVER (ORDER BY r DESC, column_a, column_b))::INT AS place, column_a, column_b, r
FROM ({CORRELATIONS}) WHERE column_a <> column_b AND abs(r) > 0.5 AND r < 1 - 1e-12 QUALIFY place <= 10
"""

HEADLINE = f"""
SELECT totals.*, mean AS amount_mean, median AS amount_median, skew AS amount_skew
FROM (
    SELECT count(*) AS total_rows, count(DISTINCT customer_id) AS customers,
           coalesce(sum(fraud_result), 0)::BIGINT AS fraud_count, 100 * avg(fraud_result) AS fraud_percent
    FROM payments
) totals LEFT JOIN ({_STATISTICS}) ON column_name = 'amount'
"""

COLUMN_SUMMARY = f"""
SELECT column_name, fill.present_count, total_rows - fill.present_count AS missing_count, distinct_count,
       mean, std, minimum, q1, median, q3, maximum, outlier_count
FROM ({_COMPLETENESS}) fill LEFT JOIN ({CARDINALITY}) USING (column_name) LEFT JOIN ({_STATISTICS}) USING (column_name)
"""

FRAUD_BY_AMOUNT_BAND = """
SELECT CASE WHEN abs(amount) < 1 THEN 0 ELSE pow(10, length(floor(abs(amount))::HUGEINT::VARCHAR) - 1) END AS band_low,
       count(*) AS row_count, sum(fraud_result)::BIGINT AS fraud_count, fraud_count / row_count AS fraud_rate,
       fraud_count / nullif(sum(fraud_count) OVER (), 0) AS fraud_share
FROM payments WHERE NOT isnan(amount) AND fraud_result IS NOT NULL GROUP BY band_low
"""
