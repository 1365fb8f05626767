"""DuckDB SQL equivalents of the encoding queries."""

from riskspark.queries.features_sql import CUSTOMER_FEATURES, RFM

_FEATURES = ("recency", "frequency", "monetary_total")
_CATEGORIES = ("product_category", "channel_id", "provider_id")
_MATRIX_NUMERIC_FEATURES = (
    "recency",
    "frequency",
    "total_amount",
    "avg_amount",
    "std_amount",
    "transaction_count",
    "transaction_hour",
    "transaction_day",
)

LABELLED_FEATURES = """
SELECT customer_id, recency::DOUBLE AS recency, frequency::DOUBLE AS frequency,
       if(isnan(monetary_total), NULL, monetary_total) AS monetary_total, is_high_risk
FROM labelled_customers
"""


def unpivot_features_sql(source_sql: str) -> str:
    """Return SQL that unpivots each source row into one row per ``feature``, with its value in ``x``."""
    return f"SELECT *, unnest({list(_FEATURES)}) AS feature, unnest([{', '.join(_FEATURES)}]) AS x FROM ({source_sql})"


def _impute_median_sql(name: str) -> str:
    return f"coalesce({name}, median({name}::DOUBLE) OVER ()) AS {name}"


def _standardise_sql(name: str) -> str:
    return f"""
    CASE WHEN min({name}) OVER () = max({name}) OVER () THEN {name} * 0
         ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}
    """


def _impute_mode_sql(name: str) -> str:
    mode_sql = f"SELECT p.{name} FROM payments p WHERE p.{name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({name}, ({mode_sql})) AS {name}"


def _one_hot_sql(name: str, fitted_on: str = "true") -> str:
    categories_sql = f"SELECT coalesce(list_sort(list_distinct(list(p.{name}))), []) FROM payments p WHERE {fitted_on}"
    return f"list_transform(({categories_sql}), lambda slot: (slot IS NOT DISTINCT FROM {name})::INT)"


MEDIAN_IMPUTED = f"SELECT customer_id, {', '.join(map(_impute_median_sql, _FEATURES))} FROM ({LABELLED_FEATURES})"

STANDARDISED = f"SELECT customer_id, {', '.join(map(_standardise_sql, _FEATURES))} FROM ({LABELLED_FEATURES})"

MODE_IMPUTED = f"SELECT transaction_id, {', '.join(map(_impute_mode_sql, _CATEGORIES))} FROM payments"

_BEFORE_CUTOFF = "p.load_date < DATE '2024-04-01'"

ONE_HOT = f"""
SELECT transaction_id, {_one_hot_sql("product_category", _BEFORE_CUTOFF)} AS category_flags,
       {_one_hot_sql("channel_id", _BEFORE_CUTOFF)} AS channel_flags, {_one_hot_sql("provider_id", _BEFORE_CUTOFF)} AS provider_flags
FROM payments
"""

FEATURE_MATRIX = f"""
WITH inputs AS (
    SELECT *, hour(transaction_start_time) AS transaction_hour, day(transaction_start_time) AS transaction_day
    FROM payments LEFT JOIN ({CUSTOMER_FEATURES}) USING (customer_id)
),
filled AS (
    SELECT transaction_id, {", ".join(map(_impute_median_sql, _MATRIX_NUMERIC_FEATURES))}, {", ".join(map(_impute_mode_sql, _CATEGORIES))}
    FROM inputs
)
SELECT transaction_id, {", ".join(map(_standardise_sql, _MATRIX_NUMERIC_FEATURES))},
       {" || ".join(map(_one_hot_sql, _CATEGORIES))} AS category_flags
FROM filled
"""

# Candidate cut points for each feature and bin count k.
CANDIDATE_CUTS = f"""
observed AS ({unpivot_features_sql(LABELLED_FEATURES)}),
sorted AS (SELECT feature, coalesce(list(x ORDER BY x) FILTER (x IS NOT NULL), []) AS xs FROM observed GROUP BY ALL),
candidates AS (
    SELECT feature, k, list_sort(list_distinct(list_filter(
        list_transform(range(1, k), lambda j: xs[j * (len(xs) - 1) // k + 1]), lambda cut: cut < xs[-1]
    ))) AS cuts
    FROM (SELECT *, unnest(range(2, 21)) AS k FROM sorted)
)
"""

BIN_NUMBER = "CASE WHEN x IS NULL THEN 0 ELSE len(list_filter(cuts, lambda cut: cut < x)) + 1 END::INT"

_BIN_CTES = f"""
{CANDIDATE_CUTS},
counted AS (
    SELECT feature, k, cuts, {BIN_NUMBER} AS bin_no, count(*) AS customers, sum(is_high_risk)::BIGINT AS high_risk
    FROM observed JOIN candidates USING (feature) GROUP BY ALL
),
moves AS (
    SELECT feature, k, high_risk / customers - lag(high_risk / customers) OVER rising AS move
    FROM counted WHERE bin_no > 0 WINDOW rising AS (PARTITION BY feature, k ORDER BY bin_no)
),
eligible AS (
    SELECT feature, k FROM moves GROUP BY ALL HAVING min(move) > 0 OR max(move) < 0 UNION SELECT feature, 2 FROM sorted
),
shares AS (
    SELECT *, customers - high_risk AS low_risk, high_risk / sum(high_risk) OVER whole AS high_share,
           (customers - high_risk) / sum(customers - high_risk) OVER whole AS low_share
    FROM counted JOIN (SELECT feature, max(k) AS k FROM eligible GROUP BY feature) USING (feature, k)
    WINDOW whole AS (PARTITION BY feature)
),
bins AS (
    SELECT *, CASE WHEN high_risk * low_risk > 0 THEN ln(high_share / low_share) ELSE 0 END AS woe,
           CASE WHEN woe = 0 THEN 0 ELSE (high_share - low_share) * woe END AS bin_iv
    FROM shares
)
"""

MONOTONIC_BINS = f"""
WITH {_BIN_CTES}
SELECT feature, bin_no, CASE WHEN bin_no > 1 THEN cuts[bin_no - 1] END AS lower_cut, cuts[bin_no] AS upper_cut,
       customers, high_risk / customers AS high_risk_rate
FROM bins
"""

WOE_TABLE = f"""
WITH {_BIN_CTES}
SELECT feature, bin_no, high_risk, low_risk, woe, bin_iv, sum(bin_iv) OVER (PARTITION BY feature) AS feature_iv
FROM bins
"""


def _woe_encode_sql(source_sql: str, key_cols: str) -> str:
    woe_exprs = (
        f"coalesce(max(woe) FILTER (feature = '{name}'), 0) AS {name}_woe"
        for name in _FEATURES
    )
    return f"""
    WITH {_BIN_CTES},
    placed AS (
        SELECT {key_cols}, feature, {BIN_NUMBER} AS bin_no
        FROM ({unpivot_features_sql(source_sql)}) JOIN (SELECT DISTINCT feature, cuts FROM bins) USING (feature)
    )
    SELECT {key_cols}, {", ".join(woe_exprs)} FROM placed LEFT JOIN bins USING (feature, bin_no) GROUP BY {key_cols}
    """


LABELLED_WOE_FEATURES = _woe_encode_sql(LABELLED_FEATURES, "customer_id, is_high_risk")

CURRENT_WOE_FEATURES = _woe_encode_sql(RFM, "customer_id")

CAPPED_AMOUNTS = """
SELECT transaction_id, customer_id,
       CASE WHEN x IS NOT NULL THEN least(greatest(x, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) END AS capped_amount,
       capped_amount IS DISTINCT FROM x AS was_capped
FROM (
    SELECT *, if(isnan(amount), NULL, amount) AS x,
           quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
    FROM payments
)
"""
