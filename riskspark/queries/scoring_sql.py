"""The scoring queries in DuckDB SQL."""

from riskspark.queries.encoding_sql import (
    BIN_NUMBER,
    CANDIDATE_CUTS,
    LABELLED_FEATURES,
    unpivot_features_sql,
)
from riskspark.queries.evaluation_sql import roc_auc_sql, round_probability_sql
from riskspark.queries.features_sql import RFM
from riskspark.queries.ingest_sql import EXPORTED_RFM

_SERVABLE_RUNS = """
SELECT * FROM model_runs WHERE saved_at IS NOT NULL AND CASE model_type
    WHEN 'random_forest' THEN run_id IN (SELECT run_id FROM forest_trees)
    WHEN 'logistic_regression' THEN NOT isnan(intercept + coef_recency + coef_frequency + coef_monetary) END
"""
_LATEST_FOREST_RUN = f"SELECT * FROM ({_SERVABLE_RUNS}) WHERE model_type = 'random_forest' ORDER BY saved_at DESC, run_id LIMIT 1"
_LATEST_LOGISTIC_RUN = f"SELECT * FROM ({_SERVABLE_RUNS}) WHERE model_type <> 'random_forest' ORDER BY saved_at DESC, run_id LIMIT 1"
_SERVING_RUN = f"SELECT * FROM ({_SERVABLE_RUNS}) ORDER BY model_type <> 'random_forest', saved_at DESC, run_id LIMIT 1"

_COMPLETE_ROWS = f"SELECT * FROM ({LABELLED_FEATURES}) WHERE recency + frequency + monetary_total IS NOT NULL"
_LOG_ODDS = "intercept + coef_recency * recency + coef_frequency * frequency + coef_monetary * monetary_total"

RESPONSE_COLUMNS = f"(p >= 0.5)::INT AS is_high_risk, {round_probability_sql('p')} AS risk_probability, run_id::VARCHAR AS model_version"


def _json_number_sql(key: str) -> str:
    value_sql = (
        rf"try_cast(regexp_extract(sent ->> '$.{key}', '^[\s\d.eE+-]+$') AS DOUBLE)"
    )
    return f"CASE WHEN isfinite({value_sql}) THEN {value_sql} END"


_REQUESTS = f"""
SELECT request_id, received_at, sent ->> '$.customer_id' AS named_customer,
       coalesce(named_customer, 'CUSTOMER_001') AS customer_id, {_json_number_sql("recency")} AS recency,
       {_json_number_sql("frequency")} AS frequency, {_json_number_sql("monetary_total")} AS monetary_total,
       CASE WHEN json_type(sent) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (sent ->> '$.recency') || (sent ->> '$.frequency') || (sent ->> '$.monetary_total') IS NULL
                THEN 'missing_field'
            WHEN recency IS NULL OR frequency IS NULL OR monetary_total IS NULL THEN 'bad_number' END AS error
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS sent FROM score_requests)
"""

VALID_REQUESTS = f"SELECT * FROM ({_REQUESTS}) WHERE error IS NULL"


def _tree_leaves_sql(runs_sql: str) -> str:
    """Build SQL listing each leaf of the runs' trees, with its decision path's feature bounds and contributions."""
    return f"""
    WITH RECURSIVE paths AS (
        SELECT run_id, nodes, nodes[1] AS node, nodes[1].probability AS root_probability,
               ['-inf', '-inf', '-inf']::DOUBLE[] AS above, ['inf', 'inf', 'inf']::DOUBLE[] AS up_to,
               [0, 0, 0]::DOUBLE[] AS credit
        FROM forest_trees SEMI JOIN ({runs_sql}) USING (run_id)
        UNION ALL
        SELECT run_id, nodes, child, root_probability,
               list_transform(above, lambda x, i: if(i = f AND NOT goes_left, greatest(x, node.threshold), x)),
               list_transform(up_to, lambda x, i: if(i = f AND goes_left, least(x, node.threshold), x)),
               list_transform(credit, lambda x, i: if(i = f, x + child.probability - node.probability, x))
        FROM (
            SELECT *, nodes[if(goes_left, node.left_node, node.right_node) + 1] AS child,
                   list_position(['recency', 'frequency', 'monetary_total'], node.feature) AS f
            FROM (SELECT *, unnest([true, false]) AS goes_left FROM paths WHERE node.feature IS NOT NULL)
        )
    )
    SELECT run_id, node.probability AS leaf_probability, root_probability, credit,
           above[1] AS r_above, above[2] AS f_above, above[3] AS m_above,
           up_to[1] AS r_up_to, up_to[2] AS f_up_to, up_to[3] AS m_up_to
    FROM paths WHERE node.feature IS NULL
    """


_REACHES_LEAF = """
recency > r_above AND recency <= r_up_to AND frequency > f_above AND frequency <= f_up_to
AND monetary_total > m_above AND monetary_total <= m_up_to
"""


def score_rows_sql(rows_sql: str, runs_sql: str = _SERVING_RUN) -> str:
    """Build SQL that scores distinct rows once per run, adding ``run_id``, ``model_type`` and probability ``p``."""
    return f"""
    WITH given AS MATERIALIZED ({rows_sql})
    SELECT given.*, run_id, 'random_forest' AS model_type, avg(leaf_probability) AS p
    FROM given JOIN ({_tree_leaves_sql(f"SELECT * FROM ({runs_sql}) WHERE model_type = 'random_forest'")}) ON {_REACHES_LEAF}
    GROUP BY ALL
    UNION ALL
    SELECT given.*, run_id, model_type, 1 / (1 + exp(-({_LOG_ODDS})))
    FROM given JOIN ({runs_sql}) ON model_type = 'logistic_regression'
    """


SERVING_MODEL = f"""
SELECT run_id::VARCHAR AS model_version, model_type, saved_at,
       ['recency', 'frequency', 'monetary_total'] AS features_used, 0.5::DOUBLE AS threshold
FROM ({_SERVING_RUN})
"""

CHECKED_REQUESTS = f"""
SELECT request_id, if(error IS NULL, customer_id, NULL) AS customer_id, if(error IS NULL, recency, NULL) AS recency,
       if(error IS NULL, frequency, NULL) AS frequency, if(error IS NULL, monetary_total, NULL) AS monetary_total, error
FROM ({_REQUESTS})
"""

RESPONSES = f"SELECT request_id, customer_id, {RESPONSE_COLUMNS} FROM ({score_rows_sql(VALID_REQUESTS)})"

CUSTOMER_SCORES = f"""
SELECT customer_id, recency, frequency, monetary_total, {RESPONSE_COLUMNS}
FROM ({score_rows_sql(f"SELECT * FROM ({RFM}) WHERE recency IS NOT NULL")})
"""

EXPORTED_CUSTOMER_SCORES = f"""
SELECT customer_id, recency, frequency, monetary_total, {RESPONSE_COLUMNS}
FROM ({score_rows_sql(f"SELECT * FROM ({EXPORTED_RFM}) WHERE recency IS NOT NULL")})
"""

VERIFIED_REQUESTS = f"""
SELECT body, checked.customer_id, error, stated.risk_probability, stated.is_high_risk,
       actual.risk_probability AS actual_probability, actual.is_high_risk AS actual_high_risk,
       CASE WHEN error IS NOT NULL THEN 'rejected' WHEN actual.customer_id IS NULL THEN 'unknown'
            WHEN actual.is_high_risk = stated.is_high_risk THEN 'confirmed'
            WHEN actual.is_high_risk = 1 THEN 'understated' ELSE 'overstated' END AS verdict
FROM score_requests JOIN ({CHECKED_REQUESTS}) checked USING (request_id)
LEFT JOIN ({RESPONSES}) stated USING (request_id)
LEFT JOIN ({CUSTOMER_SCORES}) actual ON actual.customer_id::VARCHAR = checked.customer_id
WHERE body IS NOT NULL
"""

_POINT_IN_TIME_RFM = """
SELECT row_number() OVER () AS row_no, transaction_id, customer_id, transaction_start_time,
       floor((epoch_us(transaction_start_time) - epoch_us(max(transaction_start_time) OVER earlier)) / 86400e6)::BIGINT
           AS recency,
       count(*) OVER earlier AS frequency,
       abs(coalesce(sum(if(isnan(amount), NULL, amount)) OVER earlier, 0)) AS monetary_total
FROM payments WHERE customer_id IS NOT NULL AND transaction_start_time IS NOT NULL
WINDOW earlier AS (PARTITION BY customer_id ORDER BY transaction_start_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
"""

REPLAYED_DECISIONS = f"""
WITH histories AS MATERIALIZED ({_POINT_IN_TIME_RFM})
SELECT * EXCLUDE (row_no, model_version) FROM histories
LEFT JOIN (SELECT row_no, {RESPONSE_COLUMNS} FROM ({score_rows_sql("SELECT * FROM histories WHERE frequency > 0")})) USING (row_no)
"""

BACKTEST = f"""
WITH predicted AS MATERIALIZED (
    SELECT run_id, round(p, 9) AS probability, is_high_risk AS actual_label FROM ({score_rows_sql(_COMPLETE_ROWS, _SERVABLE_RUNS)})
)
SELECT run_id, model_type, count(probability) AS customers, avg(probability) AS mean_probability,
       avg(((probability > 0.5)::INT = actual_label)::INT) AS accuracy, roc_auc
FROM predicted JOIN ({roc_auc_sql("SELECT * FROM predicted")}) USING (run_id)
RIGHT JOIN ({_SERVABLE_RUNS}) USING (run_id) GROUP BY ALL
"""

_LOGISTIC_EFFECTS = f"""
WITH training AS ({LABELLED_FEATURES})
SELECT request_id, {_LOG_ODDS} AS log_odds,
       coef_recency * (recency - (SELECT avg(t.recency) FROM training t)) AS recency_effect,
       coef_frequency * (frequency - (SELECT avg(t.frequency) FROM training t)) AS frequency_effect,
       coef_monetary * (monetary_total - (SELECT avg(t.monetary_total) FROM training t)) AS monetary_effect
FROM ({VALID_REQUESTS}) JOIN ({_LATEST_LOGISTIC_RUN}) ON model_type = 'logistic_regression'
"""

LOGISTIC_REASONS = f"""
SELECT *, CASE greatest(recency_effect, frequency_effect, monetary_effect, 0)
    WHEN 0 THEN NULL WHEN recency_effect THEN 'recency' WHEN frequency_effect THEN 'frequency' ELSE 'monetary_total'
    END AS top_reason
FROM ({_LOGISTIC_EFFECTS})
"""

FOREST_REASONS = f"""
SELECT customer_id, avg(root_probability) AS base_rate, avg(credit[1]) AS recency_effect,
       avg(credit[2]) AS frequency_effect, avg(credit[3]) AS monetary_effect, avg(leaf_probability) AS probability
FROM ({_COMPLETE_ROWS}) JOIN ({_tree_leaves_sql(_LATEST_FOREST_RUN)}) ON {_REACHES_LEAF} GROUP BY customer_id
"""

MODEL_DISAGREEMENT = f"""
SELECT (forest.p >= 0.5)::INT AS forest_flag, (logistic.p >= 0.5)::INT AS logistic_flag, count(*) AS requests,
       count(*) / sum(count(*)) OVER () AS share, avg(abs(forest.p - logistic.p)) AS mean_gap
FROM ({score_rows_sql(VALID_REQUESTS, _LATEST_FOREST_RUN)}) forest JOIN ({score_rows_sql(VALID_REQUESTS, _LATEST_LOGISTIC_RUN)}) logistic USING (request_id)
GROUP BY forest_flag, logistic_flag
"""

REQUEST_DRIFT = f"""
WITH {CANDIDATE_CUTS},
deciles AS (SELECT feature, cuts FROM candidates WHERE k = 10),
seen AS (
    SELECT feature, x, 1 AS in_training FROM observed WHERE x IS NOT NULL
    UNION ALL SELECT feature, x, 0 FROM ({unpivot_features_sql(VALID_REQUESTS)})
),
counted AS (
    SELECT feature, bin_no, count(*) FILTER (in_training = 1) AS train_count,
           count(*) FILTER (in_training = 0) AS request_count
    FROM (SELECT feature, unnest(range(1, len(cuts) + 2))::INT AS bin_no FROM deciles)
    LEFT JOIN (SELECT feature, {BIN_NUMBER} AS bin_no, in_training FROM seen JOIN deciles USING (feature))
    USING (feature, bin_no) GROUP BY ALL
),
shares AS (
    SELECT *, greatest(train_count / nullif(sum(train_count) OVER whole, 0), 1e-4) AS e,
           greatest(request_count / nullif(sum(request_count) OVER whole, 0), 1e-4) AS a
    FROM counted WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, bin_no, train_count, request_count, (a - e) * ln(a / e) AS bin_psi,
       sum(bin_psi) OVER (PARTITION BY feature) AS feature_psi
FROM shares
"""
