"""Behaviour-based proxy labels for credit default, and related reports.

The transaction data records no defaults, so customers with behaviour scores in the top 30% are
labelled high-risk. The score uses fraud rate, distinct product count and mean transaction hour,
and none of the features that the models are trained on.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.risk import behaviour_score_columns
from riskspark.functions.values import double, number, total
from riskspark.operators.customers import (
    activity_aggregates,
    drop_null_customers,
    with_rfm,
)
from riskspark.operators.quantiles import exact_quantiles
from riskspark.operators.split import TEST_SHARE, holdout_quotas
from riskspark.operators.validation import count_labels, require_columns
from riskspark.schema import (
    AMOUNT,
    CHANNEL,
    CUSTOMER,
    FRAUD,
    LABEL,
    PRODUCT,
    PROVIDER,
    REQUIRED_COLUMNS,
    RFM,
    TIME,
)
from riskspark.sources.scratch import materialise
from riskspark.sources.tables import create_small_df

BEHAVIOUR_COLUMNS = (CUSTOMER, TIME, FRAUD, PRODUCT)
TRAINING_COLUMNS = (*REQUIRED_COLUMNS, FRAUD, PRODUCT)

# Customers with a behaviour score at or above this quantile are high-risk.
RISK_QUANTILE = 0.7

# Floating-point tolerance that keeps mathematically equal scores on the same side of the threshold.
SCORE_TOLERANCE = 1e-9


def compute_behaviour_labels(
    transactions: DataFrame,
    quantile: float = RISK_QUANTILE,
    rank_error: float | None = None,
) -> DataFrame:
    """Compute each customer's ``risk_score`` and label, with the ``threshold`` at the given quantile of all scores.

    Scores at or above the threshold are labelled 1, so ties can flag more than the intended fraction.
    Customers with a null score are labelled 0 if they have no timestamp, or else 1 if they have no product.
    If ``rank_error`` is set (e.g. 0.0001), the threshold is approximated in a single scan.
    """
    require_columns(transactions, BEHAVIOUR_COLUMNS)
    scores = _materialise_risk_scores(drop_null_customers(transactions))
    return _with_label(scores, quantile, rank_error).select(
        CUSTOMER, "risk_score", "threshold", LABEL
    )


def build_training_dataset(
    transactions: DataFrame, quantile: float = RISK_QUANTILE
) -> DataFrame:
    """Compute each customer's RFM features and behaviour label in a single scan of the transactions."""
    require_columns(transactions, TRAINING_COLUMNS)
    scores = _materialise_risk_scores(transactions, *activity_aggregates(transactions))
    return with_rfm(_with_label(scores, quantile)).select(CUSTOMER, *RFM, LABEL)


def label_at_threshold(threshold: Column) -> Column:
    """Build the behaviour label expression from the ``risk_score`` and ``mean_hour`` columns."""
    return (
        F.when(F.col("mean_hour").isNull(), 0)
        .when(F.col("risk_score").isNull(), 1)
        .otherwise((F.col("risk_score") >= threshold - SCORE_TOLERANCE).cast("int"))
    )


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join external labels on the customer key. On a column name conflict, keep the ``features`` column."""
    require_columns(features, [CUSTOMER])
    require_columns(labels, [CUSTOMER, LABEL])
    feature_columns = [name for name in features.columns if name != CUSTOMER]
    return features.join(labels.drop(*feature_columns), CUSTOMER)


def label_distribution(labels: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Return the count and share of each label, overall and in the stratified train and test sets."""
    counts = count_labels(labels)
    test_counts = holdout_quotas(counts, test_share)
    subsets = {
        "all": counts,
        "train": [size - test_size for size, test_size in zip(counts, test_counts)],
        "test": test_counts,
    }
    rows = [
        (subset, label, size, size / sum(sizes))
        for subset, sizes in subsets.items()
        for label, size in enumerate(sizes)
        if size
    ]
    return create_small_df(
        labels.sparkSession,
        rows,
        f"subset string, {LABEL} int, customers bigint, share double",
    )


def label_migration(previous_labels: DataFrame, current_labels: DataFrame) -> DataFrame:
    """Count customer transitions between high, low and absent, with each transition's share of its earlier state."""
    state = F.when(F.col(LABEL) == 1, "high").otherwise("low")
    transitions = (
        previous_labels.select(CUSTOMER, state.alias("earlier_state"))
        .join(
            current_labels.select(CUSTOMER, state.alias("current_state")),
            CUSTOMER,
            "full",
        )
        .fillna("absent", ["earlier_state", "current_state"])
        .groupBy("earlier_state", "current_state")
        .agg(F.count("*").alias("customers"))
    )
    return transitions.withColumn(
        "share",
        F.col("customers")
        / F.sum("customers").over(Window.partitionBy("earlier_state")),
    )


def label_agreement(customers: DataFrame, column_a: str, column_b: str) -> DataFrame:
    """Return the 2x2 contingency table of two binary columns, with their overall agreement rate."""
    pairs = [(a, b) for a in (0, 1) for b in (0, 1)]
    counts = {
        (a, b): F.count_if((F.col(column_a) == a) & (F.col(column_b) == b))
        for a, b in pairs
    }
    cells = [
        F.struct(
            F.lit(a).alias(column_a),
            F.lit(b).alias(column_b),
            count.alias("customers"),
            F.try_divide(count, F.count("*")).alias("share"),
            F.try_divide(counts[0, 0] + counts[1, 1], F.count("*")).alias("agreement"),
        )
        for (a, b), count in counts.items()
    ]
    return customers.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def high_risk_exposure(
    transactions: DataFrame,
    labels: DataFrame,
    by: tuple[str, ...] = (PROVIDER, CHANNEL),
) -> DataFrame:
    """Compute row counts and debit totals per group, overall and for high-risk customers.

    Transactions are pre-aggregated to one row per customer and group before joining the labels, so
    high-volume customers do not skew the join.
    """
    require_columns(transactions, [CUSTOMER, AMOUNT, *by])
    amount = number(AMOUNT)
    activity = transactions.groupBy(CUSTOMER, *by).agg(
        F.count("*").alias("rows"), F.sum(F.when(amount > 0, amount)).alias("debits")
    )
    is_high_risk = F.col(LABEL) == 1
    return (
        activity.join(
            labels.filter(is_high_risk).select(CUSTOMER, LABEL), CUSTOMER, "left"
        )
        .groupBy(*by)
        .agg(
            F.sum("rows").alias("row_count"),
            total("debits").alias("debit_total"),
            total(F.when(is_high_risk, F.col("rows"))).alias("high_risk_rows"),
            total(F.when(is_high_risk, F.col("debits"))).alias("high_risk_debit_total"),
            F.count_if(is_high_risk).alias("high_risk_customers"),
        )
    )


def _materialise_risk_scores(
    transactions: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Materialise one score row per customer key, so the threshold search does not rescan the transactions."""
    behaviour = transactions.groupBy(CUSTOMER).agg(
        (total(FRAUD) / F.count("*")).alias("fraud_rate"),
        F.count_distinct(PRODUCT).alias("products"),
        F.avg(F.hour(TIME)).alias("mean_hour"),
        *extra_aggregates,
    )
    score = behaviour_score_columns(
        F.col("fraud_rate"), F.col("products"), F.col("mean_hour")
    )["risk_score"]
    return materialise(
        behaviour.withColumn("risk_score", score).drop("fraud_rate", "products")
    )


def _with_label(
    scores: DataFrame, quantile: float, rank_error: float | None = None
) -> DataFrame:
    customers = drop_null_customers(scores)
    if rank_error is None:
        (threshold,) = exact_quantiles(customers, ["risk_score"], [quantile])[
            "risk_score"
        ]
    else:
        (threshold,) = customers.agg(
            F.percentile_approx("risk_score", quantile, round(1 / rank_error))
        ).first()
    return scores.withColumns(
        {"threshold": double(threshold), LABEL: label_at_threshold(double(threshold))}
    )
