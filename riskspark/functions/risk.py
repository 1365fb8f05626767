"""Business rules for scoring customer behaviour and converting probabilities to risk decisions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskspark.schema import LABEL

# Behaviour score parameters: the fraud-rate weight and the assumed typical transaction hour.
FRAUD_WEIGHT = 10
NOON = 12

# Minimum probability classified as high-risk, and the number of decimal places shown to callers.
DECISION_THRESHOLD = 0.5
DISPLAY_DECIMALS = 4


def behaviour_score_columns(
    fraud_rate: Column, product_count: Column, mean_hour: Column
) -> dict[str, Column]:
    """Return the behaviour score and its terms. Fraud, few products and a mean hour far from noon raise the score.

    The score is null for a customer with no products or no timestamps.
    """
    fraud_term = FRAUD_WEIGHT * fraud_rate
    product_term = F.try_divide(F.lit(1.0), product_count)
    hour_term = F.abs(mean_hour - NOON) / NOON
    return {
        "fraud_term": fraud_term,
        "product_term": product_term,
        "hour_term": hour_term,
        "risk_score": fraud_term + product_term + hour_term,
    }


def is_high_risk(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return whether a probability is high-risk at serving time. The threshold is inclusive."""
    return probability >= threshold


def decision_columns(
    probability: Column, threshold: float = DECISION_THRESHOLD
) -> dict[str, Column]:
    """Return the caller-facing decision columns.

    The threshold is applied before rounding, so 0.49996 is shown as 0.5 but classified as low-risk.
    """
    high_risk = is_high_risk(probability, threshold)
    return {
        LABEL: high_risk.cast("int"),
        "risk_level": F.when(high_risk, "high").when(~high_risk, "low"),
        "risk_probability": F.bround(probability, DISPLAY_DECIMALS),
    }
