"""Customer credit-risk scoring from payment transactions, on Spark."""

__version__ = "0.1.0"
