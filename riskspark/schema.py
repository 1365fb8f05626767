"""Column names and types shared across jobs."""

from typing import NamedTuple

CUSTOMER = "customer_id"
AMOUNT = "amount"
TIME = "transaction_start_time"
FRAUD = "fraud_result"
PRODUCT = "product_id"
CATEGORY = "product_category"
CHANNEL = "channel_id"
PROVIDER = "provider_id"

LABEL = "is_high_risk"
PROBABILITY = "probability"

# Feature columns in model input order, and the seed for all random operations.
RFM = ("recency", "frequency", "monetary_total")
SEED = 42


class Field(NamedTuple):
    """A transaction column's name, CSV header and data type."""

    name: str
    header: str
    data_type: str


TRANSACTION_FIELDS = (
    Field("transaction_id", "TransactionId", "string"),
    Field("batch_id", "BatchId", "string"),
    Field("account_id", "AccountId", "string"),
    Field("subscription_id", "SubscriptionId", "string"),
    Field(CUSTOMER, "CustomerId", "bigint"),
    Field("country_code", "CountryCode", "int"),
    Field(PROVIDER, "ProviderId", "string"),
    Field(PRODUCT, "ProductId", "string"),
    Field(CATEGORY, "ProductCategory", "string"),
    Field(CHANNEL, "ChannelId", "string"),
    Field(AMOUNT, "Amount", "double"),
    Field("abs_value", "Value", "double"),
    Field(TIME, "TransactionStartTime", "timestamp_ntz"),
    Field("pricing_strategy", "PricingStrategy", "int"),
    Field(FRAUD, "FraudResult", "int"),
)
HEADERS = {field.name: field.header for field in TRANSACTION_FIELDS}

# Columns required in every transaction table, and identifier columns (as opposed to measures).
REQUIRED_COLUMNS = (CUSTOMER, AMOUNT, TIME)
IDENTIFIERS = ("transaction_id", "batch_id", "account_id", "subscription_id", CUSTOMER)

TRANSACTION_SCHEMA = ", ".join(
    f"{field.name} {field.data_type}" for field in TRANSACTION_FIELDS
)
REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"
