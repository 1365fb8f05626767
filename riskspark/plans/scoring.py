"""Jobs that apply the serving model to requests or to the whole customer base."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.models.registry import Policy, ModelRegistry, SavedModel
from riskspark.models.scoring import RESPONSE_COLUMNS, predict_risk
from riskspark.operators.customers import compute_rfm, with_rfm
from riskspark.operators.exports import CsvParseOptions
from riskspark.operators.history import point_in_time_rfm
from riskspark.operators.requests import is_valid, parse_requests
from riskspark.operators.skew import lookup_join
from riskspark.operators.validation import drop_incomplete_rows
from riskspark.plans.features import aggregate_csv_exports
from riskspark.schema import CUSTOMER, LABEL, REQUIRED_COLUMNS, RFM, TIME
from riskspark.sources.outputs import Edition, Output
from riskspark.sources.requests import read_requests
from riskspark.sources.scratch import materialise
from riskspark.sources.transactions import read_transactions


def check_requests(spark: SparkSession, source: str, output_path: str) -> Output:
    """Parse a request log into ``requests``, and also write invalid requests with their raw bodies to ``rejected``."""
    output = Output(spark, output_path)
    with parsed_once(read_requests(spark, source)) as parsed_df, output.edition(
        "check"
    ) as edition:
        edition.replace("requests", parsed_df.drop("body"))
        edition.replace("rejected", get_rejected_requests(parsed_df))
    return output


def score_requests(
    spark: SparkSession,
    source: str,
    registry: ModelRegistry,
    output_path: str,
    policy: Policy = "latest",
) -> Output:
    """Score a request log into ``responses``, and write invalid requests with their errors to ``rejected``."""
    model = registry.load(policy=policy)
    output = Output(spark, output_path)
    with parsed_once(read_requests(spark, source)) as parsed_df, output.edition(
        "score"
    ) as edition:
        edition.replace("responses", build_responses(parsed_df, model))
        edition.replace("rejected", get_rejected_requests(parsed_df))
    return output


def score_customers(
    spark: SparkSession,
    source: str,
    registry: ModelRegistry,
    output_path: str,
    policy: Policy = "latest",
) -> Output:
    """Upsert ``scores`` for all customers with transactions at ``source``, listing skipped customers in ``unscored``."""
    model = registry.load(policy=policy)
    customers = materialise(compute_rfm(read_transactions(spark, source)))
    output = Output(spark, output_path)
    with output.edition("score") as edition:
        write_customer_scores(customers, model, edition)
    return output


def score_exports(
    spark: SparkSession,
    source: str,
    registry: ModelRegistry,
    output_path: str,
    policy: Policy = "latest",
    style: CsvParseOptions = CsvParseOptions(text_ids=True),
) -> Output:
    """Compute ``scores`` from CSV exports in one run, by default reading IDs as exact strings and timestamps as given.

    Also writes rejected files and reasons to ``refused``, and skipped customers to ``unscored``.
    """
    model = registry.load(policy=policy)
    output = Output(spark, output_path)
    customers = with_rfm(aggregate_csv_exports(source, output, style))
    with output.edition("score") as edition:
        write_customer_scores(customers, model, edition)
    return output


def verify_requests(
    spark: SparkSession,
    source: str,
    history_path: str,
    registry: ModelRegistry,
    output_path: str,
    policy: Policy = "latest",
) -> Output:
    """Score raw request bodies and compare each prediction with one based on the customer's transaction history.

    Each row of ``responses`` has a ``verdict``: rejected, unknown (no scored customer has this exact ID), confirmed,
    understated (high-risk only according to the history) or overstated. Invalid requests also go to ``rejected``.
    """
    model = registry.load(policy=policy)
    output = Output(spark, output_path)
    customers = predict_risk(
        drop_incomplete_rows(compute_rfm(read_transactions(spark, history_path))), model
    )
    history_scores = customers.select(
        F.col(CUSTOMER).cast("string"), "risk_probability", LABEL
    )
    history_scores = materialise(
        history_scores.toDF(CUSTOMER, "actual_probability", "actual_high_risk")
    )
    requests = parse_requests(read_requests(spark, source).select("body").dropna())
    request_scores = materialise(
        predict_risk(requests, model).select(
            "body", CUSTOMER, "error", "risk_probability", LABEL
        )
    )
    verdict = (
        F.when(~is_valid(), "rejected")
        .when(F.col("actual_high_risk").isNull(), "unknown")
        .when(F.col("actual_high_risk") == F.col(LABEL), "confirmed")
        .when(F.col("actual_high_risk") == 1, "understated")
        .otherwise("overstated")
    )
    joined_df = lookup_join(request_scores, history_scores, CUSTOMER).select(
        *request_scores.columns, *history_scores.columns[1:]
    )
    with output.edition("verify") as edition:
        edition.replace("responses", joined_df.withColumn("verdict", verdict))
        edition.replace(
            "rejected", request_scores.filter(~is_valid()).select("body", "error")
        )
    return output


def replay_decisions(
    spark: SparkSession,
    source: str,
    registry: ModelRegistry,
    output_path: str,
    policy: Policy = "latest",
) -> Output:
    """Write point-in-time ``decisions`` for each payment, using only the customer's earlier transactions."""
    model = registry.load(policy=policy)
    output = Output(spark, output_path)
    columns = ("transaction_id", *REQUIRED_COLUMNS)
    decisions = predict_risk(
        point_in_time_rfm(read_transactions(spark, source, columns).select(*columns)),
        model,
    )
    with output.edition("replay") as edition:
        edition.replace(
            "decisions",
            decisions.select("transaction_id", CUSTOMER, TIME, *RFM, *RESPONSE_COLUMNS),
        )
    return output


def write_customer_scores(
    customers: DataFrame,
    model: SavedModel,
    edition: Edition,
    full_refresh: bool = False,
) -> None:
    """Upsert customer ``scores``, or overwrite the table if ``full_refresh`` is set (the input must cover all customers).

    Customers with a null recency cannot be scored and are written to ``unscored``.
    """
    features = customers.select(CUSTOMER, *RFM)
    has_recency = F.col("recency").isNotNull()
    scores = predict_risk(features.filter(has_recency), model).select(
        CUSTOMER, *RFM, *RESPONSE_COLUMNS
    )
    if full_refresh:
        edition.replace("scores", scores)
    else:
        edition.upsert("scores", scores, [CUSTOMER])
    edition.replace(
        "unscored",
        features.filter(~has_recency).withColumn(
            "reason", F.lit("no transaction time")
        ),
    )


@contextmanager
def parsed_once(log: DataFrame) -> Iterator[DataFrame]:
    """Yield the parsed request log, cached for reuse across writes. Only invalid requests retain their ``body``."""
    parsed_df = (
        parse_requests(log)
        .withColumn("body", F.when(~is_valid(), F.col("body")))
        .persist()
    )
    try:
        yield parsed_df
    finally:
        parsed_df.unpersist()


def build_responses(parsed_df: DataFrame, model: SavedModel) -> DataFrame:
    """Return a scored response for each valid request."""
    return predict_risk(parsed_df.filter(is_valid()), model).select(
        "request_id", CUSTOMER, *RESPONSE_COLUMNS
    )


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return invalid requests in their raw form, with the validation ``error``."""
    return parsed_df.filter(~is_valid()).drop(CUSTOMER, *RFM)
