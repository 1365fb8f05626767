"""Test data builders, brute-force reference implementations and assertion helpers."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np

from riskspark.models.registry import ModelRegistry
from riskspark.models.trees import NODES_TYPE
from riskspark.schema import HEADERS, REQUEST_SCHEMA, RFM, TIME, TRANSACTION_SCHEMA
from riskspark.sources.tables import create_small_df

LABELLED_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, monetary_total double, is_high_risk int"


def create_transactions_df(spark, *rows):
    """Create transactions from (customer ID, amount, ISO timestamp[, dict of column overrides]) tuples."""
    records = []
    for i, (customer_id, amount, timestamp, *overrides) in enumerate(rows):
        values = {
            "transaction_id": f"T{i}",
            "customer_id": customer_id,
            "amount": amount,
            **dict(*overrides),
        }
        values[TIME] = timestamp and datetime.fromisoformat(timestamp)
        records.append([values.get(name) for name in HEADERS])
    return create_small_df(spark, records, TRANSACTION_SCHEMA)


def labelled_customers(spark, num_customers, seed=0):
    """Generate customers with heavy-tailed, often tied features. Risk rises with recency and falls with frequency."""
    rng = np.random.default_rng(seed)
    recency = rng.integers(0, 180, num_customers)
    frequency = np.ceil(rng.lognormal(1.5, 1.0, num_customers)).astype(int)
    monetary = np.round(frequency * rng.lognormal(7, 1.0, num_customers), -1)
    is_high_risk = rng.random(num_customers) < 1 / (
        1 + np.exp(1.5 - 0.02 * recency + 0.15 * frequency)
    )
    columns = (
        np.arange(num_customers),
        recency,
        frequency,
        monetary,
        is_high_risk.astype(int),
    )
    return create_small_df(
        spark, zip(*(column.tolist() for column in columns)), LABELLED_SCHEMA
    )


def create_request_log_df(spark, *bodies, first_id=0, received_at="2024-04-01 10:00"):
    """Create a request log DataFrame, serialising dict bodies to JSON."""
    payloads = (json.dumps(body) if isinstance(body, dict) else body for body in bodies)
    rows = [
        (i, datetime.fromisoformat(received_at), payload)
        for i, payload in enumerate(payloads, start=first_id)
    ]
    return create_small_df(spark, rows, REQUEST_SCHEMA)


def registry(spark, *runs, forests=()):
    """Build a model registry from (run ID, model type, day saved, intercept) tuples.

    Each run ID in ``forests`` gets one decision stump.
    """
    schema = (
        "run_id bigint, model_type string, saved_at timestamp_ntz, intercept double,"
        " coef_recency double, coef_frequency double, coef_monetary double"
    )
    rows = [
        (run_id, model_type, day and datetime(2024, 1, day), intercept, 0.0, 0.0, 0.0)
        for run_id, model_type, day, intercept in runs
    ]
    stump = [
        ("recency", 30.0, 1, 2, 0.5),
        (None, None, None, None, 0.25),
        (None, None, None, None, 0.75),
    ]
    tree_schema = f"tree_id bigint, run_id bigint, nodes {NODES_TYPE}"
    trees_df = create_small_df(
        spark, [(run_id, run_id, stump) for run_id in forests], tree_schema
    )
    return ModelRegistry(create_small_df(spark, rows, schema), trees_df)


def write_files(folder, lines_by_file):
    """Write text files from a mapping of relative paths to lines, and return ``folder``."""
    for name, lines in lines_by_file.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return folder


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def collect_by_key(df, key="customer_id"):
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal, ignoring order and allowing a floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_same_table(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.collect(), expected_df.collect())


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} instead of {expected.column_names}"
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} instead of {expected_field}"
    assert_same_rows(
        *(zip(*result.to_pydict().values()) for result in (actual, expected))
    )


def pairwise_auc(probabilities, labels):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    probabilities = np.asarray(probabilities)
    labels = np.asarray(labels)
    differences = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def fit_logistic_newton(pdf, features=RFM):
    """Fit L2-regularised logistic regression with Newton's method and return the intercept and coefficients.

    The objective is the summed log loss plus half the sum of squared coefficients.
    """
    design_matrix = np.column_stack(
        [np.ones(len(pdf)), pdf[list(features)].to_numpy(float)]
    )
    penalty = np.diag([0.0] + [1.0] * len(features))
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        p = logistic_probability(pdf, weights, features)
        gradient = (
            design_matrix.T @ (p - pdf["is_high_risk"].to_numpy()) + penalty @ weights
        )
        weights -= np.linalg.solve(
            (design_matrix.T * p * (1 - p)) @ design_matrix + penalty, gradient
        )
    return weights


def logistic_probability(pdf, weights, features=RFM):
    return (
        1
        + np.tanh((weights[0] + pdf[list(features)].to_numpy(float) @ weights[1:]) / 2)
    ) / 2


def _row_sort_key(row):
    """Return a sort key that compares non-float values first, so rounding errors do not affect row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
