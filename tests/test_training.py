"""Tests for the training jobs, the run store and the periodic refresh."""

import numpy as np
import pandas as pd
import pytest
from riskspark.models.logistic import LogisticModel
from riskspark.operators.customers import compute_rfm
from riskspark.queries import encoding
from riskspark.schema import RFM
from riskspark.sources.tables import read_table, create_small_df
from tests.support import (
    LABELLED_SCHEMA,
    labelled_customers,
    logistic_probability,
    fit_logistic_newton,
)


def interrupt(*_args, **_kwargs):
    raise InterruptedError


@pytest.fixture(scope="module")
def complete(spark, data_dir):
    return read_table(spark, data_dir, "labelled_customers").dropna().toPandas()


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 7, 10.0, 0), (2, 7, 30.0, 0), (3, 7, 20.0, 1), (4, 7, 10.0, 1)],
        [
            (1, 1, 1e9, 0),
            (1, 2, 5.0, 1),
            (90, 1, 7.0, 1),
            (80, 400_000, 3.0, 0),
            (5, 3, 0.0, 0),
            (5, 3, 0.0, 1),
        ],
        [(1, 1, 1.0, 0), (1, 1, 1.0, 1), (1, 1, 1.0, 1)],
    ],
    ids=["separable", "extreme", "constant"],
)
def test_logistic_fit_converges_to_optimum_on_edge_cases(spark, rows):
    customers_df = create_small_df(
        spark,
        [(customer_id, *row) for customer_id, row in enumerate(rows)],
        LABELLED_SCHEMA,
    )
    scored = LogisticModel.fit(customers_df).score(customers_df).toPandas()
    np.testing.assert_allclose(
        scored.probability,
        logistic_probability(scored, fit_logistic_newton(scored)),
        atol=1e-6,
    )
