"""Tests for customer features: full computation, incremental batches and historical snapshots."""

import statistics
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from riskspark.operators import customers
from riskspark.operators.history import rfm_history
from riskspark.plans import features
from riskspark.schema import TIME
from riskspark.sources.outputs import Output
from riskspark.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_by_key,
    session_settings,
    create_transactions_df,
)

NAN = float("nan")


def test_features_support_signed_amounts_and_string_ids(spark):
    rows = [
        ("C1", 100, 1),
        ("C1", 200, 2),
        ("C2", -50, 3),
        ("C2", -30, 4),
        ("C2", -20, 5),
    ]
    df = create_small_df(
        spark,
        [
            (customer_id, amount, datetime(2023, 1, day))
            for customer_id, amount, day in rows
        ],
        f"customer_id string, amount bigint, {TIME} timestamp_ntz",
    )
    assert_same_rows(
        customers.customer_features(df).collect(),
        [
            ("C1", 300.0, 150.0, statistics.stdev([100, 200]), 2, 2, 3),
            ("C2", -100.0, -100 / 3, statistics.stdev([-50, -30, -20]), 3, 3, 0),
        ],
    )
    assert_same_rows(
        customers.compute_rfm(df).collect(), [("C1", 3, 2, 300.0), ("C2", 0, 3, 100.0)]
    )


def test_features_handle_missing_amounts_timestamps_and_customer_ids(spark):
    df = create_transactions_df(
        spark,
        (1, None, "2024-01-01"),
        (1, NAN, None),
        (2, 100.0, None),
        (2, -100.0, None),
        *[(3, 0.1, "2024-01-09")] * 7,
        (None, 5.0, "2024-01-11"),
    ).repartition(5)
    actual = collect_by_key(customers.customer_features(df))
    assert set(actual) == {1, 2, 3}
    assert tuple(actual[1]) == (1, 0.0, None, 0.0, 0, 2, 10)
    assert (actual[3].std_amount, actual[3].frequency, actual[3].recency) == (0.0, 7, 2)
    assert tuple(collect_by_key(customers.compute_rfm(df))[2]) == (2, None, 2, 0.0)


@pytest.mark.parametrize(
    ("last", "snapshot", "recency"),
    [
        ("2024-01-01 23:00", "2024-01-02 01:00:00", 0),
        ("2024-01-02 01:00", datetime(2024, 1, 1, 23), -1),
        ("2024-01-02 00:00:00.000001", date(2024, 1, 2), -1),
        ("2024-01-03", date(2024, 1, 2), -1),
        ("2024-03-09 12:00", "2024-03-10 12:00:00", 1),
    ],
)
def test_recency_floors_elapsed_days_regardless_of_session_timezone(
    spark, last, snapshot, recency
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            customers.compute_rfm(
                create_transactions_df(spark, (1, 1.0, last)), snapshot
            )
            .first()
            .recency
            == recency
        )


def test_rfm_sums_decimals_exactly_and_supports_timezone_aware_timestamps(spark):
    df = create_transactions_df(
        spark, (1, 0.1, "2024-01-01"), (1, 0.2, "2024-01-01"), (1, -0.3, "2024-01-02")
    )
    df = df.withColumns(
        {
            "amount": F.col("amount").cast("decimal(18, 2)"),
            TIME: F.col(TIME).cast("timestamp"),
        }
    )
    assert tuple(customers.compute_rfm(df, "2024-01-05").first()) == (1, 3, 3, 0.0)


def test_invalid_inputs_raise_value_error(spark):
    df = create_transactions_df(spark, (1, 1.0, "2024-01-01"))
    with pytest.raises(ValueError, match="no transactions"):
        customers.customer_features(df.limit(0))
    with pytest.raises(ValueError, match=f"customer_id, amount, {TIME}"):
        customers.customer_features(df.select())
    with pytest.raises(ValueError, match="customer_id, amount"):
        customers.compute_rfm(df.drop("customer_id", "amount"))
    with pytest.raises(ValueError, match=TIME):
        customers.add_time_features(df.drop(TIME))
    with pytest.raises(ValueError, match="must be a timestamp"):
        customers.add_time_features(df.withColumn(TIME, F.col(TIME).cast("string")))


def test_time_features_preserve_input_columns_and_start_week_on_monday(spark):
    df = create_transactions_df(
        spark, (1, 1.0, "2023-01-01 23:30"), (2, 1.0, "2024-02-26"), (3, 1.0, None)
    )
    result_df = customers.add_time_features(df)
    assert result_df.columns[: len(df.columns)] == df.columns
    time_features = {
        key: tuple(row)[len(df.columns) :]
        for key, row in collect_by_key(result_df).items()
    }
    assert time_features == {
        1: (23, 1, 1, 2023, 6, 1),
        2: (0, 26, 2, 2024, 0, 0),
        3: (None, None, None, None, None, 0),
    }


def test_fraud_stats_behaviour_patterns_and_most_frequent_category(spark):
    df = create_transactions_df(
        spark,
        (
            1,
            1.0,
            "2024-01-01 23:10",
            {"fraud_result": 1, "product_id": "p", "product_category": "a"},
        ),
        (
            1,
            1.0,
            "2024-01-02 01:50",
            {"product_id": "P", "channel_id": "", "product_category": "B"},
        ),
        (2, 1.0, None),
    )
    assert_same_rows(
        customers.compute_fraud_stats(df).collect(), [(1, 1, 2, 0.5), (2, 0, 1, 0.0)]
    )
    assert_same_rows(
        customers.compute_behaviour_patterns(df).collect(),
        [(1, 2, 1, 12.0), (2, 0, 0, None)],
    )
    assert_same_rows(customers.most_frequent_category(df).collect(), [(1, "B")])


def test_incremental_merge_matches_full_computation_and_is_idempotent(spark, tmp_path):
    batches = {
        "first": [
            (1, 1e9 + 1, "2024-01-01"),
            (2, NAN, None),
            (3, 5.0, "2024-01-02"),
            (None, 1.0, "2024-04-01"),
        ],
        "second": [
            (1, 1e9 + 2, "2023-12-01"),
            (1, 1e9 + 4, None),
            (2, 7.0, "2024-02-01"),
            (None, 1.0, "2024-02-02"),
        ],
        "third": [(2, None, "2024-03-01"), (4, None, None)],
    }
    for name, rows in batches.items():
        assert features.merge_batch(
            Output(spark, tmp_path), name, create_transactions_df(spark, *rows)
        )
    assert not features.merge_batch(
        Output(spark, tmp_path),
        "second",
        create_transactions_df(spark, *batches["second"]),
    )
    full_df = create_transactions_df(
        spark, *(row for rows in batches.values() for row in rows)
    )
    assert_same_table(
        features.read_current_features(Output(spark, tmp_path)),
        customers.customer_features(full_df),
    )


def test_monthly_merge_resumes_from_first_incomplete_batch(spark, tmp_path):
    df = create_transactions_df(
        spark, (1, 1.0, "2024-01-31"), (1, 3.0, "2024-02-01"), (2, 5.0, "2024-03-15")
    )
    df.withColumn("load_date", F.col(TIME).cast("date")).write.parquet(
        str(tmp_path / "log")
    )
    features.merge_batch(
        Output(spark, tmp_path / "out"), "2024-01", df.filter(F.month(TIME) == 1)
    )
    (tmp_path / "out" / "00000002-delivery-2024-02" / "customer_totals").mkdir(
        parents=True
    )
    output = features.merge_monthly_deliveries(
        spark, tmp_path / "log", tmp_path / "out"
    )
    assert_same_table(
        features.read_current_features(output), customers.customer_features(df)
    )


def test_monthly_merge_accepts_partial_months_but_rejects_changes_to_merged_days(
    spark, tmp_path
):
    def append_and_merge(day):
        batch_df = create_transactions_df(spark, (1, 2.0, day)).withColumn(
            "load_date", F.col(TIME).cast("date")
        )
        batch_df.write.mode("append").parquet(str(tmp_path / "log"))
        return features.read_current_features(
            features.merge_monthly_deliveries(spark, tmp_path / "log", tmp_path / "out")
        )

    assert [
        append_and_merge(day).first().frequency for day in ("2024-01-01", "2024-01-20")
    ] == [1, 2]
    with pytest.raises(ValueError, match="2024-01-20 have changed"):
        append_and_merge("2024-01-20")


HISTORY = [
    (1, 10.0, "2024-01-31 23:59:59"),
    (1, -30.0, "2024-04-01"),
    (1, 99.0, None),
    (2, NAN, "2024-02-01"),
    (None, 1.0, "2024-05-20"),
]


def test_rfm_history_is_point_in_time_correct_and_includes_inactive_customers(spark):
    assert_same_rows(
        rfm_history(create_transactions_df(spark, *HISTORY)).collect(),
        [
            (date(2024, 2, 1), 1, 0, 1, 10.0),
            (date(2024, 3, 1), 1, 29, 1, 10.0),
            (date(2024, 5, 1), 1, 30, 2, 20.0),
            (date(2024, 6, 1), 1, 61, 2, 20.0),
            (date(2024, 3, 1), 2, 29, 1, 0.0),
            (date(2024, 5, 1), 2, 90, 1, 0.0),
            (date(2024, 6, 1), 2, 121, 1, 0.0),
        ],
    )
    assert rfm_history(create_transactions_df(spark, (1, 1.0, None))).isEmpty()


def test_snapshot_rerun_overwrites_only_its_own_partition(spark, tmp_path):
    create_transactions_df(spark, *HISTORY).write.parquet(str(tmp_path / "log"))
    features.backfill_rfm(spark, tmp_path / "log", tmp_path / "out")
    create_transactions_df(spark, (1, 5.0, "2024-01-15")).write.mode("append").parquet(
        str(tmp_path / "log")
    )
    history_df = features.backfill_rfm(
        spark, tmp_path / "log", tmp_path / "out", [date(2024, 3, 1)]
    ).read("rfm")
    frequency_by_month = {
        row.snapshot_date.month: row.frequency
        for row in history_df.filter("customer_id = 1").collect()
    }
    assert frequency_by_month == {2: 1, 3: 2, 5: 2, 6: 2}
    assert history_df.count() == 7
