"""Feature preprocessing queries: imputation, scaling, one-hot and weight-of-evidence (WoE) encoding."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators.customers import compute_rfm
from riskspark.operators.feature_matrix import CATEGORICAL_FEATURES
from riskspark.operators.preprocessing import (
    OutlierCapper,
    MedianImputer,
    ModeImputer,
    OneHotEncoder,
    StandardScaler,
)
from riskspark.operators.woe import WoeEncoder
from riskspark.plans import features
from riskspark.schema import AMOUNT, CATEGORY, CHANNEL, CUSTOMER, LABEL, PROVIDER, RFM
from riskspark.sources.scratch import new_scratch_path
from riskspark.sources.tables import read_table, table_path

DEFAULT_CUTOFF_DATE = date(2024, 4, 1)
WOE_COLUMNS = tuple(f"{name}_woe" for name in RFM)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job and return standardised numeric and one-hot categorical features per transaction."""
    output = features.build_feature_matrix(
        spark, table_path(data_dir, "payments"), new_scratch_path(spark, "matrix")
    )
    return output.read("matrix")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing RFM features of labelled customers with the median."""
    customers = read_table(spark, data_dir, "labelled_customers")
    imputer = MedianImputer.fit(customers, RFM).save(
        spark, new_scratch_path(spark, "medians")
    )
    return imputer.transform(customers).select(CUSTOMER, *RFM)


def cap_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap transaction amounts at the IQR fences so that outliers cannot dominate the features."""
    payments = read_table(spark, data_dir, "payments")
    capper = OutlierCapper.fit(payments, [AMOUNT]).save(
        spark, new_scratch_path(spark, "fences")
    )
    cap_exprs = capper.capped(AMOUNT).alias("capped_amount"), capper.is_capped(
        AMOUNT
    ).alias("was_capped")
    return payments.select("transaction_id", CUSTOMER, *cap_exprs)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the RFM features of labelled customers to z-scores."""
    customers = read_table(spark, data_dir, "labelled_customers")
    scaler = StandardScaler.fit(customers, RFM).save(
        spark, new_scratch_path(spark, "scales")
    )
    return scaler.transform(customers).select(CUSTOMER, *RFM)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical features of transactions with the mode."""
    payments = read_table(spark, data_dir, "payments")
    imputer = ModeImputer.fit(payments, CATEGORICAL_FEATURES).save(
        spark, new_scratch_path(spark, "modes")
    )
    return imputer.transform(payments).select("transaction_id", *CATEGORICAL_FEATURES)


def one_hot(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """One-hot encode all transactions with an encoder fitted on rows loaded before ``cut_off``."""
    payments = read_table(spark, data_dir, "payments")
    training = payments.filter(F.col(features.LOAD_DATE) < cut_off)
    encoder = OneHotEncoder.fit(training, CATEGORICAL_FEATURES).save(
        spark, new_scratch_path(spark, "categories")
    )
    return payments.select(
        "transaction_id",
        encoder.flags(CATEGORY).alias("category_flags"),
        encoder.flags(CHANNEL).alias("channel_flags"),
        encoder.flags(PROVIDER).alias("provider_flags"),
    )


def monotonic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's bins, chosen so that the high-risk rate is monotonic."""
    bins = WoeEncoder.fit(read_table(spark, data_dir, "labelled_customers")).table(
        spark
    )
    return bins.select(
        "feature", "bin_no", "lower_cut", "upper_cut", "customers", "high_risk_rate"
    )


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight of evidence and information value of each feature's bins."""
    bins = WoeEncoder.fit(read_table(spark, data_dir, "labelled_customers")).table(
        spark
    )
    return bins.select(
        "feature", "bin_no", "high_risk", "low_risk", "woe", "bin_iv", "feature_iv"
    )


def woe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encode the labelled customers with an encoder fitted on the same data."""
    customers = read_table(spark, data_dir, "labelled_customers")
    return _encode_woe(customers, training=customers).select(
        CUSTOMER, LABEL, *WOE_COLUMNS
    )


def woe_encode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encode customers' current RFM features with a saved encoder fitted on the training set."""
    current_rfm = compute_rfm(read_table(spark, data_dir, "payments"))
    return _encode_woe(
        current_rfm, read_table(spark, data_dir, "labelled_customers")
    ).select(CUSTOMER, *WOE_COLUMNS)


def _encode_woe(customers: DataFrame, training: DataFrame) -> DataFrame:
    scratch_path = new_scratch_path(training.sparkSession, "woe")
    WoeEncoder.fit(training).save(training.sparkSession, scratch_path)
    return features.write_woe_features(customers, scratch_path, scratch_path).read(
        "encoded"
    )
