"""Per-transaction feature matrix of customer, calendar and categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.concurrency import run_concurrently
from riskspark.operators.customers import (
    Snapshot,
    customer_totals,
    features_from_totals,
    add_time_features,
)
from riskspark.operators.fitted import Fitted
from riskspark.operators.preprocessing import (
    MAX_ONE_HOT_SLOTS,
    MedianImputer,
    ModeImputer,
    OneHotEncoder,
    StandardScaler,
)
from riskspark.operators.profile.categorical import category_counts
from riskspark.operators.skew import HOT_KEY_SHARE, lookup_join
from riskspark.operators.validation import require_columns
from riskspark.schema import CATEGORY, CHANNEL, CUSTOMER, PROVIDER, REQUIRED_COLUMNS
from riskspark.sources.scratch import materialise

# Input features, in matrix column order.
CUSTOMER_NUMERIC_FEATURES = (
    "recency",
    "frequency",
    "total_amount",
    "avg_amount",
    "std_amount",
    "transaction_count",
)
CALENDAR_FEATURES = ("transaction_hour", "transaction_day")
CATEGORICAL_FEATURES = (CATEGORY, CHANNEL, PROVIDER)

MATRIX_COLUMNS = ("transaction_id", *REQUIRED_COLUMNS, *CATEGORICAL_FEATURES)


def materialise_customer_totals(transactions: DataFrame) -> DataFrame:
    """Materialise customer totals for reuse by ``MatrixEncoder.fit`` and ``transform`` on the same transactions."""
    require_columns(transactions, MATRIX_COLUMNS)
    return materialise(customer_totals(transactions))


@dataclass(frozen=True)
class MatrixEncoder(Fitted):
    """Median-imputes and standardises numeric features; mode-imputes and one-hot encodes categorical features."""

    imputer: MedianImputer
    scaler: StandardScaler
    category_imputer: ModeImputer
    encoder: OneHotEncoder

    @classmethod
    def fit(
        cls,
        transactions: DataFrame,
        totals: DataFrame | None = None,
        snapshot: Snapshot = None,
        max_slots: int = MAX_ONE_HOT_SLOTS,
    ) -> Self:
        """Fit on all transactions, with one scan for customer totals and one for category and calendar counts.

        Customer features and (hour, day) pairs repeat across transactions. Fitting on one weighted row
        for each gives the same statistics without a join to the transaction log.
        """
        totals = materialise_customer_totals(transactions) if totals is None else totals
        anonymous_df = totals.filter(F.col(CUSTOMER).isNull()).select(
            F.col("frequency").alias("rows")
        )
        customer_df = features_from_totals(totals, snapshot).withColumn(
            "rows", F.col("frequency")
        )
        # Count (hour, day) as an extra categorical column, which is an empty string for null timestamps.
        enriched_df = add_time_features(transactions).withColumn(
            "calendar", F.concat_ws(" ", *CALENDAR_FEATURES)
        )
        counts = materialise(
            category_counts(enriched_df, [*CATEGORICAL_FEATURES, "calendar"])
        )
        parts = F.split("category", " ").try_cast("array<int>")
        calendar_df = counts.filter(F.col("column_name") == "calendar").withColumns(
            {
                "rows": F.col("row_count"),
                **{
                    name: F.get(parts, index)
                    for index, name in enumerate(CALENDAR_FEATURES)
                },
            }
        )
        (
            (imputer, scaler),
            (calendar_imputer, calendar_scaler),
            category_imputer,
            encoder,
        ) = run_concurrently(
            transactions.sparkSession,
            [
                partial(
                    _fit_numeric_transformers,
                    customer_df.unionByName(anonymous_df, allowMissingColumns=True),
                    CUSTOMER_NUMERIC_FEATURES,
                ),
                partial(_fit_numeric_transformers, calendar_df, CALENDAR_FEATURES),
                partial(ModeImputer.from_counts, counts, CATEGORICAL_FEATURES),
                partial(
                    OneHotEncoder.from_counts, counts, CATEGORICAL_FEATURES, max_slots
                ),
            ],
        )
        return cls(
            MedianImputer(imputer.medians | calendar_imputer.medians),
            StandardScaler(
                scaler.means | calendar_scaler.means,
                scaler.deviations | calendar_scaler.deviations,
            ),
            category_imputer,
            encoder,
        )

    @property
    def feature_names(self) -> list[str]:
        """The numeric feature names, followed by the names of the one-hot slots in ``category_flags``."""
        return [*self.scaler.means, *self.encoder.feature_names]

    def transform(
        self,
        transactions: DataFrame,
        totals: DataFrame | None = None,
        keep: Sequence[str] = ("transaction_id",),
    ) -> DataFrame:
        """Return one row per transaction with the ``keep`` columns, scaled numeric features and ``category_flags``."""
        totals = materialise_customer_totals(transactions) if totals is None else totals
        hot_keys = totals.filter(
            F.col("frequency")
            >= HOT_KEY_SHARE * totals.agg(F.sum("frequency")).scalar()
        )
        inputs = lookup_join(
            add_time_features(transactions),
            features_from_totals(totals),
            CUSTOMER,
            hot_keys=hot_keys,
        )
        imputed = self.category_imputer.transform(self.imputer.transform(inputs))
        flags = F.concat(*map(self.encoder.flags, self.encoder.categories))
        return self.scaler.transform(imputed).select(
            *keep, *self.scaler.means, flags.alias("category_flags")
        )

    def vectors(
        self,
        transactions: DataFrame,
        totals: DataFrame | None = None,
        keep: Sequence[str] = ("transaction_id",),
    ) -> DataFrame:
        """Apply ``transform`` and assemble a ``features`` array of doubles in ``feature_names`` order.

        Numeric features with zero variance at fit time carry no information and are set to 0.
        """
        numeric_columns = (
            F.col(name) if stddev else F.lit(0.0)
            for name, stddev in self.scaler.deviations.items()
        )
        features = F.concat(
            F.array(*numeric_columns), F.col("category_flags").cast("array<double>")
        )
        return self.transform(transactions, totals, keep).select(
            *keep, features.alias("features")
        )


def _fit_numeric_transformers(
    weighted: DataFrame, columns: Sequence[str]
) -> tuple[MedianImputer, StandardScaler]:
    materialised = materialise(weighted.select(*columns, "rows"))
    imputer = MedianImputer.fit(materialised, columns, weight="rows")
    return imputer, StandardScaler.fit(
        imputer.transform(materialised), columns, weight="rows"
    )
