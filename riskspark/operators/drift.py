"""Feature drift between training data and live requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.values import map_bins, number
from riskspark.operators.quantiles import equal_frequency_cuts
from riskspark.operators.validation import require_columns
from riskspark.schema import RFM
from riskspark.sources.tables import create_small_df

DRIFT_BINS = 10

# Lower bound on bin shares, so that an empty bin does not make the PSI infinite.
MIN_BIN_SHARE = 0.0001


def population_stability_index(
    training: DataFrame,
    requests: DataFrame,
    features: Sequence[str] = RFM,
    num_bins: int = DRIFT_BINS,
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and bin.

    Uses approximately equal-frequency bins from the training data. As a rule of thumb, a PSI below 0.1
    is stable and one above 0.25 calls for retraining.
    """
    require_columns(training, features)
    require_columns(requests, features)
    bin_edges = {
        name: edges[num_bins]
        for name, edges in equal_frequency_cuts(training, features, [num_bins]).items()
    }
    bin_numbers = {name: range(1, len(bin_edges[name]) + 2) for name in features}
    binned = F.posexplode(
        F.array(
            *(
                map_bins(number(name), bin_edges[name], bin_numbers[name])
                for name in features
            )
        )
    )

    def assign_bins(df: DataFrame, is_request: bool) -> DataFrame:
        return df.select(
            binned.alias("feature_no", "bin_no"), F.lit(is_request).alias("is_request")
        ).dropna()

    all_bins = create_small_df(
        training.sparkSession,
        [
            (feature_no, bin_no, None)
            for feature_no, name in enumerate(features)
            for bin_no in bin_numbers[name]
        ],
        "feature_no int, bin_no int, is_request boolean",
    )
    counts = (
        all_bins.unionByName(assign_bins(training, False))
        .unionByName(assign_bins(requests, True))
        .groupBy("feature_no", "bin_no")
        .agg(
            F.count_if(~F.col("is_request")).alias("train_count"),
            F.count_if("is_request").alias("request_count"),
        )
    )
    feature_window = Window.partitionBy("feature_no")

    def bin_share(count_column: str) -> Column:
        return F.greatest(
            F.try_divide(count_column, F.sum(count_column).over(feature_window)),
            F.lit(MIN_BIN_SHARE),
        )

    expected = bin_share("train_count")
    actual = bin_share("request_count")
    return counts.withColumn(
        "bin_psi", (actual - expected) * F.log(actual / expected)
    ).select(
        F.lit(list(features))[F.col("feature_no")].alias("feature"),
        "bin_no",
        "train_count",
        "request_count",
        "bin_psi",
        F.sum("bin_psi").over(feature_window).alias("feature_psi"),
    )
