"""Monotonic binning and weight of evidence (WoE) encoding, following Siddiqi, *Credit Risk Scorecards* (2006).

Each feature uses the finest equal-frequency binning with a strictly monotonic high-risk rate, falling
back to a median split. Missing values get a separate bin. A bin's WoE is the log ratio of its share of
high-risk customers to its share of low-risk customers, so positive values indicate higher risk.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.values import map_bins, number
from riskspark.operators.fitted import Fitted
from riskspark.operators.quantiles import equal_frequency_cuts
from riskspark.operators.ranking import with_bin_index
from riskspark.operators.validation import require_columns
from riskspark.schema import LABEL, RFM
from riskspark.sources.tables import create_small_df

MAX_BINS = 20
MISSING_BIN = 0

# Customer counts keyed by (bin number, label).
BinLabelCounts = Counter[tuple[int, int]]


class Bin(TypedDict):
    """A non-empty bin with an inclusive upper cut point. Cuts are ``None`` for unbounded ends and the missing bin."""

    bin_no: int
    lower_cut: float | None
    upper_cut: float | None
    high_risk: int
    low_risk: int
    woe: float
    bin_iv: float


@dataclass(frozen=True)
class WoeEncoder(Fitted):
    """A fitted WoE encoder. Stores each feature's bins in ascending order, with the missing-value bin first."""

    bins: dict[str, list[Bin]]

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        features: Sequence[str] = RFM,
        max_bins: int = MAX_BINS,
    ) -> Self:
        """Fit all features together. A single scan computes the label counts for every candidate binning."""
        require_columns(customers, [*features, LABEL])
        candidates = equal_frequency_cuts(customers, features, range(2, max_bins + 1))
        all_cuts = {
            name: sorted(set().union(*candidates[name].values())) for name in features
        }
        counts = _count_by_bin_and_label(customers, all_cuts)
        return cls(
            {
                name: _choose_bins(candidates[name], all_cuts[name], counts[name])
                for name in features
            }
        )

    @property
    def output_columns(self) -> list[str]:
        return [f"{name}_woe" for name in self.bins]

    def weights(self) -> dict[str, Column]:
        """Return WoE expressions keyed by output column. Values in bins that were empty at fit time get a neutral 0."""
        return dict(zip(self.output_columns, map(self._weight, self.bins)))

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add ``<feature>_woe`` for each feature."""
        require_columns(customers, self.bins)
        return customers.withColumns(self.weights())

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and bin, with its bounds, counts, WoE and information value."""
        rows = [
            (
                name,
                *(bin_stats[key] for key in Bin.__annotations__),
                math.fsum(b["bin_iv"] for b in bins),
            )
            for name, bins in self.bins.items()
            for bin_stats in bins
        ]
        schema = (
            "feature string, bin_no int, lower_cut double, upper_cut double, high_risk bigint, low_risk bigint,"
            " woe double, bin_iv double, feature_iv double"
        )
        customer_count = F.col("high_risk") + F.col("low_risk")
        derived_columns = {
            "customers": customer_count,
            "high_risk_rate": F.col("high_risk") / customer_count,
        }
        return create_small_df(spark, rows, schema).withColumns(derived_columns)

    def _weight(self, name: str) -> Column:
        woe_by_bin = {
            bin_stats["bin_no"]: bin_stats["woe"] for bin_stats in self.bins[name]
        }
        missing_woe = woe_by_bin.pop(MISSING_BIN, 0.0)
        cuts = [
            bin_stats["upper_cut"]
            for bin_stats in self.bins[name]
            if bin_stats["upper_cut"] is not None
        ]
        return F.coalesce(
            map_bins(number(name), cuts, list(woe_by_bin.values()) or [0.0]),
            F.lit(missing_woe),
        )


def _count_by_bin_and_label(
    customers: DataFrame, cuts: Mapping[str, Sequence[float]]
) -> dict[str, BinLabelCounts]:
    """Count customers by bin and label for each feature. The number of cut points bounds the collected result."""
    features = list(cuts)
    binned = customers.select(
        F.when(F.col(LABEL).isin(0, 1), F.col(LABEL).cast("int")).alias("label"),
        *(number(name).alias(f"value_{index}") for index, name in enumerate(features)),
    )
    for index, name in enumerate(features):
        binned = with_bin_index(binned, f"value_{index}", cuts[name], f"bin_{index}")
    bins = F.array(
        *(
            F.coalesce(F.col(f"bin_{index}") + 1, F.lit(MISSING_BIN))
            for index in range(len(features))
        )
    )
    grouped = binned.select(
        F.posexplode(bins).alias("index", "bin_no"), "label"
    ).groupBy("index", "bin_no", "label")
    counts_by_feature = defaultdict(Counter)
    for index, bin_no, label, count in grouped.count().collect():
        if label is None:
            raise ValueError(f"{LABEL} must be 0 or 1 in every row")
        counts_by_feature[features[index]][bin_no, label] = count
    return counts_by_feature


def _choose_bins(
    candidates: Mapping[int, Sequence[float]],
    all_cuts: Sequence[float],
    fine_counts: BinLabelCounts,
) -> list[Bin]:
    """Select the finest monotonic candidate binning, falling back to the coarsest."""
    upper_bounds = [*all_cuts, math.inf]
    for _, cuts in sorted(candidates.items(), reverse=True):
        counts = Counter()
        for (fine_bin_no, label), count in fine_counts.items():
            bin_no = (
                MISSING_BIN
                if fine_bin_no == MISSING_BIN
                else bisect_left(cuts, upper_bounds[fine_bin_no - 1]) + 1
            )
            counts[bin_no, label] += count
        if cuts and _is_monotonic(counts, len(cuts) + 1):
            break
    return _compute_woe_bins(cuts, counts)


def _is_monotonic(counts: BinLabelCounts, num_bins: int) -> bool:
    rates = [
        Fraction(counts[bin_no, 1], counts[bin_no, 0] + counts[bin_no, 1])
        for bin_no in range(1, num_bins + 1)
    ]
    return all(a < b for a, b in pairwise(rates)) or all(
        a > b for a, b in pairwise(rates)
    )


def _compute_woe_bins(cuts: Sequence[float], counts: BinLabelCounts) -> list[Bin]:
    bounds = {
        MISSING_BIN: (None, None),
        **dict(enumerate(pairwise([None, *cuts, None]), start=1)),
    }
    total_low_risk, total_high_risk = (
        sum(counts[bin_no, label] for bin_no in bounds) for label in (0, 1)
    )
    bins = []
    for bin_no, (lower, upper) in bounds.items():
        low_risk = counts[bin_no, 0]
        high_risk = counts[bin_no, 1]
        woe = iv = 0.0
        if low_risk and high_risk:
            woe = math.log(high_risk * total_low_risk / (low_risk * total_high_risk))
            iv = (high_risk / total_high_risk - low_risk / total_low_risk) * woe
        if low_risk or high_risk:
            bins.append(
                Bin(
                    bin_no=bin_no,
                    lower_cut=lower,
                    upper_cut=upper,
                    high_risk=high_risk,
                    low_risk=low_risk,
                    woe=woe,
                    bin_iv=iv,
                )
            )
    return bins
