"""DeLong's test for the difference in ROC-AUC between two runs (DeLong et al., 1988).

A customer's *placement value* in a run is the fraction of opposite-label customers that the run ranks correctly
relative to them. The mean placement value is the ROC-AUC, and the variance gives its standard error. Placement
values are computed from running totals over the probabilities, which avoids pairwise comparison of customers.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskspark.operators.metrics import ACTUAL_LABEL
from riskspark.operators.ranking import (
    ON_BOUNDARY,
    RANGE_BUCKET,
    running_totals,
    bucket_by_value,
)
from riskspark.operators.skew import lookup_join
from riskspark.operators.validation import require_columns
from riskspark.schema import CUSTOMER, PROBABILITY
from riskspark.sources.scratch import materialise

# Two-sided critical z-value at the 5% significance level, and a tolerance for floating-point rounding error.
CRITICAL_VALUE = 1.96
AUC_DIFFERENCE_TOLERANCE = 1e-9

# Bin a side with more distinct probabilities than this, so the lookup table does not grow with the customer count.
MAX_LOOKUP_POINTS = 100_000

_RUN_PAIR_KEYS = ("baseline_run_id", "challenger_run_id")
_SIDES = ("baseline", "challenger")


def compare_aucs(
    predictions: DataFrame, run_pairs: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Compare the ROC-AUCs of each ``baseline_run_id`` and ``challenger_run_id`` pair on their shared customers.

    Adds ``customers``, ``baseline_auc``, ``challenger_auc``, ``auc_gap`` (challenger minus baseline), ``std_error``
    and ``is_significant``. A customer is included if each run has one distinct probability for them and the labels
    match. Pairs with fewer than two customers in either class are dropped.
    """
    indexed_pairs = materialise(
        run_pairs.select(*_RUN_PAIR_KEYS)
        .distinct()
        .withColumn("pair", F.monotonically_increasing_id())
    )
    paired = materialise(_pair_predictions(predictions, indexed_pairs))
    distinct_counts = paired.agg(
        *(F.approx_count_distinct(F.xxhash64("pair", side)) for side in _SIDES)
    ).first()
    for side, count in zip(_SIDES, distinct_counts):
        paired = (
            _bin_probabilities(paired, side)
            if count > MAX_LOOKUP_POINTS
            else paired.withColumn(f"{side}_net", F.lit(0))
        )
    scores = paired.unpivot(["pair", ACTUAL_LABEL], list(_SIDES), "side", PROBABILITY)
    placement_lookup = materialise(_compute_placement_values(scores))
    for side in _SIDES:
        keyed = paired.withColumn("point", _score_join_key(F.lit(side), F.col(side)))
        placement = F.col("wins")[F.col(ACTUAL_LABEL)] + F.col(f"{side}_net")
        paired = (
            lookup_join(keyed, placement_lookup, "point")
            .withColumn(side, placement)
            .drop("wins")
        )

    placement_diff = F.col("challenger") - F.col("baseline")
    class_counts = [F.count_if(F.col(ACTUAL_LABEL) == label) for label in (0, 1)]

    def compute_auc(doubled_concordance: Column) -> Column:
        return F.avg(F.when(F.col(ACTUAL_LABEL) == 1, doubled_concordance)) / F.nullif(
            2 * class_counts[0], F.lit(0)
        )

    def compute_variance_term(label: int) -> Column:
        sample_variance = F.var_samp(
            F.when(F.col(ACTUAL_LABEL) == label, placement_diff)
        )
        return F.try_divide(
            sample_variance, class_counts[label] * (2.0 * class_counts[1 - label]) ** 2
        )

    auc_stats = paired.groupBy("pair").agg(
        F.least(*class_counts).alias("rarer"),
        F.count("*").alias("customers"),
        *(compute_auc(F.col(side)).alias(f"{side}_auc") for side in _SIDES),
        compute_auc(placement_diff).alias("auc_gap"),
        F.sqrt(compute_variance_term(0) + compute_variance_term(1)).alias("std_error"),
    )
    is_significant = (
        F.abs("auc_gap")
        > critical_value * F.col("std_error") + AUC_DIFFERENCE_TOLERANCE
    )
    comparisons = indexed_pairs.join(auc_stats.filter("rarer >= 2"), "pair").drop(
        "pair", "rarer"
    )
    return run_pairs.join(comparisons, list(_RUN_PAIR_KEYS)).withColumn(
        "is_significant", is_significant
    )


def _pair_predictions(predictions: DataFrame, run_pairs: DataFrame) -> DataFrame:
    """Return one row per ``pair`` ID and customer, with the label and the baseline and challenger probabilities.

    A single aggregation pairs both runs' predictions, deduplicates them and detects conflicting rows.
    """
    require_columns(predictions, ["run_id", CUSTOMER, PROBABILITY, ACTUAL_LABEL])
    valid_predictions = (
        predictions.select("run_id", CUSTOMER, PROBABILITY, ACTUAL_LABEL)
        .dropna()
        .filter(F.col(ACTUAL_LABEL).isin(0, 1))
    )
    exploded_pairs = run_pairs.select(
        "pair", F.posexplode(F.array(*_RUN_PAIR_KEYS)).alias("side", "run_id")
    )
    roles_by_run = exploded_pairs.groupBy("run_id").agg(
        F.collect_list(F.struct("pair", "side")).alias("roles")
    )
    joined = lookup_join(valid_predictions, roles_by_run, "run_id", "inner").select(
        CUSTOMER, PROBABILITY, ACTUAL_LABEL, F.inline("roles")
    )

    def get_unique_prediction(side: int) -> Column:
        prediction = F.when(F.col("side") == side, F.struct(PROBABILITY, ACTUAL_LABEL))
        return F.when(F.min(prediction) == F.max(prediction), F.min(prediction))

    deduplicated = (
        joined.groupBy("pair", CUSTOMER)
        .agg(*map(get_unique_prediction, (0, 1)))
        .toDF("pair", CUSTOMER, *_SIDES)
    )
    baseline_label, challenger_label = (F.col(side)[ACTUAL_LABEL] for side in _SIDES)
    probabilities = (F.col(side)[PROBABILITY].alias(side) for side in _SIDES)
    return deduplicated.filter(baseline_label == challenger_label).select(
        "pair", baseline_label.alias(ACTUAL_LABEL), *probabilities
    )


def _bin_probabilities(paired: DataFrame, side: str) -> DataFrame:
    """Replace one side's probabilities with ascending bin numbers, so rows in the same bin are treated as tied.

    ``<side>_net`` is the correction that keeps placement values exact: the customer's concordant minus discordant
    pairs within the bin. A very frequent probability gets its own bin, whose rows are not shuffled.
    """
    bucketed = bucket_by_value(paired, side, mark_edges=True)
    binned = bucketed.withColumn(
        "band", 2 * F.col(RANGE_BUCKET) + F.col(ON_BOUNDARY).cast("int")
    )
    label = F.col(ACTUAL_LABEL)
    bin_window = Window.partitionBy("pair", "band")

    def count_opposite_label(window: WindowSpec) -> Column:
        return F.when(label == 1, F.sum(1 - label).over(window)).otherwise(
            F.sum(label).over(window)
        )

    def count_ties(window: WindowSpec) -> Column:
        return F.count("*").over(window) - F.rank().over(window) + 1

    # Apply the window with more sort keys first, so both windows share one sort.
    interior_rows = binned.filter(~F.col(ON_BOUNDARY)).withColumn(
        "alike", count_ties(bin_window.orderBy(side, ACTUAL_LABEL))
    )
    running_window = bin_window.orderBy(side)
    num_below = count_opposite_label(running_window) - (
        count_ties(running_window) - F.col("alike")
    )
    num_above = count_opposite_label(
        running_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ) - count_opposite_label(running_window)
    corrected = interior_rows.withColumn(
        f"{side}_net", (2 * label - 1) * (num_below - num_above)
    )
    boundary_rows = binned.filter(ON_BOUNDARY).withColumn(f"{side}_net", F.lit(0))
    combined = (
        corrected.drop("alike")
        .unionByName(boundary_rows)
        .withColumn(side, F.col("band").cast("double"))
    )
    return materialise(combined.select(*paired.columns, f"{side}_net"))


def _compute_placement_values(scores: DataFrame) -> DataFrame:
    """Compute ``wins`` per pair, side and probability: ``2 * concordant + tied`` counts, indexed by label."""
    group_keys = ["pair", "side"]
    count_exprs = F.sum(ACTUAL_LABEL).alias("ones"), F.sum(
        1 - F.col(ACTUAL_LABEL)
    ).alias("zeros")
    label_counts = scores.groupBy(*group_keys, PROBABILITY).agg(*count_exprs)
    measures = {"ones_so_far": F.col("ones"), "zeros_so_far": F.col("zeros")}
    cumulative = running_totals(
        bucket_by_value(materialise(label_counts), PROBABILITY),
        group_keys,
        [F.col(PROBABILITY)],
        measures,
    )
    placements = F.expr(
        "array(2 * (ones_so_far_total - ones_so_far) + ones, 2 * zeros_so_far - zeros)"
    )
    return cumulative.select(
        _score_join_key(F.col("side"), F.col(PROBABILITY)).alias("point"),
        placements.alias("wins"),
    )


def _score_join_key(side: Column, probability: Column) -> Column:
    """Build a composite join key from the pair, side and probability. Adding zero normalises -0.0 to 0.0."""
    return F.concat_ws(" ", "pair", side, probability + 0.0)
