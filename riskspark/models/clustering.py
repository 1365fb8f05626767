"""K-means customer segmentation on standardised recency, frequency and monetary value."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.values import array_literal, feature_vector
from riskspark.operators.concurrency import run_concurrently
from riskspark.operators.preprocessing import StandardScaler
from riskspark.operators.segments import MEAN_COLUMNS, segment_profiles
from riskspark.operators.validation import drop_incomplete_rows
from riskspark.schema import LABEL, RFM, SEED
from riskspark.sources.scratch import materialise
from riskspark.sources.tables import create_small_df

# The cluster count, the number of random initialisations (the best is kept), and the iteration limit for each.
NUM_CLUSTERS = 3
NUM_STARTS = 10
MAX_ITERATIONS = 300

# A run has converged when no centre moves by more than this many standard deviations.
TOLERANCE = 1e-4

_SCALED_COLUMNS = tuple(f"_{name}_scaled" for name in RFM)
_DISTANCE_EPSILON = 1e-20

Centres = list[list[float]]


@dataclass(frozen=True)
class Clustering:
    """Customers with their ``cluster`` and ``distance`` to its centroid, plus one profile per cluster.

    Cluster ids are ordered from the riskiest (0) to the most engaged.
    """

    customers: DataFrame
    profiles: DataFrame

    @property
    def labels(self) -> DataFrame:
        """The customers, labelled high-risk if they are in the riskiest cluster."""
        return self.customers.withColumn(LABEL, (F.col("cluster") == 0).cast("int"))


def cluster_customers(
    customers: DataFrame,
    k: int = NUM_CLUSTERS,
    starts: int = NUM_STARTS,
    seed: int = SEED,
    at_least: int = 0,
) -> Clustering:
    """Cluster customers with no missing features, keeping the best of ``starts`` random initialisations.

    Returns fewer than ``k`` clusters only if there are fewer than ``k`` distinct points. Raises
    ``ValueError`` if there are fewer than ``at_least`` complete customer rows.
    """
    scaled_df, scaler = _standardise_features(customers, at_least)
    centres = _fit_best_centres(scaled_df, [k], starts, seed)[k]
    assigned_df = scaled_df.withColumn(
        "cluster", _nearest_centre(_centres_literal(centres))
    )
    profiles = segment_profiles(assigned_df, "cluster").drop("is_riskiest")
    ranked_profiles = sorted(
        profiles.collect(), key=lambda row: (-row.risk_score, row.cluster)
    )
    profiles = create_small_df(
        scaled_df.sparkSession, ranked_profiles, profiles.schema.toDDL()
    )
    ranked_cluster_ids = array_literal([row.cluster for row in ranked_profiles], "int")
    risk_rank = (F.array_position(ranked_cluster_ids, F.col("cluster")) - 1).cast("int")
    means = [
        [scaler.scale(name, row[mean]) for name, mean in zip(RFM, MEAN_COLUMNS)]
        for row in ranked_profiles
    ]
    distance = F.sqrt(_squared_distances(_centres_literal(means))[F.col("cluster")])
    return Clustering(
        assigned_df.withColumn("cluster", risk_rank)
        .withColumn("distance", distance)
        .drop(*_SCALED_COLUMNS),
        profiles.withColumn("cluster", risk_rank).withColumn(
            "is_riskiest", F.col("cluster") == 0
        ),
    )


def sweep_cluster_counts(
    customers: DataFrame,
    k_values: Sequence[int] = range(2, 9),
    starts: int = NUM_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Compute inertia and explained variance for each k, skipping any k above the number of distinct points."""
    scaled_df, scaler = _standardise_features(customers)
    centre_sets = [
        centres
        for k, centres in _fit_best_centres(scaled_df, k_values, starts, seed).items()
        if len(centres) == k
    ]
    cluster_stats = (
        scaled_df.withColumn(
            "centres", F.explode(array_literal(centre_sets, "array<array<double>>"))
        )
        .groupBy(
            F.size("centres").alias("k"),
            _nearest_centre(F.col("centres")).alias("cluster"),
        )
        .agg(
            F.count("*").alias("size"),
            sum(map(F.var_pop, _SCALED_COLUMNS)).alias("spread"),
        )
    )
    # After standardisation, every non-constant feature has unit variance.
    total_squares = F.sum("size") * float(
        sum(stddev > 0 for stddev in scaler.deviations.values())
    )
    inertia = F.sum(F.col("size") * F.col("spread"))
    return cluster_stats.groupBy("k").agg(
        F.sum("size").alias("customers"),
        total_squares.alias("total_squares"),
        inertia.alias("inertia"),
        (1 - inertia / total_squares).alias("explained"),
        F.sort_array(F.collect_list("size"), asc=False).alias("cluster_sizes"),
    )


def _standardise_features(
    customers: DataFrame, at_least: int = 0
) -> tuple[DataFrame, StandardScaler]:
    complete_df = materialise(drop_incomplete_rows(customers))
    if at_least and complete_df.count() < at_least:
        raise ValueError(
            f"Clustering needs {at_least} or more customers that have every feature"
        )
    scaler = StandardScaler.fit(complete_df, RFM)
    return (
        complete_df.withColumns(dict(zip(_SCALED_COLUMNS, map(scaler.scaled, RFM)))),
        scaler,
    )


def _fit_best_centres(
    scaled_df: DataFrame, k_values: Sequence[int], starts: int, seed: int
) -> dict[int, Centres]:
    """For each k, return the centres from the random initialisation with the lowest final inertia.

    Duplicate feature vectors are aggregated into a single weighted point.
    """
    spark = scaled_df.sparkSession
    points = materialise(scaled_df.groupBy(*_SCALED_COLUMNS).count())
    vectors = points.select(
        feature_vector(_SCALED_COLUMNS).alias("features"), "count"
    ).persist()

    def fit_kmeans(k: int, start: int) -> KMeansModel:
        # MLlib's block solver fails when an initialisation has fewer than k distinct centres.
        estimator = KMeans(
            k=k, weightCol="count", maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
        )
        return estimator.setSeed(seed + start).fit(vectors)

    def select_best_centres(k: int) -> Centres:
        best_model = min(
            (models[k, start] for start in range(starts)),
            key=lambda model: model.summary.trainingCost,
        )
        return _ensure_nonempty_clusters(points, best_model, k)

    try:
        if not vectors.count():
            return {k: [] for k in k_values}
        fit_args = list(product(k_values, range(starts)))
        models = dict(
            zip(
                fit_args,
                run_concurrently(
                    spark, [partial(fit_kmeans, *args) for args in fit_args]
                ),
            )
        )
        return dict(
            zip(
                k_values,
                run_concurrently(
                    spark, [partial(select_best_centres, k) for k in k_values]
                ),
            )
        )
    finally:
        vectors.unpersist()


def _ensure_nonempty_clusters(
    scaled_df: DataFrame, model: KMeansModel, k: int
) -> Centres:
    """Return the centres of non-empty clusters, adding the farthest points if MLlib yields fewer than ``k``."""
    centres = [
        centre.tolist()
        for centre, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    while len(centres) < k:
        farthest = F.max(
            F.struct(
                F.array_min(_squared_distances(_centres_literal(centres))),
                *_SCALED_COLUMNS,
            )
        )
        squared_distance, *point = scaled_df.agg(farthest).first()[0]
        if squared_distance <= _DISTANCE_EPSILON:
            break
        centres.append(point)
    return centres


def _centres_literal(centres: Centres) -> Column:
    return array_literal(centres, "array<double>")


def _squared_distances(centres: Column) -> Column:
    return F.transform(
        centres,
        lambda centre: sum(
            (F.col(name) - centre[i]) ** 2 for i, name in enumerate(_SCALED_COLUMNS)
        ),
    )


def _nearest_centre(centres: Column) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
