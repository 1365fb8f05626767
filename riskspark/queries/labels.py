"""Queries for the two proxy labels, customer segments and the train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.models import clustering
from riskspark.operators import customers, labels
from riskspark.operators.segments import segment_profiles
from riskspark.plans import labelling
from riskspark.schema import CATEGORY, CUSTOMER, LABEL
from riskspark.sources.scratch import new_scratch_path
from riskspark.sources.tables import read_table, table_path

THRESHOLD_RANK_ERROR = 0.0001


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling job and return each customer's RFM features and behaviour label."""
    output = labelling.label_by_behaviour(
        spark, table_path(data_dir, "payments"), new_scratch_path(spark, "labels")
    )
    return output.read("training_set")


def behaviour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behaviour labels, including the risk score and threshold for auditing."""
    return labels.compute_behaviour_labels(read_table(spark, data_dir, "payments"))


def behaviour_label_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behaviour labels using a threshold approximated in a single scan."""
    return labels.compute_behaviour_labels(
        read_table(spark, data_dir, "payments"), rank_error=THRESHOLD_RANK_ERROR
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the behaviour label, overall and in the train and test subsets."""
    return labels.label_distribution(behaviour_label(spark, data_dir))


def attach_supplied_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current RFM features to the labels from the previous training set."""
    features = customers.compute_rfm(read_table(spark, data_dir, "payments"))
    return labels.attach_labels(
        features, read_table(spark, data_dir, "labelled_customers")
    )


def label_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from previous to current labels, including added and removed customers."""
    return labels.label_migration(
        read_table(spark, data_dir, "labelled_customers"),
        behaviour_label(spark, data_dir),
    )


def high_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction volume and spend by provider and channel, overall and for high-risk customers."""
    payments = read_table(spark, data_dir, "payments")
    return labels.high_risk_exposure(
        payments, labels.compute_behaviour_labels(payments)
    )


def segment_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by their most frequent product category and compute each segment's risk profile."""
    payments = read_table(spark, data_dir, "payments")
    segments = customers.most_frequent_category(payments).withColumnRenamed(
        CATEGORY, "segment"
    )
    return segment_profiles(
        customers.compute_rfm(payments).join(segments, CUSTOMER), "segment"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified 80/20 train/test split of the labelled customers and return each customer's subset."""
    output = labelling.split_customers(
        read_table(spark, data_dir, "labelled_customers"),
        new_scratch_path(spark, "split"),
    )
    return output.read("split").select(CUSTOMER, LABEL, "subset")


def cluster_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job and return cluster assignments, labelling the least engaged cluster as high risk."""
    output = labelling.label_by_cluster(
        spark, table_path(data_dir, "payments"), new_scratch_path(spark, "clusters")
    )
    return output.read("labels")


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the behaviour and cluster labels."""
    output = labelling.compare_labels(
        spark, table_path(data_dir, "payments"), new_scratch_path(spark, "agreement")
    )
    return output.read("agreement")


def proxy_label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the behaviour label as of each month's start against that month's fraud and spend per class."""
    output = labelling.backtest_label(
        spark, table_path(data_dir, "payments"), new_scratch_path(spark, "outcomes")
    )
    return output.read("outcomes")


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled customer's cluster and distance from its centroid in standard deviations."""
    result = clustering.cluster_customers(
        read_table(spark, data_dir, "labelled_customers")
    )
    return result.customers.select(CUSTOMER, "cluster", "distance")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster profiles for the labelled customers in original units, ranked by descending risk."""
    return clustering.cluster_customers(
        read_table(spark, data_dir, "labelled_customers")
    ).profiles


def cluster_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current customers and return the feature means and risk scores that determine the cluster label."""
    return clustering.cluster_customers(
        customers.compute_rfm(read_table(spark, data_dir, "payments"))
    ).profiles


def riskiest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster labelled high risk and its ``share`` of the clustered customers."""
    profiles = cluster_risk_scores(spark, data_dir)
    share = F.col("customers") / profiles.agg(F.sum("customers")).scalar()
    return profiles.withColumn("share", share).filter("is_riskiest").drop("is_riskiest")


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate clustering fit for k from 2 to 8 to validate the choice of k = 3."""
    return clustering.sweep_cluster_counts(
        read_table(spark, data_dir, "labelled_customers")
    )
