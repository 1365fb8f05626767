"""Jobs that assign proxy risk labels to customers, since the data has no credit default label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.models.clustering import NUM_CLUSTERS, cluster_customers
from riskspark.operators.customers import compute_rfm
from riskspark.operators.history import label_history, label_outcomes
from riskspark.operators.labels import (
    RISK_QUANTILE,
    TRAINING_COLUMNS,
    label_agreement,
    build_training_dataset,
)
from riskspark.operators.split import TEST_SHARE, stratified_split
from riskspark.operators.validation import count_labels
from riskspark.schema import CUSTOMER, LABEL, RFM, SEED
from riskspark.sources.outputs import Edition, Output
from riskspark.sources.transactions import read_transactions


def label_by_behaviour(
    spark: SparkSession, source: str, output_path: str, quantile: float = RISK_QUANTILE
) -> Output:
    """Overwrite ``training_set`` and ``labels.txt`` using the transactions at ``source``."""
    transactions = read_transactions(spark, source, TRAINING_COLUMNS)
    output = Output(spark, output_path)
    with output.edition("label") as edition:
        write_training_set(transactions, edition, quantile)
    return output


def write_training_set(
    transactions: DataFrame, edition: Edition, quantile: float = RISK_QUANTILE
) -> None:
    """Write ``training_set`` and its class balance report to an edition."""
    customers = edition.replace(
        "training_set", build_training_dataset(transactions, quantile)
    )
    edition.report("labels.txt", format_class_balance(*count_labels(customers)))


def label_by_cluster(
    spark: SparkSession,
    source: str,
    output_path: str,
    k: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> Output:
    """Label the least engaged cluster as high-risk, and write ``labels``, cluster ``profiles`` and ``clusters.txt``."""
    clustering = cluster_customers(
        compute_rfm(read_transactions(spark, source)), k, seed=seed, at_least=k
    )
    output = Output(spark, output_path)
    with output.edition("label") as edition:
        edition.replace(
            "labels", clustering.labels.select(CUSTOMER, *RFM, "cluster", LABEL)
        )
        profiles = edition.replace("profiles", clustering.profiles).collect()
        high_risk_profile, *low_risk_profiles = sorted(
            profiles, key=lambda profile: profile.cluster
        )
        edition.report(
            "clusters.txt",
            [
                *(
                    f"Cluster {profile.cluster}: {profile.customers:,} customers, risk score {profile.risk_score:.3f}"
                    for profile in (high_risk_profile, *low_risk_profiles)
                ),
                f"Flagged: cluster {high_risk_profile.cluster}",
                *format_class_balance(
                    sum(profile.customers for profile in low_risk_profiles),
                    high_risk_profile.customers,
                ),
            ],
        )
    return output


def compare_labels(spark: SparkSession, source: str, output_path: str) -> Output:
    """Write each customer's behaviour and cluster proxy ``labels``, and their ``agreement``.

    Neither label reflects actual defaults, so disagreement shows how sensitive results are to the choice of proxy.
    """
    customers = build_training_dataset(
        read_transactions(spark, source, TRAINING_COLUMNS)
    )
    clustering = cluster_customers(
        customers.withColumnRenamed(LABEL, "behaviour_flag"), at_least=NUM_CLUSTERS
    )
    proxy_labels = clustering.labels.select(
        CUSTOMER, "behaviour_flag", "cluster", F.col(LABEL).alias("cluster_flag")
    )
    output = Output(spark, output_path)
    with output.edition("compare") as edition:
        labels = edition.replace("labels", proxy_labels)
        edition.replace(
            "agreement", label_agreement(labels, "behaviour_flag", "cluster_flag")
        )
    return output


def backtest_label(
    spark: SparkSession, source: str, output_path: str, quantile: float = RISK_QUANTILE
) -> Output:
    """Write the behaviour ``labels`` as of the start of each month, and that month's ``outcomes``.

    If the label is predictive, high-risk customers should show more subsequent fraud than low-risk customers.
    """
    history = label_history(
        read_transactions(spark, source, TRAINING_COLUMNS), quantile
    )
    output = Output(spark, output_path)
    with output.edition("backtest") as edition:
        edition.replace(
            "outcomes",
            label_outcomes(edition.replace("labels", history, ["snapshot_date"])),
        )
    return output


def split_customers(
    customers: DataFrame,
    output_path: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> Output:
    """Write a stratified train/test ``split`` of labelled customers, partitioned by ``subset``."""
    split = stratified_split(customers, test_share, seed)
    output = Output(customers.sparkSession, output_path)
    with output.edition("split") as edition:
        edition.replace("split", split, partition_by=["subset"])
    return output


def format_class_balance(low_risk_count: int, high_risk_count: int) -> list[str]:
    """Return report lines with the count and percentage of each label."""
    return [
        f"Label {label}: {count:,} customers ({count / max(low_risk_count + high_risk_count, 1):.1%})"
        for label, count in enumerate((low_risk_count, high_risk_count))
    ]
