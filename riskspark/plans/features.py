"""Jobs that build and maintain feature tables."""

import json
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import exports
from riskspark.operators.concurrency import run_concurrently
from riskspark.operators.customers import (
    Snapshot,
    merge_totals,
    customer_totals,
    features_from_totals,
)
from riskspark.operators.exports import CsvParseOptions
from riskspark.operators.feature_matrix import (
    MATRIX_COLUMNS,
    MatrixEncoder,
    materialise_customer_totals,
)
from riskspark.operators.history import rfm_history
from riskspark.operators.preprocessing import MAX_ONE_HOT_SLOTS
from riskspark.operators.validation import require_columns, require_non_empty
from riskspark.operators.woe import WoeEncoder
from riskspark.plans.ingest import format_validation_report
from riskspark.schema import CUSTOMER, REQUIRED_COLUMNS
from riskspark.sources.deliveries import read_single_batch
from riskspark.sources.outputs import Output
from riskspark.sources.scratch import materialise
from riskspark.sources.transactions import read_transactions

LOAD_DATE = "load_date"
MERGE_MANIFEST_FILE = "merged_rows.json"


def prepare_features(
    spark: SparkSession,
    source: str,
    output_path: str,
    snapshot: Snapshot = None,
    style: CsvParseOptions = CsvParseOptions(),
) -> Output:
    """Build ``customer_features`` from raw CSV files, recording rejected files and reasons in ``refused``.

    Unless overridden by ``style``, customer IDs are inferred as numeric only if all of them are numeric.
    Raises ``ValueError`` if no transactions could be loaded.
    """
    output = Output(spark, output_path)
    totals = aggregate_csv_exports(source, output, style)
    require_non_empty(
        totals, f"transactions that could be loaded; see {output.location('refused')}"
    )
    with output.edition("features") as edition:
        edition.replace("customer_features", features_from_totals(totals, snapshot))
    return output


def aggregate_csv_exports(
    source: str, output: Output, style: CsvParseOptions
) -> DataFrame:
    """Return materialised customer totals from CSV files, after writing ``files``, ``refused`` and ``check.txt``."""
    batch = read_single_batch(output.spark, source, style)
    style = style.settled(batch.checked)
    transactions = exports.parse_transactions(
        batch.lines, batch.checked, style, REQUIRED_COLUMNS
    )
    with output.edition("check") as edition:
        totals, *_ = run_concurrently(
            output.spark,
            [
                lambda: materialise(customer_totals(transactions)),
                lambda: edition.replace("files", batch.checked),
                lambda: edition.replace(
                    "refused", exports.get_rejected_files(batch.checked)
                ),
                lambda: edition.report(
                    "check.txt", format_validation_report(batch.checked, style)
                ),
            ],
        )
    return totals


def merge_batch(output: Output, batch_name: str, batch_df: DataFrame) -> bool:
    """Merge a batch of transactions into ``customer_totals``, skipping it if its name was already merged.

    Reads only the batch and the existing totals, and upserts only the customers in the batch. Raises
    ``ValueError`` if the same name was previously merged with a different row count.
    """
    require_columns(batch_df, REQUIRED_COLUMNS)
    unmerged = _filter_unmerged(output, {batch_name: batch_df.count()})
    if unmerged:
        _upsert_totals(output, batch_name, batch_df, unmerged)
    return bool(unmerged)


def merge_monthly_deliveries(
    spark: SparkSession, source: str, output_path: str
) -> Output:
    """Merge one batch per calendar month of ``load_date``, oldest first, resuming after an interruption.

    The manifest tracks the row count of each merged day, so partial months are merged incrementally.
    Raises ``ValueError`` if a merged day's row count has changed, because its new rows cannot be identified.
    """
    transactions = read_transactions(spark, source, (*REQUIRED_COLUMNS, LOAD_DATE))
    load_day = F.col(LOAD_DATE).cast("date")
    daily_counts = dict(transactions.groupBy(load_day).count().collect())
    if not daily_counts or None in daily_counts:
        raise ValueError(
            f"There must be transactions, and each must have a {LOAD_DATE}"
        )
    output = Output(spark, output_path)
    for month, days in groupby(sorted(daily_counts), key=lambda day: f"{day:%Y-%m}"):
        row_counts = {str(day): daily_counts[day] for day in days}
        # A month merged via merge_batch has a single manifest entry under its name, not one per day.
        if unmerged := _filter_unmerged(
            output,
            (
                {month: sum(row_counts.values())}
                if month in _read_merge_manifest(output)
                else row_counts
            ),
        ):
            _upsert_totals(
                output,
                month,
                transactions.filter(
                    load_day.isin(list(map(date.fromisoformat, unmerged)))
                ),
                unmerged,
            )
    return output


def read_current_features(output: Output) -> DataFrame:
    """Return customer features for all batches merged so far.

    Recency is computed on read rather than stored, so inactive customers' rows do not need rewriting.
    """
    return features_from_totals(output.read("customer_totals"))


def backfill_rfm(
    spark: SparkSession,
    source: str,
    output_path: str,
    snapshots: Sequence[date] | None = None,
) -> Output:
    """Write month-end ``rfm`` snapshots, partitioned by ``snapshot_date``.

    If ``snapshots`` is given, only those partitions are overwritten.
    """
    history = rfm_history(read_transactions(spark, source), snapshots)
    output = Output(spark, output_path)
    with output.edition("backfill") as edition:
        edition.replace_partitions("rfm", history, "snapshot_date")
    return output


def build_feature_matrix(
    spark: SparkSession,
    source: str,
    output_path: str,
    encoder_path: str | None = None,
    max_slots: int = MAX_ONE_HOT_SLOTS,
) -> Output:
    """Write the feature ``matrix``, its ``feature_names.json`` and the fitted encoder.

    Set ``encoder_path`` to the output folder of a previous run to reuse that run's encoder.
    """
    transactions = read_transactions(spark, source, MATRIX_COLUMNS)
    totals = materialise_customer_totals(transactions)
    if encoder_path:
        encoder = MatrixEncoder.load(spark, encoder_path)
    else:
        encoder = MatrixEncoder.fit(transactions, totals, max_slots=max_slots)
    output = Output(spark, output_path)
    with output.edition("matrix") as edition:
        edition.write_text(encoder.file_name(), encoder.to_json())
        edition.write_text(
            "feature_names.json",
            json.dumps(encoder.feature_names, indent=2, ensure_ascii=False),
        )
        edition.replace("matrix", encoder.transform(transactions, totals))
    return output


def write_woe_features(
    customers: DataFrame, encoder_path: str, output_path: str
) -> Output:
    """Apply a saved ``WoeEncoder`` to the customers and write the original and WoE columns to ``encoded``."""
    encoder = WoeEncoder.load(customers.sparkSession, encoder_path)
    output = Output(customers.sparkSession, output_path)
    with output.edition("encode") as edition:
        edition.replace("encoded", encoder.transform(customers))
    return output


def _read_merge_manifest(output: Output) -> dict[str, int]:
    """Return the row count of each day or named batch already merged into the totals."""
    return (
        json.loads(output.read_text(MERGE_MANIFEST_FILE))
        if MERGE_MANIFEST_FILE in output
        else {}
    )


def _filter_unmerged(output: Output, row_counts: dict[str, int]) -> dict[str, int]:
    manifest = _read_merge_manifest(output)
    if changed := [
        name for name, count in row_counts.items() if manifest.get(name, count) != count
    ]:
        raise ValueError(
            f"The rows of {', '.join(changed)} have changed since they were merged"
        )
    return {name: count for name, count in row_counts.items() if name not in manifest}


def _upsert_totals(
    output: Output, batch_name: str, batch_df: DataFrame, row_counts: dict[str, int]
) -> None:
    totals = customer_totals(batch_df)
    if "customer_totals" in output:
        totals = merge_totals(totals, output.read("customer_totals"))
    with output.edition(f"delivery-{batch_name}") as edition:
        edition.upsert("customer_totals", totals, [CUSTOMER])
        edition.write_text(
            MERGE_MANIFEST_FILE, json.dumps(_read_merge_manifest(output) | row_counts)
        )
