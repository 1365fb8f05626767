"""Jobs that ingest CSV exports into a single typed table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import exports
from riskspark.operators.concurrency import run_concurrently
from riskspark.operators.exports import CsvParseOptions
from riskspark.operators.skew import lookup_join
from riskspark.schema import CUSTOMER
from riskspark.sources.deliveries import FileBatch, deliveries
from riskspark.sources.outputs import Edition, Output
from riskspark.sources.scratch import materialise

NO_NEW_FILES_MESSAGE = "No new files"


def load_exports(
    spark: SparkSession,
    source: str,
    output_path: str,
    style: CsvParseOptions = CsvParseOptions(),
) -> Output:
    """Incrementally load the files at ``source``, skipping those already loaded into this output.

    Writes ``transactions``, per-file validation status to ``files``, the lines of rejected files and the
    reason to ``refused``, and totals to ``load.txt``. An entire file is rejected if it lacks a required
    column or contains a malformed timestamp; it is retried once its contents change.

    Customer IDs are stored as strings unless all IDs in the first batch are numeric. Non-numeric IDs later
    loaded into a numeric table are reported and preserved in ``written_id``, from which downstream jobs restore them.
    """
    output = Output(spark, output_path)
    has_batches = False
    loaded_files = (
        output.read("files").filter(F.col("verdict") == "ok")
        if "files" in output
        else None
    )
    for batch in deliveries(spark, source, style, skip=loaded_files):
        has_batches = True
        with output.edition("load") as edition:
            load_batch(batch, edition, style)
    if not has_batches:
        with output.edition("load") as edition:
            edition.report("load.txt", [NO_NEW_FILES_MESSAGE])
    return output


def load_batch(
    batch: FileBatch, edition: Edition, style: CsvParseOptions = CsvParseOptions()
) -> None:
    """Load a batch of whole files. Rows and file statuses commit in one edition, making the load idempotent."""
    file_statuses, rejected_lines, output = batch.checked, batch.refused, edition.output
    if "files" in output:
        seen_files = output.read("files").select(F.struct("*").alias("seen"))
        is_loaded_or_unchanged = (F.col("seen.verdict") == "ok") | (
            F.col("seen.fingerprint") == F.col("fingerprint")
        )
        is_processed = (
            F.col("seen.file_name") == F.col("file_name")
        ) & is_loaded_or_unchanged
        file_statuses = materialise(
            file_statuses.join(seen_files, is_processed, "left_anti")
        )
        rejected_lines = lookup_join(
            rejected_lines, file_statuses.select("file_name"), "file_name", "inner"
        )
        if style.text_ids is None:
            style = replace(
                style,
                text_ids=dict(output.read("transactions").dtypes)[CUSTOMER] == "string",
            )
    style = style.settled(file_statuses)
    run_concurrently(
        output.spark,
        [
            lambda: edition.append(
                "transactions",
                exports.parse_transactions(batch.lines, file_statuses, style),
            ),
            lambda: edition.append("refused", rejected_lines),
            lambda: edition.upsert("files", file_statuses, ["file_name"]),
            lambda: edition.report(
                "load.txt", format_validation_report(file_statuses, style)
            ),
        ],
    )


def format_validation_report(
    file_statuses: DataFrame, style: CsvParseOptions
) -> list[str]:
    """Format file and row counts per validation status, noting any IDs that a numeric column cannot store."""
    totals = sorted(
        file_statuses.groupBy("verdict")
        .agg(F.count("*"), F.sum("data_rows"), F.sum("text_ids"))
        .collect()
    )
    lines = [
        f"{status}: {file_count:,} files, {row_count:,} rows"
        for status, file_count, row_count, _ in totals
    ]
    text_id_count = sum(
        count for status, *_, count in totals if status not in exports.REJECTED_STATUSES
    )
    if text_id_count and not style.text_ids:
        lines.append(
            f"Customer ids that are no plain numbers: {text_id_count:,} rows; see text_ids in the table files"
        )
    return lines or [NO_NEW_FILES_MESSAGE]
