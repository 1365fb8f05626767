"""Single entry point for reading transactions in any supported storage format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.csv_fields import null_if_missing
from riskspark.operators import exports
from riskspark.operators.exports import CsvParseOptions
from riskspark.operators.validation import require_columns
from riskspark.schema import CUSTOMER, HEADERS, REQUIRED_COLUMNS, TIME
from riskspark.sources import files
from riskspark.sources.deliveries import read_single_batch
from riskspark.sources.outputs import Output
from riskspark.sources.scratch import new_scratch_path


def read_transactions(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    style: CsvParseOptions | None = None,
) -> DataFrame:
    """Read transactions from CSV, Parquet or the ingest job's output, using the standard column names.

    Raises ``FileNotFoundError`` for a missing path, and ``ValueError`` for a missing required column
    or a malformed timestamp. The ingest job quarantines invalid files instead of failing.
    Unless overridden by ``style``, customer IDs are parsed as numbers only if all of them are numeric.
    """
    files.require_path(spark, path)
    style = style or CsvParseOptions()
    ingest_output = Output(spark, path)
    if "transactions" in ingest_output:
        transactions = _read_loaded_table(ingest_output, style)
    elif files.is_parquet_path(spark, path):
        raw_df = spark.read.parquet(files.escape_glob(path))
        renamed_df = raw_df.withColumnsRenamed(
            {header: name for name, header in HEADERS.items()}
        )
        transactions = _parse_time_column(renamed_df, style)
    else:
        transactions = _read_csv(spark, path, required_columns, style)
    require_columns(transactions, required_columns)
    return transactions


def _read_loaded_table(ingest_output: Output, style: CsvParseOptions) -> DataFrame:
    """Read ingested transactions, restoring all customer IDs to strings if non-numeric IDs arrived later."""
    transactions = ingest_output.read("transactions")
    if style.settled(ingest_output.read("files")).text_ids:
        transactions = transactions.withColumn(
            CUSTOMER,
            F.coalesce(exports.RAW_CUSTOMER_ID, F.col(CUSTOMER).cast("string")),
        )
    return transactions.drop("line_id", "line_no", exports.RAW_CUSTOMER_ID)


def _read_csv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    style: CsvParseOptions,
) -> DataFrame:
    """Parse CSV files into typed rows and stage them as Parquet to avoid reparsing on every scan."""
    batch = read_single_batch(
        spark, path, style, [name for name in required_columns if name in HEADERS]
    )
    rejected_files = exports.get_rejected_files(batch.checked)
    rejected_count, example = rejected_files.agg(
        F.count("*"), F.min(F.struct("file_name", "reason"))
    ).first()
    if rejected_count:
        raise ValueError(
            f"{rejected_count} file(s) cannot be read, such as {example.file_name} with {example.reason}"
        )
    parsed_df = exports.parse_transactions(batch.lines, batch.checked, style)
    staging_path = new_scratch_path(spark, "transactions")
    parsed_df.drop("line_no", exports.RAW_CUSTOMER_ID).write.parquet(staging_path)
    return spark.read.parquet(files.escape_glob(staging_path))


def _parse_time_column(transactions: DataFrame, style: CsvParseOptions) -> DataFrame:
    """Convert the time column to a timestamp if it is stored as a string or date."""
    time_dtype = dict(transactions.dtypes).get(TIME)
    if time_dtype == "date":
        return transactions.withColumn(TIME, F.col(TIME).cast("timestamp_ntz"))
    if time_dtype != "string":
        return transactions
    time_text = null_if_missing(F.col(TIME))
    malformed_row = (
        transactions.filter(
            time_text.isNotNull() & style.parse_time(time_text).isNull()
        )
        .select(TIME)
        .first()
    )
    if malformed_row:
        raise ValueError(
            f"{TIME} holds malformed times, such as {malformed_row[TIME]!r}"
        )
    return transactions.withColumn(TIME, style.parse_time(time_text))
