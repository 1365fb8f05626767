"""Validation and ingestion of branch CSV exports, stored in the data directory as a table of raw lines."""

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators import exports
from riskspark.operators.exports import STANDARD_PARSE_OPTIONS
from riskspark.plans import features, ingest
from riskspark.schema import HEADERS, TIME
from riskspark.sources.scratch import new_scratch_path
from riskspark.sources.tables import read_table, table_path


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and return one typed row per data line in the files that pass validation."""
    source_path = table_path(data_dir, "export_lines")
    output_dir = new_scratch_path(spark, "load")
    return (
        ingest.load_exports(spark, source_path, output_dir, STANDARD_PARSE_OPTIONS)
        .read("transactions")
        .select("line_id", *HEADERS)
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return one row per customer in the files that pass validation."""
    source_path = table_path(data_dir, "export_lines")
    output_dir = new_scratch_path(spark, "features")
    return features.prepare_features(
        spark, source_path, output_dir, style=STANDARD_PARSE_OPTIONS
    ).read("customer_features")


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status and error details, for reporting to the branch before loading."""
    results = exports.validate_files(
        read_table(spark, data_dir, "export_lines"), STANDARD_PARSE_OPTIONS
    )
    return results.select(
        "file_name",
        "data_rows",
        "missing_columns",
        "bad_times",
        "first_bad_line",
        "verdict",
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line's wall-clock timestamp and parse status: parsed, missing or bad (rejects the file)."""
    parsed_lines = exports.parse_times(
        read_table(spark, data_dir, "export_lines"), STANDARD_PARSE_OPTIONS
    )
    return parsed_lines.select("line_id", TIME, "outcome")
