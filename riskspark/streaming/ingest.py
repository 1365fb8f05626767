"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskspark.operators.exports import CsvParseOptions
from riskspark.plans.ingest import load_batch
from riskspark.sources import files
from riskspark.sources.deliveries import validate_csv_files, validate_line_table
from riskspark.sources.lines import LINE_SCHEMA, get_file_paths
from riskspark.sources.outputs import Edition
from riskspark.streaming.runner import LandingZone, start_output_stream

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def follow_exports(
    spark: SparkSession,
    landing: LandingZone,
    output_path: str,
    style: CsvParseOptions = CsvParseOptions(),
) -> StreamingQuery:
    """Start a stream that validates and loads each new file once, using the batch job's logic and tables.

    Only file paths are streamed, so each file is validated as a whole and large files are read in parallel.
    Rejected files do not fail the stream. If the landing zone contains Parquet, it is read as tables of raw
    CSV lines, and all lines of a CSV file must arrive in the same micro-batch.
    """

    def load_files(new_files: DataFrame, edition: Edition) -> None:
        # The number of collected rows is bounded by landing.files_per_batch.
        if file_rows := new_files.collect():
            load_batch(validate_csv_files(spark, file_rows, style), edition, style)

    def load_lines(lines: DataFrame, edition: Edition) -> None:
        load_batch(validate_line_table(lines, style), edition, style)

    files.require_path(spark, landing.path)
    if files.is_parquet_path(spark, landing.path):
        return start_output_stream(
            landing.read(spark, "parquet", LINE_SCHEMA),
            landing,
            output_path,
            load_lines,
            "append",
        )
    new_files = get_file_paths(landing.read(spark, "binaryFile", _LISTING_SCHEMA))
    return start_output_stream(new_files, landing, output_path, load_files, "append")
