"""Readers for scoring request logs and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators.validation import require_columns
from riskspark.schema import REQUEST_SCHEMA, RFM
from riskspark.sources import files

_LINE_SCHEMA = f"{REQUEST_SCHEMA}, {', '.join(f'{name} string' for name in RFM)}, _corrupt_record string"


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read ``request_id``, ``received_at`` and the raw ``body`` from JSON Lines, or Parquet with a ``body`` column."""
    files.require_path(spark, path)
    escaped_path = files.escape_glob(path)
    if not files.is_parquet_path(spark, path):
        return parse_request_lines(
            spark.read.text(escaped_path, recursiveFileLookup=True)
        )
    require_columns(
        spark.read.parquet(escaped_path, recursiveFileLookup=True), ["body"]
    )
    return spark.read.schema(REQUEST_SCHEMA).parquet(
        escaped_path, recursiveFileLookup=True
    )


def parse_request_lines(text_df: DataFrame) -> DataFrame:
    """Parse requests from a batch or streaming text source, skipping blank lines.

    A line is a log entry if it parses as one and has no top-level feature values. Any other line is used as the
    request body, so a plain request is scored and a malformed line is rejected with its raw text.
    ``received_at`` defaults to the file's modification time.
    """
    parsed_json = F.from_json(
        "value", _LINE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"}
    )
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    lines_df = text_df.filter(F.trim("value") != "").select(
        "value", modified_at.alias("written_at"), F.inline(F.array(parsed_json))
    )
    is_log_entry = F.coalesce("_corrupt_record", *RFM).isNull() & F.expr(
        "request_id IS NOT NULL OR body IS NOT NULL"
    )
    return lines_df.select(
        "request_id",
        F.coalesce("received_at", "written_at").alias("received_at"),
        F.when(is_log_entry, F.col("body")).otherwise(F.col("value")).alias("body"),
    )
