"""Streaming readers for transactions and requests that fail if a file is missing a required column.

A fixed schema alone would read the missing column as null, and the job would silently count nothing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskspark.operators.validation import require_columns
from riskspark.schema import HEADERS, REQUEST_SCHEMA, TRANSACTION_SCHEMA
from riskspark.sources.requests import parse_request_lines
from riskspark.streaming.runner import LandingZone

# Per-type sentinels that never occur in real data, used as column defaults to detect missing columns.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1.7E308D",
    "string": "'<the file has no such column>'",
    "timestamp": "TIMESTAMP '9999-12-31 12:34:56.789012'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 12:34:56.789012'",
}


def read_transaction_stream(
    spark: SparkSession, landing: LandingZone, required_columns: Sequence[str]
) -> DataFrame:
    """Stream the ``required_columns`` of incoming transactions. Parquet files may use the CSV header names.

    JSON omits null values, so a JSON record fails the stream only if it has none of the schema's columns.
    """
    schema = StructType.fromDDL(landing.schema or TRANSACTION_SCHEMA)
    if landing.file_format == "parquet":
        transactions = _read_parquet_stream(
            spark,
            landing,
            [field for field in schema if field.name in required_columns],
            HEADERS,
        )
    else:
        records = landing.read(spark, landing.file_format, schema)
        has_known_column = F.greatest(
            F.lit(False), *(F.col(name).isNotNull() for name in schema.names)
        )
        record = F.when(has_known_column, F.struct("*")).otherwise(
            _raise_file_error("has a record without any known column")
        )
        transactions = records.select(F.inline(F.array(record)))
    require_columns(transactions, required_columns)
    return transactions.select(*required_columns)


def read_request_stream(spark: SparkSession, landing: LandingZone) -> DataFrame:
    """Stream request logs from Parquet or JSON Lines. JSON Lines files may also contain plain requests."""
    if landing.file_format == "parquet":
        return _read_parquet_stream(
            spark,
            landing,
            StructType.fromDDL(landing.schema or REQUEST_SCHEMA).fields,
            {},
        )
    return parse_request_lines(landing.read(spark, "text", "value string"))


def _read_parquet_stream(
    spark: SparkSession,
    landing: LandingZone,
    fields: Sequence[StructField],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Stream Parquet files, resolving each field by its standard name or its alias."""
    read_fields, columns = [], []
    for field in fields:
        sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
        if sentinel is None:
            read_fields.append(field)
            columns.append(F.col(field.name))
            continue
        # Spark column names are case-insensitive, so deduplicate names that differ only in case.
        names = {
            name.lower(): name
            for name in (aliases.get(field.name, field.name), field.name)
        }.values()
        read_fields += [
            StructField(name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
            for name in names
        ]
        column = _raise_file_error(f"lacks the required column {field.name}")
        for name in names:
            column = F.when(F.col(name).eqNullSafe(F.expr(sentinel)), column).otherwise(
                F.col(name)
            )
        columns.append(column.alias(field.name))
    return landing.read(spark, "parquet", StructType(read_fields)).select(*columns)


def _raise_file_error(message: str) -> Column:
    return F.raise_error(F.concat_ws(" ", "_metadata.file_path", F.lit(message)))
