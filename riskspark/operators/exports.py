"""Validation and parsing of the CSV files that branches export.

Files differ in their columns and column order, which Spark's CSV reader cannot handle in a single
read. These operators therefore take a DataFrame of raw lines (``file_name``, ``line_no`` and
``line_text``) and join each line to its file's column layout. A file's lines may span
any number of partitions, so large files are validated and parsed in parallel.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.csv_fields import extract_field, split_fields, null_if_missing
from riskspark.functions.times import parse_clock_time, parse_everyday_time
from riskspark.functions.values import array_literal, parse_number
from riskspark.operators.skew import lookup_join
from riskspark.operators.validation import require_columns
from riskspark.schema import (
    AMOUNT,
    CUSTOMER,
    HEADERS,
    REQUIRED_COLUMNS,
    TIME,
    TRANSACTION_FIELDS,
    Field,
)
from riskspark.sources.scratch import materialise

LINE_COLUMNS = ("file_name", "line_no", "line_text")
REJECTED_STATUSES = ("missing_columns", "bad_times")

# Preserves the raw customer id when a numeric id column cannot represent it.
RAW_CUSTOMER_ID = "written_id"


@dataclass(frozen=True)
class CsvParseOptions:
    """Options for parsing a source's customer ids and timestamps. Both formats are inferred by default.

    If ``text_ids`` is unset, ids are numeric only when all are plain integers, so C1 and 007 are never lost or merged.
    Timestamps may be ISO or, unless ``iso_only`` is set, another common format. ``time_format`` overrides this
    with a Spark datetime pattern, such as ``dd/MM/yyyy HH:mm``.
    """

    text_ids: bool | None = None
    time_format: str | None = None
    iso_only: bool = False

    def settled(self, validation_df: DataFrame) -> Self:
        """Return options with ``text_ids`` resolved. If unset, infer it from the files ``validate_files`` accepted."""
        if self.text_ids is not None:
            return self
        return replace(
            self,
            text_ids=not validation_df.filter(
                ~is_rejected() & (F.col("text_ids") > 0)
            ).isEmpty(),
        )

    def parse_time(self, text: Column) -> Column:
        """Parse text as a timestamp without time zone, returning null if it is malformed."""
        if self.time_format is None:
            return (
                parse_clock_time(text) if self.iso_only else parse_everyday_time(text)
            )
        # Guard with try_to_timestamp because to_timestamp_ntz raises on malformed text.
        pattern = F.lit(self.time_format)
        return F.when(
            F.try_to_timestamp(text, pattern).isNotNull(),
            F.to_timestamp_ntz(text, pattern),
        )

    def parse(self, field: Field, text: Column) -> Column:
        """Parse text as the field's data type, returning null if it is malformed."""
        if field.data_type == "string" or (field.name == CUSTOMER and self.text_ids):
            return text
        return (
            self.parse_time(text)
            if field.name == TIME
            else parse_number(text, field.data_type)
        )


# The format expected from branches: numeric customer ids and ISO timestamps.
STANDARD_PARSE_OPTIONS = CsvParseOptions(text_ids=False, iso_only=True)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Extract each file's first line, if present, as a ``header`` array of column names in a single scan."""
    require_columns(lines, LINE_COLUMNS)
    column_names = split_fields(F.col("line_text"))
    return materialise(
        lines.filter(F.col("line_no") == 1).select(
            "file_name", column_names.alias("header")
        )
    )


def parse_times(
    lines: DataFrame, options: CsvParseOptions = CsvParseOptions()
) -> DataFrame:
    """Return data lines with their parsed timestamp and ``outcome``, for files that have a timestamp column.

    The outcome is parsed, missing or bad. One bad line causes the whole file to be rejected on load.
    """
    time_positions = (
        extract_file_headers(lines)
        .select("file_name", _header_position(HEADERS[TIME]).alias("_time_at"))
        .dropna()
    )
    parsed = _with_parsed_time(
        lookup_join(
            lines.filter(_is_data_line()), time_positions, "file_name", "inner"
        ),
        options,
    )
    return parsed.select(*lines.columns, TIME, "outcome")


def validate_files(
    lines: DataFrame,
    options: CsvParseOptions = CsvParseOptions(),
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    first_lines: DataFrame | None = None,
) -> DataFrame:
    """Return one row per file with its validation ``verdict``: missing_columns, bad_times, empty or ok.

    Each row also has error details, the file's ``header``, the number of ``text_ids`` (customer ids that are not
    plain integers), and a ``fingerprint`` that changes when the file is redelivered with different contents.
    Pass ``first_lines``, if available, to avoid an extra scan.
    """
    headers = extract_file_headers(lines if first_lines is None else first_lines)
    layouts = headers.withColumns(
        {
            "_time_at": _header_position(HEADERS[TIME]),
            "_id_at": _header_position(HEADERS[CUSTOMER]),
        }
    )
    has_bad_time = _is_data_line() & (F.col("outcome") == "bad")
    file_stats = (
        _with_parsed_time(
            lookup_join(lines, layouts.drop("header"), "file_name"), options
        )
        .withColumn("_id_text", extract_field(F.col("line_text"), F.col("_id_at")))
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("line_no") == 1).alias("header_lines"),
            F.count_if(_is_data_line()).alias("data_rows"),
            F.count_if(
                _is_data_line() & _is_text_id(null_if_missing(F.col("_id_text")))
            ).alias("text_ids"),
            F.count_if(has_bad_time).alias("bad_times"),
            F.min(F.when(has_bad_time, F.col("line_no"))).alias("first_bad_line"),
            F.bit_xor(F.xxhash64("line_no", "line_text")).alias("fingerprint"),
        )
    )
    missing_columns = [
        F.when(_header_position(HEADERS[name]).isNull(), HEADERS[name])
        for name in required_columns
    ]
    status = (
        F.when(F.col("missing_columns") != "", "missing_columns")
        .when(F.col("bad_times") > 0, "bad_times")
        .when(F.col("data_rows") == 0, "empty")
        .otherwise("ok")
    )
    return (
        file_stats.join(layouts.drop("_time_at"), "file_name", "left")
        .withColumn("missing_columns", F.concat_ws(",", *missing_columns))
        .withColumn("verdict", status)
    )


def get_rejected_files(validation_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and a human-readable ``reason`` for each file rejected by ``validate_files``."""
    reason = F.when(
        F.col("verdict") == "missing_columns",
        F.format_string("missing columns: %s", "missing_columns"),
    ).otherwise(
        F.format_string(
            "malformed times: %d, the first on line %d", "bad_times", "first_bad_line"
        )
    )
    return validation_df.filter(is_rejected()).select(
        "file_name", reason.alias("reason")
    )


def is_rejected() -> Column:
    """Return a predicate on ``validate_files`` output that matches files that must not be loaded."""
    return F.col("verdict").isin(*REJECTED_STATUSES)


def parse_transactions(
    lines: DataFrame,
    validation_df: DataFrame,
    options: CsvParseOptions = CsvParseOptions(),
    columns: Collection[str] = HEADERS,
) -> DataFrame:
    """Parse each data line of the files accepted by ``validate_files`` into a typed row.

    Strings are not trimmed, and malformed numbers become null. A customer id that cannot be cast losslessly
    to a numeric column is also kept in ``written_id``. Anything outside the standard ``columns`` goes into the
    ``extra_columns`` map, so the schema stays stable when branches add columns.
    """
    options = options.settled(validation_df)
    fields = [
        field for field in TRANSACTION_FIELDS if field.name in {CUSTOMER, *columns}
    ]
    known_names = array_literal([field.header for field in fields], "string")
    extra_names = F.array_except("header", known_names)
    layouts = validation_df.filter(~is_rejected()).select(
        "file_name",
        F.transform(known_names, _header_position).alias("_known_at"),
        extra_names.alias("_extra_names"),
        F.transform(extra_names, _header_position).alias("_extra_at"),
    )
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    split_df = (
        lookup_join(lines.filter(_is_data_line()), layouts, "file_name", "inner")
        .withColumn("_fields", split_fields(F.col("line_text")))
        .withColumn("_known", F.transform("_known_at", _field_at))
        .withColumn(
            "extra_columns",
            F.map_from_arrays("_extra_names", F.transform("_extra_at", _field_at)),
        )
    )
    raw_values = {
        field.name: F.get("_known", index) for index, field in enumerate(fields)
    }
    typed_columns = (
        options.parse(field, raw_values[field.name]).alias(field.name)
        for field in fields
    )
    raw_id = F.when(
        F.lit(not options.text_ids) & _is_text_id(raw_values[CUSTOMER]),
        raw_values[CUSTOMER],
    )
    return split_df.select(
        *passthrough_columns,
        *typed_columns,
        raw_id.alias(RAW_CUSTOMER_ID),
        "extra_columns"
    )


def summarise_files(transactions: DataFrame) -> DataFrame:
    """Compute control totals per loaded file, for reconciliation with the branch that sent it."""
    return transactions.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"),
        F.count_distinct(CUSTOMER).alias("customers"),
        F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("total_amount"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )


def _is_data_line() -> Column:
    return ~F.col("line_no").eqNullSafe(1) & (F.col("line_text") != "")


def _is_text_id(text: Column) -> Column:
    """Check whether an id fails to round-trip through ``bigint``."""
    return ~parse_number(text, "bigint").cast("string").eqNullSafe(text)


def _header_position(name: Column | str) -> Column:
    """Return the 1-based position of the first occurrence of ``name`` in ``header``, or null if it is absent."""
    return F.nullif(F.array_position("header", name), F.lit(0)).cast("int")


def _field_at(position: Column) -> Column:
    return null_if_missing(F.try_element_at("_fields", position))


def _with_parsed_time(lines: DataFrame, options: CsvParseOptions) -> DataFrame:
    """Add the timestamp parsed from field position ``_time_at`` of each line, and its parse ``outcome``."""
    text = F.col("_time_text")
    outcome = (
        F.when(text.isNull(), "missing")
        .when(F.col(TIME).isNull(), "bad")
        .otherwise("parsed")
    )
    return (
        lines.withColumn(
            "_time_text", extract_field(F.col("line_text"), F.col("_time_at"))
        )
        .withColumn("_time_text", null_if_missing(text))
        .withColumn(TIME, options.parse_time(text))
        .withColumn("outcome", outcome)
    )
