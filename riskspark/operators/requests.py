"""Parsing of scoring requests: JSON objects with the three RFM features and an optional customer ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.json_members import extract_json_members
from riskspark.functions.values import any_null, with_optimiser_barrier, parse_number
from riskspark.operators.validation import require_columns
from riskspark.schema import CUSTOMER, RFM

# Customer ID used when a request does not provide one.
DEFAULT_CUSTOMER_ID = "CUSTOMER_001"

# Read every field as a string, because callers may send quoted numbers.
_BODY_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in (CUSTOMER, *RFM))}>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser limits nesting depth and number and key length. Bodies shorter than this cannot hit those limits.
_MIN_OVER_LIMIT_LENGTH = 1000

# Matches IDs that Spark's parser may have re-serialised: decimals, exponents, negative zero, arrays and objects.
_REWRITTEN_ID_PATTERN = r'\A(?:-?\d++\.|0\z|[\[{"])'


def parse_requests(
    request_log: DataFrame, default_customer: str | None = DEFAULT_CUSTOMER_ID
) -> DataFrame:
    """Parse each row's ``body`` and add ``customer_id``, the features and ``error``, in batch or streaming.

    ``error`` is the first matching code: ``malformed`` (not exactly one strict JSON object),
    ``missing_field`` (a feature is absent or null) or ``bad_number`` (a feature is not a finite
    number). When it is set, the other added columns are null. Unknown keys are ignored, duplicate keys
    use the last value, and value ranges are not validated. IDs are preserved verbatim, so 1.50 stays 1.50.
    """
    require_columns(request_log, ["body"])
    request = F.col("_request")
    has_missing_field = any_null(request[name] for name in RFM)
    parsed_columns = {
        CUSTOMER: request[CUSTOMER],
        **{name: parse_number(request[name]) for name in RFM},
        "error": F.when(request.isNull(), "malformed").when(
            has_missing_field, "missing_field"
        ),
    }
    parsed = _with_parsed_body(request_log).select(
        *request_log.columns, with_optimiser_barrier(parsed_columns)
    )
    has_bad_number = any_null(map(F.col, RFM))
    validated = parsed.withColumn(
        "error", F.coalesce("error", F.when(has_bad_number, "bad_number"))
    )
    values = {
        CUSTOMER: F.coalesce(CUSTOMER, F.lit(default_customer)),
        **{name: F.col(name) for name in RFM},
    }
    return validated.withColumns(
        {name: F.when(is_valid(), value) for name, value in values.items()}
    )


def valid_requests(
    request_log: DataFrame, default_customer: str | None = DEFAULT_CUSTOMER_ID
) -> DataFrame:
    """Parse the requests and return the valid ones, without the ``body`` and ``error`` columns."""
    return (
        parse_requests(request_log, default_customer)
        .filter(is_valid())
        .drop("body", "error")
    )


def is_valid() -> Column:
    """Return a predicate that is true for ``parse_requests`` rows with no error."""
    return F.col("error").isNull()


def _with_parsed_body(request_log: DataFrame) -> DataFrame:
    """Add ``_request``, a struct of the body's fields that is null unless the body is exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the body is
    wrapped in an array and followed by a sentinel element containing its hash: the sentinel is parsed
    as the second element only if the body is exactly one value. The rare bodies that Spark may have
    wrongly rejected or altered are re-parsed in Python.
    """
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(f',{{"{CUSTOMER}":"'), sentinel, F.lit('"}]')
    )
    values = F.col("_values")
    is_single_value = (F.size(values) == 2) & (F.get(values, 1)[CUSTOMER] == sentinel)
    parsed = request_log.withColumn(
        "_values",
        F.from_json(wrapped_body, f"array<{_BODY_SCHEMA}>", _STRICT_JSON_OPTIONS),
    )
    parsed = parsed.select(
        *request_log.columns,
        with_optimiser_barrier({"_first": F.when(is_single_value, F.get(values, 0))}),
    )
    spark_result = F.col("_first")
    needs_fallback = spark_result[CUSTOMER].rlike(_REWRITTEN_ID_PATTERN) | (
        spark_result.isNull() & (F.length("body") > _MIN_OVER_LIMIT_LENGTH)
    )
    fallback_result = extract_json_members(
        F.when(needs_fallback, F.make_valid_utf8("body")), (CUSTOMER, *RFM)
    )
    return parsed.withColumn("_request", F.coalesce(fallback_result, spark_result))
