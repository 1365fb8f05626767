"""Field parsing for CSV lines whose schema is only known at runtime, from each file's header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that branches use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")

_COMMA_AND_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Fields may be double-quoted, with embedded quotes escaped by doubling."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def extract_field(line: Column, position: Column) -> Column:
    """Return the field at a 1-based position; empty or null if the line has too few fields.

    Lines without quotes skip the split, which is several times faster.
    """
    padded = F.concat(line, F.repeat(F.lit(","), position))
    fast_path = F.substring_index(
        F.call_function("substring_index", padded, F.lit(","), position), ",", -1
    )
    return F.when(
        line.contains('"'), F.try_element_at(split_fields(line), position)
    ).otherwise(fast_path)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
