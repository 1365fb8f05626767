"""Read and validate incoming CSV files before parsing.

Files are processed in batches of bounded size. Their contents are never copied: each file is read once for
validation and once for parsing. Only files that fail validation are read again, to assign line numbers.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import exports
from riskspark.operators.exports import CsvParseOptions
from riskspark.operators.skew import lookup_join
from riskspark.schema import REQUIRED_COLUMNS
from riskspark.sources import files
from riskspark.sources.lines import (
    LINE_SCHEMA,
    get_file_paths,
    read_first_lines,
    number_lines,
    read_lines,
)
from riskspark.sources.scratch import materialise
from riskspark.sources.tables import create_small_df

FILES_PER_DELIVERY = 5000


class FileBatch(NamedTuple):
    """A batch of complete files and their validation results.

    ``lines`` holds all lines, ``checked`` the materialised ``validate_files`` results, and ``refused`` the lines
    of rejected files. Data lines read directly from CSV have a null ``line_no``, unless their file is rejected.
    """

    lines: DataFrame
    checked: DataFrame
    refused: DataFrame


def deliveries(
    spark: SparkSession,
    path: str,
    style: CsvParseOptions,
    required: Sequence[str] = REQUIRED_COLUMNS,
    skip: DataFrame | None = None,
) -> Iterator[FileBatch]:
    """Yield validated batches from a CSV file, all files under a directory, or a Parquet line table.

    A CSV file's name is its full URI. Files whose ``file_name`` is in ``skip`` are not opened.
    """
    files.require_path(spark, path)
    if files.is_parquet_path(spark, path):
        lines_df = spark.read.parquet(files.escape_glob(path))
        if skip is not None:
            flagged_df = lookup_join(
                lines_df, skip.select("file_name", F.lit(1).alias("_skip")), "file_name"
            )
            lines_df = flagged_df.filter(F.col("_skip").isNull()).select(
                lines_df.columns
            )
        yield validate_line_table(lines_df, style, required)
        return
    files_df = get_file_paths(
        spark.read.load(files.escape_glob(path), "binaryFile", recursiveFileLookup=True)
    )
    pending_df = (
        files_df if skip is None else files_df.join(skip, "file_name", "left_anti")
    )
    file_iterator = pending_df.orderBy("file_name").toLocalIterator()
    while batch_files := list(islice(file_iterator, FILES_PER_DELIVERY)):
        yield validate_csv_files(spark, batch_files, style, required)


def read_single_batch(
    spark: SparkSession,
    path: str,
    style: CsvParseOptions,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> FileBatch:
    """Union all batches that ``deliveries`` yields for a path into a single batch."""
    batches = list(deliveries(spark, path, style, required))
    batches = batches or [
        validate_line_table(create_small_df(spark, [], LINE_SCHEMA), style, required)
    ]
    return FileBatch(*(reduce(DataFrame.unionByName, dfs) for dfs in zip(*batches)))


def validate_line_table(
    lines_df: DataFrame,
    style: CsvParseOptions,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> FileBatch:
    """Validate the files in a line table where every row has a line number."""
    validation_df = materialise(exports.validate_files(lines_df, style, required))
    return FileBatch(
        lines_df,
        validation_df,
        lookup_join(
            lines_df, exports.get_rejected_files(validation_df), "file_name", "inner"
        ),
    )


def validate_csv_files(
    spark: SparkSession,
    listed: Sequence[Row],
    style: CsvParseOptions,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> FileBatch:
    """Validate the CSV files in ``listed``, a sequence of rows from ``get_file_paths``.

    Headers are detected by matching their text. This is exact for a valid file, because a data line with the same
    text would contain a malformed timestamp. All other files are assigned line numbers and revalidated.
    """
    headers_df = read_first_lines(spark, listed)
    with_header_df = lookup_join(
        read_lines(spark, listed),
        headers_df.selectExpr("file_name", "line_text AS header"),
        "file_name",
    )
    lines_df = with_header_df.selectExpr(
        "file_name", "if(line_text = header, 1L, NULL) AS line_no", "line_text"
    )
    validation_df = materialise(
        exports.validate_files(lines_df, style, required, headers_df)
    )

    needs_revalidation = exports.is_rejected() | (F.col("header_lines") > 1)
    files_to_revalidate = {
        row.file_name
        for row in validation_df.filter(needs_revalidation)
        .select("file_name")
        .collect()
    }
    if not files_to_revalidate:
        return FileBatch(
            lines_df,
            validation_df,
            create_small_df(spark, [], f"{LINE_SCHEMA}, reason string"),
        )
    numbered_df = number_lines(
        read_lines(
            spark, [file for file in listed if file.file_name in files_to_revalidate]
        )
    )
    revalidated = validate_line_table(numbered_df, style, required)
    return FileBatch(
        lines_df,
        validation_df.filter(~needs_revalidation).unionByName(revalidated.checked),
        revalidated.refused,
    )
