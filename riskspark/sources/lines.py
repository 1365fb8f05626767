"""Read CSV files into a line table with the columns ``file_name``, ``line_no`` and ``line_text``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.operators.concurrency import run_concurrently
from riskspark.operators.skew import lookup_join
from riskspark.sources import files
from riskspark.sources.scratch import materialise
from riskspark.sources.tables import create_small_df

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def get_file_paths(binary_files_df: DataFrame) -> DataFrame:
    """Select each file's ``path`` and URI (as ``file_name``) from a ``binaryFile`` source. No file is opened."""
    return binary_files_df.select(
        "path", F.col("_metadata.file_path").alias("file_name")
    )


def read_first_lines(spark: SparkSession, file_rows: Sequence[Row]) -> DataFrame:
    """Read the first line of each file. This reads only a few kilobytes per file, avoiding a full scan."""
    first_lines = run_concurrently(
        spark, [partial(files.first_line, spark, file.path) for file in file_rows]
    )
    return create_small_df(
        spark,
        [(file.file_name, 1, text) for file, text in zip(file_rows, first_lines)],
        LINE_SCHEMA,
    ).dropna()


def read_lines(spark: SparkSession, file_rows: Sequence[Row]) -> DataFrame:
    """Read all lines of the given files, with each line's source file and block offset."""
    return spark.read.text([files.escape_glob(file.path) for file in file_rows]).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(raw_lines_df: DataFrame) -> DataFrame:
    """Add line numbers to the output of ``read_lines`` without shuffling each file into a single partition.

    One task reads a block in order, so its rows get consecutive IDs. A line's number is its position
    within the block plus the line count of the file's preceding blocks. The IDs are materialised first,
    because a second scan could split the files differently.
    """
    with_ids_df = materialise(
        raw_lines_df.withColumn("id", F.monotonically_increasing_id())
    )
    # A hashed join key keeps a million blocks small enough to broadcast; the ID range filter handles hash collisions.
    lines_df = with_ids_df.withColumn("block", F.xxhash64("file_name", "block_start"))
    blocks_df = lines_df.groupBy("block", "file_name", "block_start").agg(
        F.min("id").alias("first_id"), F.count("*").alias("lines")
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    ) - F.col("lines")
    offsets_df = materialise(
        blocks_df.select(
            "block", "first_id", "lines", line_offset.alias("earlier_lines")
        )
    )
    position_in_block = F.col("id") - F.col("first_id") + 1
    return (
        lookup_join(lines_df, offsets_df, "block", "inner")
        .filter(position_in_block.between(1, F.col("lines")))
        .select(
            "file_name",
            (F.col("earlier_lines") + position_in_block).alias("line_no"),
            "line_text",
        )
    )
