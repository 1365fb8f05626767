"""Helpers for streaming from a landing zone and committing each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskspark.sources import files
from riskspark.sources.outputs import Edition, Output


@dataclass(frozen=True)
class LandingZone:
    """Location and read options for a streaming file source. Files must be moved in atomically.

    Without a trigger ``interval``, such as ``"1 minute"``, the stream processes the available files and
    stops. ``schema`` overrides the job's default schema, e.g. for files with string customer IDs.
    If ``files_per_batch`` is ``None``, each micro-batch reads all new files.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = 1000
    interval: str | None = None
    schema: str | None = None

    def read(
        self, spark: SparkSession, file_format: str, schema: StructType | str
    ) -> DataFrame:
        """Read incoming files as a streaming DataFrame with a fixed schema."""
        files.require_path(spark, self.path)
        pattern = files.escape_glob(self.path)
        if files.is_file(spark, self.path):
            # The file source requires a directory or a glob, so convert a single file path to a glob.
            parent_dir, separator, file_name = pattern.rpartition("/")
            pattern = f"{parent_dir}{separator}{{{file_name}}}"
        # With the default maxFileAge, Spark would skip a file moved in a week after it was written.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        return spark.readStream.load(pattern, file_format, schema, **options)


def start_output_stream(
    stream_df: DataFrame,
    landing: LandingZone,
    output_path: str,
    write_batch: Callable[[DataFrame, Edition], object],
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a stream that commits each micro-batch as one ``Edition`` of the output folder.

    The checkpoint is stored in the same folder. On restart, Spark replays the last batch with the
    same batch ID; the write is skipped if that ID has already been committed.
    """
    output = Output(stream_df.sparkSession, output_path)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not output.once(
            f"batch-{batch_id}", lambda edition: write_batch(batch_df, edition)
        ):
            # Force evaluation: stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output.path}/_checkpoint"
    )
    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).foreachBatch(commit_batch).start()


def start_upsert_stream(
    aggregates: DataFrame,
    keys: list[str],
    landing: LandingZone,
    output_path: str,
    table_name: str,
) -> StreamingQuery:
    """Start a stream that upserts the changed rows of a streaming aggregation into a table.

    No watermark is set, so late data is never dropped. The state holds one row per key.
    """
    return start_output_stream(
        aggregates,
        landing,
        output_path,
        lambda updates_df, edition: edition.upsert(table_name, updates_df, keys),
    )
