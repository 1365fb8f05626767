"""Indexed WARC archives that support reading selected records without a full scan.

The writer emits one index row per record with its file, offset, length, URL and payload digest. The reader takes
any subset of those rows, sorts it by file and offset, and fetches nearby records in a single byte-range read.

Tasks open the archives with ``pyarrow.fs``, so the folder may be a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskspark.llm.blocks import salted_left_join
from riskspark.llm.warc_records import (
    RESPONSE,
    REVISIT,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from riskspark.operators.validation import require_columns
from riskspark.sources.files import exists, qualify_path

REVISIT_MIN_BYTES = 1000
ARCHIVE_BYTES = 2**30

# Records within this distance share a read, since skipping the gap would cost more than reading it.
MAX_GAP_BYTES = 64 * 2**10
MAX_READ_BYTES = 8 * 2**20
RECORDS_PER_BATCH = 512

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``folder/archives`` and return ``folder/index``.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest id becomes a
    response and the rest become revisits. Rows tied for the largest id are all responses. Null html is written as
    empty, a null URL as ``about:blank``, and null ids sort first. Duplicate rows each get a record, and other
    columns are ignored. Records are timestamped with ``captured_at``, which defaults to now. Pages are never split
    across records, and empty input produces an empty index.

    Each task attempt writes its own files, and only successful attempts are committed to the index, so a lost
    executor can leave orphaned files but cannot corrupt the index. Raises ``FileExistsError`` if the index exists.
    """
    require_columns(pages, ["page_id", "url", "html"])
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/index"):
        raise FileExistsError(f"There are archives in {folder} already")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    payloads_df = pages.select(
        F.col("page_id").cast("bigint"), F.make_valid_utf8("url").alias("url"), payload
    )
    payloads_df = payloads_df.withColumns(
        {"payload_bytes": F.length("payload"), "payload_digest": F.sha1("payload")}
    )

    digest_groups = payloads_df.where(
        F.col("payload_bytes") >= revisit_min_bytes
    ).groupBy("payload_digest")
    originals_df = digest_groups.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    records_df = salted_left_join(
        payloads_df,
        originals_df.where("copies > 1").drop("copies"),
        "payload_digest",
        "page_id",
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    records_df = records_df.withColumn(
        "original", F.when(is_revisit, F.col("original"))
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_pages,
        folder=f"{folder}/archives",
        date=date,
        archive_bytes=archive_bytes,
    )
    _map_partitions(records_df, write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return spark.read.parquet(f"{folder}/index")


def read_records(
    index_df: DataFrame,
    folder: str,
    max_gap_bytes: int = MAX_GAP_BYTES,
    max_read_bytes: int = MAX_READ_BYTES,
) -> DataFrame:
    """Read the record for each row of ``index_df``, a subset of the folder's index, using ``RECORD_SCHEMA``.

    A revisit has a null ``payload`` but reports the size and digest of the original response's payload. The job
    fails if a record is corrupt or does not match its index entry.
    """
    require_columns(index_df, ["url", "payload_digest", "file", "offset", "length"])
    entries_df = index_df.select("url", "payload_digest", "file", "offset", "length")
    # Partition by byte range as well as by file so that multiple tasks can read a large archive.
    partitioned_df = entries_df.repartition(
        "file", F.floor(F.col("offset") / max_read_bytes)
    )
    archive_dir = f"{qualify_path(index_df.sparkSession, folder)}/archives"
    read_partition = partial(
        _read_entries,
        folder=archive_dir,
        max_gap_bytes=max_gap_bytes,
        max_read_bytes=max_read_bytes,
    )
    return _map_partitions(
        partitioned_df.sortWithinPartitions("file", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the given index rows, fetching each distinct payload once."""
    responses_df = index_df.sparkSession.read.parquet(f"{folder}/index").where(
        F.col("record_type") == RESPONSE
    )
    locations_df = responses_df.groupBy("payload_digest").agg(
        F.min(F.struct("file", "offset", "length", "url")).alias("at")
    )
    requested_df = locations_df.join(
        index_df.select("payload_digest").distinct(), "payload_digest"
    )
    records_df = read_records(requested_df.select("payload_digest", "at.*"), folder)
    payloads_df = records_df.select(
        "payload_digest", F.col("payload").cast("string").alias("html")
    )
    pages = salted_left_join(
        index_df.select("page_id", "url", "payload_digest"),
        payloads_df,
        "payload_digest",
        "page_id",
    )
    return pages.select("page_id", "url", "html")


def coalesce_ranges(
    entries: Iterable[dict], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[dict]]:
    """Group index entries into single byte-range reads. Entries must be from one file and sorted by offset."""
    group = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap_bytes
            or _end_offset(entry) - group[0]["offset"] > max_read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _map_partitions(df: DataFrame, transform: Callable, schema: pa.Schema) -> DataFrame:
    """Stream each partition's rows through a generator, using Arrow batches for input and output."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(RECORDS_PER_BATCH)
        )
        rows, buffered_bytes = [], 0
        for result in transform(row for chunk in chunks for row in chunk.to_pylist()):
            rows.append(result)
            buffered_bytes += len(result.get("payload") or b"")
            if len(rows) == RECORDS_PER_BATCH or buffered_bytes >= MAX_READ_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(transform_batches, from_arrow_schema(schema))


def _write_pages(
    pages: Iterator[dict], folder: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    fs, root = _resolve_filesystem(folder)
    page = next(pages, None)
    while page:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(root)
        with fs.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=2**20
        ) as archive:
            offset = archive.write(build_warcinfo_record(file_name, date))
            while page:
                length = archive.write(build_page_record(page, date))
                entry = {
                    field: page[field] for field in ("page_id", "url", "payload_digest")
                }
                record_type = REVISIT if page["original"] else RESPONSE
                yield {
                    **entry,
                    "record_type": record_type,
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
                offset, page = offset + length, next(pages, None)
                if offset >= archive_bytes:
                    break


def _read_entries(
    entries: Iterator[dict], folder: str, max_gap_bytes: int, max_read_bytes: int
) -> Iterator[dict]:
    fs, root = _resolve_filesystem(folder)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{root}/{file_name}") as archive:
            for group in coalesce_ranges(file_entries, max_gap_bytes, max_read_bytes):
                start = group[0]["offset"]
                data = archive.read_at(_end_offset(group[-1]) - start, start)
                for entry in group:
                    record = parse_record(
                        data[entry["offset"] - start : _end_offset(entry) - start]
                    )
                    if record["payload_digest"] != entry["payload_digest"]:
                        raise ValueError(
                            f"The index does not match {file_name} at byte {entry['offset']}"
                        )
                    yield {**record, "url": entry["url"]}


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe="/:@"))


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]
