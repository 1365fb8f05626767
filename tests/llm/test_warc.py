import gzip
import hashlib
import io
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from riskspark.llm import queries, queries_sql
from riskspark.llm.warc import coalesce_ranges, read_pages, read_records, write_archives
from riskspark.llm.warc_records import build_page_record, parse_record
from riskspark.sources.tables import create_small_df
from tests.llm.support import generate_text, add_extra_columns
from tests.support import assert_matches_sql, assert_same_rows

# Synthetic pages. Two embed WARC syntax to verify that the reader does not parse it as record structure.
COPIED, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "http://example.com/a", COPIED),
    (7, "http://example.com/b", COPIED),
    (7, "http://example.com/b", COPIED),
    (None, None, COPIED),
    (2, "http://example.com/c", SMALL),
    (3, "http://example.com/c", SMALL),
    (4, "", None),
    (5, "http://example.com/客 x\r\nWARC-Type: revisit", ""),
    (6, "http://example.com/d", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://example.com/e", generate_text(1, 300_000)),
]


def create_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("web archives")
    pages_df = add_extra_columns(
        create_pages_df(spark, PAGES), "payload", "offset", "original"
    )
    return (
        write_archives(
            pages_df,
            str(output_dir),
            datetime(2024, 5, 1, tzinfo=UTC),
            archive_bytes=1200,
        ),
        output_dir,
    )


def test_duplicate_payloads_become_revisit_records_of_max_page_id(archived):
    index_df, output_dir = archived
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == COPIED and page_id != 7
        type_and_reference = ("revisit", 7) if is_revisit else ("response", None)
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                url,
                *type_and_reference,
                len(payload),
                digest,
                None if is_revisit else payload,
            )
        )
    assert_same_rows(read_records(index_df, str(output_dir)).collect(), expected)
    assert_same_rows(
        read_records(
            index_df, str(output_dir), max_gap_bytes=0, max_read_bytes=100
        ).collect(),
        expected,
    )


def test_read_pages_resolves_revisit_records_to_full_payloads(archived):
    index_df, output_dir = archived
    assert_same_rows(
        read_pages(index_df, str(output_dir)).collect(),
        [(*page[:2], page[2] or "") for page in PAGES],
    )
    assert (
        read_pages(
            index_df.filter(F.col("url").endswith("/a")), str(output_dir)
        ).collect()
        == PAGES[:1]
    )


def test_archives_can_be_read_sequentially_without_index(archived):
    files = list((archived[1] / "archives").iterdir())
    headers = []
    for path in files:
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            headers.append(
                BytesHeaderParser().parsebytes(b"".join(iter(stream.readline, b"\r\n")))
            )
            assert version == b"WARC/1.1\r\n"
            assert (
                stream.read(int(headers[-1]["Content-Length"]) + 4)[-4:] == b"\r\n" * 2
            )
    assert len(files) > 1 and len(headers) == len(files) + len(PAGES)
    assert {header["WARC-Date"] for header in headers} == {"2024-05-01T00:00:00Z"}
    referenced_ids = {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    }
    assert referenced_ids == {
        header["WARC-Record-ID"] for header in headers if header["Page-ID"] == "7"
    }


def test_coalesces_nearby_byte_ranges():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = coalesce_ranges(entries, max_gap_bytes=5, max_read_bytes=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


def test_raises_on_payload_digest_mismatch(archived):
    index_df, output_dir = archived
    with pytest.raises(PythonException, match="does not match"):
        read_records(
            index_df.withColumn("payload_digest", F.lit("0" * 40)), str(output_dir)
        ).collect()
    page = {
        "page_id": 1,
        "url": None,
        "payload": b"a",
        "payload_bytes": 1,
        "original": None,
    }
    with pytest.raises(ValueError, match="does not have its digest"):
        parse_record(
            build_page_record(
                {**page, "payload_digest": "0" * 40}, "2024-05-01T00:00:00Z"
            )
        )


def test_write_archives_accepts_empty_input_and_rejects_existing_output(
    spark, tmp_path
):
    assert read_records(
        write_archives(create_pages_df(spark, []), str(tmp_path)), str(tmp_path)
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, PAGES), str(tmp_path))


def test_archived_pages_query_matches_sql(spark, data_dir, tmp_path):
    create_pages_df(spark, [page for page in PAGES if page[0]]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for input_dir in (data_dir, tmp_path):
        assert_matches_sql(
            queries.archived_pages(spark, input_dir),
            queries_sql.ARCHIVED_PAGES,
            input_dir,
        )
