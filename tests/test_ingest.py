"""Tests for CSV parsing, validation and loading. All file contents, including malformed ones, are synthetic."""

import csv
import gzip
import io
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskspark.functions.csv_fields import extract_field, split_fields
from riskspark.functions.times import parse_clock_time, parse_everyday_time
from riskspark.functions.values import parse_number
from riskspark.operators import exports, skew
from riskspark.plans.features import prepare_features
from riskspark.plans.ingest import load_exports
from riskspark.plans.labelling import label_by_behaviour
from riskspark.queries import ingest
from riskspark.schema import HEADERS, TIME
from riskspark.sources import deliveries
from riskspark.sources.lines import (
    LINE_SCHEMA,
    get_file_paths,
    number_lines,
    read_lines,
)
from riskspark.sources.outputs import Output
from riskspark.sources.tables import read_table, create_small_df
from riskspark.sources.transactions import read_transactions
from riskspark.streaming.ingest import follow_exports
from riskspark.streaming.runner import LandingZone
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_by_key,
    session_settings,
    write_files,
)

HEADER = "CustomerId,Amount,TransactionStartTime"


def apply_to_texts(spark, column_fn, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_timestamp_parsing_preserves_wall_clock_time_and_returns_null_if_invalid(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T23:59:59Z": datetime(2024, 1, 1, 23, 59, 59),
        "2024-01-01T01:00:00+03:00": datetime(2024, 1, 1, 1),
        "2024-01-01T01:00:00.5-0330": datetime(2024, 1, 1, 1, 0, 0, 500000),
        "2024-01-01 01:00:00.123456789": datetime(2024, 1, 1, 1, 0, 0, 123456),
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00",
        "2024-1-1",
    ]
    invalid += [
        "2024-01-01Z",
        " 2024-01-01",
        "2024-01-01\n",
        "01/02/2024",
        "0000-01-01",
        "junk",
        "now",
    ]
    assert apply_to_texts(
        spark, parse_clock_time, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_common_timestamps_parse_without_explicit_format(spark):
    format_variants = [
        "2024-01-02 09:30",
        "2024/01/02 09:30",
        "01/02/2024T09:30+03:00",
        "01/02/2024 09:30:00.0Z",
    ]
    expected = dict.fromkeys(format_variants, datetime(2024, 1, 2, 9, 30)) | {
        "2024/02/29": datetime(2024, 2, 29)
    }
    invalid = ["13/01/2024", "2023/02/29", "1/2/2024", "2024/01-02"]
    invalid += ["2024-01-02 09", "2024-01-02 24:00", "2024-01-02 09:30.5"]
    assert apply_to_texts(
        spark, parse_everyday_time, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_numbers_must_be_finite_decimals(spark):
    expected = {"1": 1.0, " -2.50 ": -2.5, "+.5": 0.5, "3.": 3.0, "1E+3": 1000.0}
    invalid = [
        "",
        "1,5",
        "1d",
        "0x10",
        "inf",
        "-Infinity",
        "nan",
        "1e999",
        "1 2",
        "--",
        "١",
    ]
    assert apply_to_texts(
        spark, parse_number, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)
    parsed_ints = apply_to_texts(
        spark,
        lambda text: parse_number(text, "int"),
        ["7", "1.5", "3000000000", "guest"],
    )
    assert parsed_ints == {"7": 7, "1.5": None, "3000000000": None, "guest": None}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"é\\', max_size=5), min_size=1, max_size=5),
        min_size=20,
        max_size=60,
    )
)
def test_fields_round_trip_through_csv_writer(spark, records):
    expected = {}
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for record in [*records, ['"x", ' * 20_000, ""]]:
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
            expected[buffer.getvalue()] = record
    assert apply_to_texts(spark, split_fields, expected) == expected
    second_fields = apply_to_texts(
        spark,
        lambda line: F.coalesce(extract_field(line, F.lit(2)), F.lit("")),
        expected,
    )
    assert second_fields == {
        line: [*record, ""][1] for line, record in expected.items()
    }


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 2001)]
    write_files(tmp_path, {"big.csv": lines, "nested/small.csv": lines[:3]})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        file_paths = get_file_paths(
            spark.read.load(str(tmp_path), "binaryFile", recursiveFileLookup=True)
        ).collect()
        lines_df = number_lines(read_lines(spark, file_paths))
        assert lines_df.rdd.getNumPartitions() > 10
    expected = [*enumerate(lines, start=1), *enumerate(lines[:3], start=1)]
    assert_same_rows(lines_df.select("line_no", "line_text").collect(), expected)


def test_file_validation_returns_first_matching_status(spark):
    contents = {
        "ok": [HEADER, "1,5,2024-01-01", "", "1,5", "1,5,NA"],
        "only header": [HEADER, ""],
        "bad": [HEADER, "1,5,2024-01-01", "1,5,2024-02-30", "1,5,soon"],
        "lacking": ["customerid,TransactionStartTime", "1,soon"],
    }
    rows = [
        (name, line_no, text)
        for name, lines in contents.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    validation_df = exports.validate_files(
        create_small_df(spark, [*rows, ("headless", 2, "1,5,soon")], LINE_SCHEMA)
    )
    assert_same_rows(
        validation_df.select(
            "file_name",
            "data_rows",
            "missing_columns",
            "bad_times",
            "first_bad_line",
            "verdict",
        ).collect(),
        [
            ("ok", 3, "", 0, None, "ok"),
            ("only header", 0, "", 0, None, "empty"),
            ("bad", 3, "", 2, 3, "bad_times"),
            ("lacking", 1, "CustomerId,Amount", 1, 2, "missing_columns"),
            ("headless", 1, HEADER, 0, None, "missing_columns"),
        ],
    )


def test_load_uses_per_file_headers_and_preserves_extra_columns(spark, tmp_path):
    source = write_files(
        tmp_path / "in [1, 2]",
        {
            "a b.csv": [
                f"{HEADER},Note",
                '1,5.5,2024-01-01,"late, ""urgent""",surplus',
                "2,pending",
            ],
            "b.csv": [
                '\ufeff"TransactionStartTime","ChannelId","Amount","CustomerId"\r',
                "2024-01-02, web ,-3,3\r",
            ],
            "c.csv": [HEADER, "4,1,2024-01-01", "5,1,2024-02-30"],
        },
    )
    output = load_exports(spark, source, tmp_path / "out")
    rows = collect_by_key(output.read("transactions"))
    assert set(rows) == {1, 2, 3}
    assert (rows[1].amount, rows[1].extra_columns) == (5.5, {"Note": 'late, "urgent"'})
    assert (rows[2].amount, rows[2][TIME], rows[2].extra_columns) == (
        None,
        None,
        {"Note": None},
    )
    assert (rows[3].channel_id, rows[3].amount, rows[3][TIME]) == (
        " web ",
        -3.0,
        datetime(2024, 1, 2),
    )
    rejected_rows = output.read("refused").collect()
    assert {(Path(row.file_name).name, row.reason) for row in rejected_rows} == {
        ("c.csv", "malformed times: 1, the first on line 3")
    }
    assert len(rejected_rows) == 3
    assert (
        output.read_text("load.txt")
        == "bad_times: 1 files, 2 rows\nok: 2 files, 3 rows\n"
    )


def test_rerun_loads_only_new_and_corrected_files(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"a b.csv": [HEADER, "1,1,2024-01-01"], "b.csv": [HEADER, "2,1,soon"]},
    )
    load_exports(spark, source, tmp_path / "out")
    rerun_output = load_exports(spark, source, tmp_path / "out")
    assert set(collect_by_key(rerun_output.read("transactions"))) == {1}
    assert rerun_output.read("refused").count() == 2

    write_files(
        source,
        {"b.csv": [HEADER, "2,1,2024-01-01"], "c.csv": [HEADER, "3,1,2024-01-01"]},
    )
    load_exports(spark, source, tmp_path / "out")
    noop_output = load_exports(spark, source, tmp_path / "out")
    assert [row.verdict for row in noop_output.read("files").collect()] == ["ok"] * 3
    assert set(collect_by_key(read_transactions(spark, tmp_path / "out"))) == {1, 2, 3}


def test_batch_and_streaming_csv_loads_match_line_table_load(
    spark, small_data_dir, tmp_path
):
    contents = {}
    for line in (
        read_table(spark, small_data_dir, "export_lines").orderBy("line_no").collect()
    ):
        contents.setdefault(line.file_name, []).append(line.line_text)
    source = write_files(tmp_path / "in", contents)
    expected_df = ingest.load_transactions(spark, small_data_dir)
    load_exports(spark, source, tmp_path / "batch", exports.STANDARD_PARSE_OPTIONS)
    follow_exports(
        spark,
        LandingZone(str(source)),
        tmp_path / "stream",
        exports.STANDARD_PARSE_OPTIONS,
    ).awaitTermination()
    for mode in ("batch", "stream"):
        loaded_df = Output(spark, tmp_path / mode).read("transactions")
        assert_same_table(loaded_df.select(*HEADERS), expected_df.select(*HEADERS))


def test_load_succeeds_when_headers_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_SHARE", 0.3)
    contents = {
        "hot.csv": [
            HEADER,
            *(f"{customer_id},1,2024-01-01" for customer_id in range(40)),
        ],
        "small.csv": ["Amount,CustomerId,TransactionStartTime", "1,40,2024-01-01"],
        "bad.csv": [HEADER, "41,1,soon"],
    }
    output = load_exports(
        spark, write_files(tmp_path / "in", contents), tmp_path / "out"
    )
    assert set(collect_by_key(output.read("transactions"))) == set(range(41))
    assert output.read("refused").count() == 2


def test_line_table_load_is_idempotent(spark, tmp_path):
    lines = [("a", 1, HEADER), ("a", 2, "1,1,2024-01-01")]
    create_small_df(spark, lines, LINE_SCHEMA).write.parquet(str(tmp_path / "lines"))
    load_exports(spark, tmp_path / "lines", tmp_path / "out")
    assert (
        load_exports(spark, tmp_path / "lines", tmp_path / "out")
        .read("transactions")
        .count()
        == 1
    )


def test_reader_supports_string_customer_ids(spark, tmp_path):
    source = write_files(
        tmp_path,
        {"a.csv": [HEADER, "C1,100.0,2023-01-01 10:00:00", "C2,-50.0,2023-01-02"]},
    )
    for parse_options in (None, exports.CsvParseOptions(text_ids=True)):
        df = read_transactions(spark, source / "a.csv", style=parse_options)
        assert dict(df.dtypes)[TIME] == "timestamp_ntz"
        assert {key: row.amount for key, row in collect_by_key(df).items()} == {
            "C1": 100.0,
            "C2": -50.0,
        }


def test_mixed_string_and_numeric_ids_are_preserved(spark, tmp_path):
    ids = ["C1", "c1", "7", "007"]
    source = write_files(
        tmp_path / "in",
        {
            "a.csv": [
                HEADER,
                *(f"{customer_id},1,2024-01-01 10:00" for customer_id in ids),
            ]
        },
    )
    assert set(
        collect_by_key(
            load_exports(spark, source, tmp_path / "loaded").read("transactions")
        )
    ) == set(ids)
    assert set(
        collect_by_key(
            prepare_features(spark, source, tmp_path / "features").read(
                "customer_features"
            )
        )
    ) == set(ids)
    follow_exports(
        spark, LandingZone(str(source)), tmp_path / "followed"
    ).awaitTermination()
    assert set(
        collect_by_key(Output(spark, tmp_path / "followed").read("transactions"))
    ) == set(ids)
    numeric_output = prepare_features(
        spark,
        source,
        tmp_path / "numeric",
        style=exports.CsvParseOptions(text_ids=False),
    )
    assert "no plain numbers: 3 rows" in numeric_output.read_text("check.txt")


def test_string_ids_appended_to_numeric_id_table_are_reported_and_restored(
    spark, tmp_path
):
    source = write_files(tmp_path / "in", {"a.csv": [HEADER, "7,1,2024-01-01"]})
    load_exports(spark, source, tmp_path / "out")
    write_files(
        source,
        {"b.csv": [HEADER, "C1,1,2024-01-01", "007,1,2024-01-01", "NA,1,2024-01-01"]},
    )
    with pytest.raises(ValueError, match="customer_id:bigint.*customer_id:string"):
        load_exports(
            spark, source, tmp_path / "out", exports.CsvParseOptions(text_ids=True)
        )
    assert set(collect_by_key(read_transactions(spark, tmp_path / "out"))) == {7}

    assert "no plain numbers: 2 rows" in load_exports(
        spark, source, tmp_path / "out"
    ).read_text("load.txt")
    assert set(collect_by_key(read_transactions(spark, tmp_path / "out"))) == {
        "7",
        "C1",
        "007",
        None,
    }


def test_valid_files_load_in_batches_without_line_numbering(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "FILES_PER_DELIVERY", 2)
    monkeypatch.setattr(
        deliveries,
        "number_lines",
        lambda _: pytest.fail("copied the lines of a good file"),
    )
    large_file_lines = [
        HEADER,
        *(f"{customer_id},1,2024-01-01" for customer_id in range(300)),
    ]
    source = write_files(tmp_path / "in", {"big.csv": large_file_lines, "none.csv": []})
    (source / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n300,1,2024-01-01".encode())
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert set(
            collect_by_key(
                load_exports(spark, source, tmp_path / "out").read("transactions")
            )
        ) == set(range(301))
        materialized_df = read_transactions(spark, source)
    assert materialized_df.count() == 301 and all(
        name.endswith(".parquet") for name in materialized_df.inputFiles()
    )


def test_file_with_duplicate_or_misplaced_header_is_rejected(spark, tmp_path):
    contents = {
        "twice.csv": [HEADER, "1,1,2024-01-01", HEADER],
        "late.csv": ["", HEADER, "2,1,2024-01-01"],
    }
    output = load_exports(
        spark, write_files(tmp_path / "in", contents), tmp_path / "out"
    )
    statuses = output.read("files").select("verdict", "first_bad_line").collect()
    assert_same_rows(statuses, [("bad_times", 3), ("missing_columns", None)])
    assert output.read("transactions").isEmpty()


def test_load_supports_custom_timestamp_format(spark, tmp_path):
    contents = {
        "a.csv": [HEADER, "1,1,01/02/2024 09:30"],
        "b.csv": [HEADER, "2,1,2024-02-01"],
    }
    parse_options = exports.CsvParseOptions(time_format="dd/MM/yyyy HH:mm")
    loaded_df = load_exports(
        spark, write_files(tmp_path / "in", contents), tmp_path / "out", parse_options
    ).read("transactions")
    assert_same_rows(
        loaded_df.select("customer_id", TIME).collect(),
        [(1, datetime(2024, 2, 1, 9, 30))],
    )


def test_parquet_input_supports_csv_column_names_and_string_timestamps(spark, tmp_path):
    schema = "CustomerId bigint, Amount bigint, TransactionStartTime string"
    create_small_df(
        spark, [(1, 100, "2024-01-01"), (2, 200, "NA")], schema
    ).write.parquet(str(tmp_path / "good"))
    expected = [(1, 100, datetime(2024, 1, 1)), (2, 200, None)]
    assert_same_rows(read_transactions(spark, tmp_path / "good").collect(), expected)
    custom_format_df = read_transactions(
        spark,
        tmp_path / "good",
        style=exports.CsvParseOptions(time_format="yyyy-dd-HH"),
    )
    assert collect_by_key(custom_format_df)[1][TIME] == datetime(2024, 1, 1, 1)
    create_small_df(spark, [(1, 100, "junk")], schema).write.parquet(
        str(tmp_path / "bad")
    )
    with pytest.raises(ValueError, match="junk"):
        read_transactions(spark, tmp_path / "bad")


@pytest.mark.parametrize("job", [load_exports, prepare_features, label_by_behaviour])
def test_missing_input_error_includes_path(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        job(spark, tmp_path / "nowhere.csv", tmp_path / "out")


def test_strict_reader_rejects_malformed_timestamp_and_lists_all_missing_columns(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {
            "time.csv": [HEADER, "1,1,junk"],
            "columns.csv": ["CustomerId,TransactionStartTime"],
        },
    )
    with pytest.raises(ValueError, match="malformed times: 1, the first on line 2"):
        read_transactions(spark, tmp_path / "time.csv")
    with pytest.raises(ValueError, match="Amount,FraudResult,ProductId"):
        label_by_behaviour(spark, tmp_path / "columns.csv", tmp_path / "out")


def test_feature_job_reports_rejected_files_and_requires_at_least_one_transaction(
    spark, tmp_path
):
    source = write_files(tmp_path / "in", {"bad.csv": [HEADER, "9,1,soon"]})
    with pytest.raises(ValueError, match="no transactions"):
        prepare_features(spark, source, tmp_path / "out")
    write_files(
        source,
        {
            "good.csv": [
                HEADER,
                "1,100,2024-01-01",
                "1,50,2024-01-05",
                "2,200,2024-01-03",
            ]
        },
    )
    output = prepare_features(spark, source, tmp_path / "out")
    assert [Path(row.file_name).name for row in output.read("refused").collect()] == [
        "bad.csv"
    ]
    assert_same_rows(
        output.read("customer_features").collect(),
        [(1, 150.0, 75.0, 1250**0.5, 2, 2, 0), (2, 200.0, 200.0, 0.0, 1, 1, 2)],
    )
