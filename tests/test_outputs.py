"""Tests for output folders and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskspark.sources import files, outputs, scratch
from riskspark.sources.outputs import Output
from riskspark.sources.tables import create_small_df
from tests.support import assert_same_rows


def create_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key string, value int")


def test_replace_exposes_latest_version_and_retains_superseded_files(spark, tmp_path):
    for value in (1, 2):
        with Output(spark, tmp_path).edition() as edition:
            edition.replace("table", create_key_value_df(spark, ("a", value)))
    output = Output(spark, tmp_path)
    assert_same_rows(output.read("table").collect(), [("a", 2)])
    assert output.superseded() == [f"{tmp_path}/00000001-run/table"]
    assert_same_rows(spark.read.parquet(*output.superseded()).collect(), [("a", 1)])


def test_failed_edition_is_not_committed_and_can_be_retried(spark, tmp_path):
    with pytest.raises(InterruptedError), Output(spark, tmp_path).edition(
        "step"
    ) as edition:
        edition.append("table", create_key_value_df(spark, ("lost", 1)))
        raise InterruptedError
    output = Output(spark, tmp_path)
    assert "table" not in output and not output.is_done("step")
    with pytest.raises(FileNotFoundError):
        output.read("table")
    assert output.once(
        "step",
        lambda edition: edition.append(
            "table", create_key_value_df(spark, ("kept", 2))
        ),
    )
    assert not Output(spark, tmp_path).once(
        "step", lambda edition: pytest.fail("ran twice")
    )
    assert_same_rows(output.read("table").collect(), [("kept", 2)])


def test_upserts_keep_one_row_per_key_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_LAYERS", 2)
    output, expected = Output(spark, tmp_path), {}
    for value, keys in enumerate([["a", None], ["a", "b"], [None], [], ["c", "a"]]):
        expected.update(dict.fromkeys(keys, value))
        with output.edition() as edition:
            changes_df = edition.upsert(
                "table",
                create_key_value_df(spark, *((key, value) for key in keys)),
                ["key"],
            )
            assert changes_df.count() == len(keys)
            assert_same_rows(
                output.read("table", including=edition).collect(), expected.items()
            )
        assert_same_rows(
            Output(spark, tmp_path).read("table").collect(), expected.items()
        )
    assert output.superseded()
    assert not any(
        f"{path}/" in name
        for path in output.superseded()
        for name in output.read("table").inputFiles()
    )


def test_upsert_compaction_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_LAYERS", 1)
    monkeypatch.setattr(outputs, "BUCKETS", 8)
    output = Output(spark, tmp_path)
    initial_rows = [(str(key), 0) for key in range(100)]
    for rows in (initial_rows, [("7", 1)], [("8", 2)]):
        with output.edition() as edition:
            edition.upsert("table", create_key_value_df(spark, *rows), ["key"])
    assert [
        len(list(folder.glob("key_bucket=*")))
        for folder in sorted(tmp_path.glob("*/table.merged"))
    ] == [8, 1]
    assert_same_rows(
        output.read("table").collect(), (dict(initial_rows) | {"7": 1, "8": 2}).items()
    )


@pytest.mark.parametrize(("small_bytes", "folders"), [(2**20, 2), (0, 6)])
def test_only_small_appends_are_compacted(
    spark, tmp_path, monkeypatch, small_bytes, folders
):
    monkeypatch.setattr(outputs, "MAX_LAYERS", 3)
    monkeypatch.setattr(outputs, "SMALL_LAYER_BYTES", small_bytes)
    for value in range(6):
        with Output(spark, tmp_path).edition() as edition:
            edition.append("table", create_key_value_df(spark, ("a", value)))
    df = Output(spark, tmp_path).read("table")
    assert_same_rows(df.collect(), [("a", value) for value in range(6)])
    assert len({Path(name).parent for name in df.inputFiles()}) == folders


def test_reopening_output_reads_one_constant_size_manifest(
    spark, tmp_path, monkeypatch
):
    output = Output(spark, tmp_path)
    for batch in range(300):
        with output.edition(f"batch-{batch}") as edition:
            edition.reserve("note")
    manifests, read_text = [], files.read_text
    monkeypatch.setattr(
        files,
        "read_text",
        lambda *args: manifests.append(read_text(*args)) or manifests[-1],
    )
    monkeypatch.setattr(
        files, "child_names", lambda *_: pytest.fail("listed the editions")
    )
    reopened = Output(spark, tmp_path)
    assert (
        reopened.is_done("batch-0")
        and reopened.is_done("batch-299")
        and not reopened.is_done("batch-300")
    )
    assert reopened.location("note").endswith("batch-299/note")
    assert len(manifests) == 1 and len(manifests[0]) < 200


def test_schema_mismatch_is_rejected_before_commit(spark, tmp_path):
    output = Output(spark, tmp_path)
    invalid_df = create_small_df(spark, [(1, 1)], "key int, value int")
    with output.edition() as edition:
        edition.append("log", create_key_value_df(spark, ("a", 1)))
        edition.upsert("table", create_key_value_df(spark, ("a", 1)), ["key"])
    for write in (
        lambda edition: edition.append("log", invalid_df),
        lambda edition: edition.upsert("table", invalid_df, ["key"]),
    ):
        with pytest.raises(ValueError, match="key:string.*key:int"):
            output.once("again", write)
    assert all(
        Output(spark, tmp_path).read(name).collect() == [("a", 1)]
        for name in ("log", "table")
    )


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 2, 1)
    output = Output(spark, tmp_path)
    for rows in ([(first_day, 1), (second_day, 1)], [(second_day, 2)], []):
        with output.edition() as edition:
            edition.replace_partitions(
                "table", create_small_df(spark, rows, "day date, value int"), "day"
            )
    assert_same_rows(output.read("table").collect(), [(first_day, 1), (second_day, 2)])


def test_supports_glob_characters_in_paths_and_unicode_text(spark, tmp_path):
    output = Output(spark, tmp_path / "odd [name] {x}")
    with output.edition() as edition:
        edition.replace("table", create_key_value_df(spark, ("a", 1)))
        edition.write_text("note.txt", "reçu 収据")
    assert output.read("table").count() == 1
    assert output.read_text("note.txt") == "reçu 収据"


def test_edition_tag_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError), Output(spark, tmp_path).edition("../elsewhere"):
        pass


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    assert Path(scratch.new_scratch_path(spark, "job")).parent == Path(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    )
    assert scratch.new_scratch_path(spark, "job") != scratch.new_scratch_path(
        spark, "job"
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
