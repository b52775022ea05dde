"""Tests that table writes are idempotent and atomic, and that staging directories use shared storage."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tellerwatch.frames import create_local_df
from tellerwatch.schemas import LONG, STRING, record
from tellerwatch.storage import files, tables, workspace
from tellerwatch.storage.tables import KeyedTable, Table, store
from tests.support import rows_of

SCHEMA = record(key=STRING, value=LONG)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA).coalesce(1)


def content(df):
    return sorted(rows_of(df))


def test_table_is_empty_before_first_write(spark, tmp_path):
    assert content(Table(spark, str(tmp_path / "missing"), SCHEMA).read()) == []


def test_append_with_same_label_overwrites_previous_attempt(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(frame(("a", 1)), "batch_0")
    table.append(frame(("b", 1), ("c", 1)), "batch_1")
    table.append(frame(("b", 2)), "batch_1")
    assert content(table.read()) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(frame(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(frame(("b", 0)).withColumn("value", F.expr("1 div value")))
    assert content(table.read()) == [("a", 1)]


def test_store_can_overwrite_its_source_table(tmp_path, frame):
    original_df = store(frame(("a", 1)), str(tmp_path))
    updated_df = store(
        original_df.withColumn("value", F.col("value") + 1), str(tmp_path)
    )
    assert (content(original_df), content(updated_df)) == ([("a", 1)], [("a", 2)])


@pytest.mark.parametrize("label", ["snapshot", "../elsewhere", ""])
def test_append_rejects_unsafe_labels(spark, tmp_path, frame, label):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path), SCHEMA).append(frame(), label)


def test_upsert_keeps_last_write_and_can_delete_keys(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=["key"], keep="value > 0")
    table.upsert(frame(("a", 5), ("b", 5), ("c", 5)), "first")
    table.upsert(frame(("a", 1), ("b", 0)), "second")
    assert content(table.read()) == [("a", 1), ("c", 5)]


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=["key"], version="value")
    table.upsert(frame(("a", 5), ("a", 7), ("b", None)), "first")
    assert content(table.read()) == [("a", 7), ("b", None)]
    table.upsert(frame(("a", 6), ("b", -1)), "second")
    assert content(table.read()) == [("a", 7), ("b", -1)]


def test_compaction_preserves_rows_and_allows_last_batch_retry(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=["key"])
    earlier_commits = [
        table.upsert(frame(("a", 1), ("b", 1)), "0"),
        table.upsert(frame(("a", 2)), "1"),
    ]
    table.upsert(frame(("b", 3), ("c", 3)), "2")
    assert table.compact() == [commit.folder for commit in earlier_commits]
    assert all(Path(commit.folder).exists() for commit in earlier_commits)
    assert content(table.read()) == [("a", 2), ("b", 3), ("c", 3)]
    table.upsert(frame(("d", 4)), "2")
    assert content(table.read()) == [("a", 2), ("b", 1), ("d", 4)]


def test_commits_and_directory_listings_stay_bounded(
    spark, tmp_path, frame, monkeypatch
):
    monkeypatch.setattr(tables, "ERA_LENGTH", 2)
    unkeyed_table = Table(spark, str(tmp_path / "plain"), SCHEMA)
    expected = {}
    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed"), SCHEMA, keys=["key"], keep="value <> 17"
    )
    for attempt, batch_id in enumerate(sorted([*range(19), 3, 6, 6])):
        expected[batch_id] = (f"key-{batch_id % 9}", attempt)
        for table in (unkeyed_table, keyed_table):
            table.append(frame(expected[batch_id]), f"batch-{batch_id}")
            assert len(table.commits()) <= 5
        assert content(unkeyed_table.read()) == sorted(expected.values())
    glob_calls, original_glob = [], files.glob
    monkeypatch.setattr(
        files, "glob", lambda *args: glob_calls.append(args) or original_glob(*args)
    )
    assert content(keyed_table.read()) == sorted(
        row for row in dict(expected.values()).items() if row[1] != 17
    )
    assert len(glob_calls) <= 4


def test_staging_uses_shared_directory_and_cleans_up_on_exit(spark, frame):
    with workspace.staged(frame(("a", 1))) as staged_df:
        (file,) = (Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles())
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert content(staged_df) == [("a", 1)]
    assert not file.parent.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda session: False)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_root(spark)
