from pathlib import Path

import pytest
from cohortlens.sources.storage import KeyedTable, Table, Workspace
from cohortlens.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.fixture
def workspace(spark, output_dir):
    return Workspace(spark, output_dir)


def ids(df) -> list[int]:
    return [row["id"] for row in collect_sorted_rows(df, "id")]


def test_append_adds_rows_and_replace_retains_old_files(spark, workspace, output_dir):
    table = workspace.table("numbers")
    table.append(spark.range(2))
    table.append_missing(spark.range(4), ["id"])
    assert ids(workspace.load("numbers")) == [0, 1, 2, 3]
    table.replace(table.read().filter("id > 2"))
    assert ids(workspace.load("numbers")) == [3]
    assert list(Path(output_dir).glob("numbers/commit=1/*.parquet"))


def test_uncommitted_write_is_ignored_and_does_not_block_appends(spark, workspace):
    table = workspace.table("numbers")
    table.append(spark.range(1))
    with pytest.raises(InterruptedError), table.history.commit("append") as commit_dir:
        spark.range(5, 9).write.parquet(commit_dir.path)
        raise InterruptedError
    assert ids(workspace.load("numbers")) == [0]
    workspace.table("numbers").append(spark.range(1, 2))
    assert ids(workspace.load("numbers")) == [0, 1]


def test_upsert_keeps_latest_row_per_key_after_compaction(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    table = KeyedTable(workspace / "latest", ["id"])
    for step in range(4):
        table.upsert(
            spark.range(step, step + 2).selectExpr("id", f"{step} AS step"),
            f"step-{step}",
        )
    reopened = KeyedTable(workspace / "latest", ["id"])
    assert [row["step"] for row in collect_sorted_rows(reopened.read(), "id")] == [
        0,
        1,
        2,
        3,
        3,
    ]
    assert len(reopened.history.current()) == 2
    assert reopened.has_commit("step-0")
    assert ids(workspace.load("latest")) == [0, 1, 2, 3, 4]


def test_tiered_compaction_merges_appends_and_skips_replace_commit(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(Table, "COMPACT_AFTER", 1)
    workspace.save("numbers", spark.range(10))
    for step in range(10, 15):
        workspace.table("numbers").append(spark.range(step, step + 1))
    commit_dirs = workspace.table("numbers").history.current()
    assert [
        spark.read.parquet(commit_dir.path).count() for commit_dir in commit_dirs
    ] == [10, 4, 1]
    assert ids(workspace.load("numbers")) == list(range(15))


def test_missing_table_reads_empty_with_schema_and_raises_on_load(workspace):
    assert workspace.table("nothing", "id bigint").read().isEmpty()
    with pytest.raises(FileNotFoundError, match="Nothing has been saved"):
        workspace.load("nothing")
