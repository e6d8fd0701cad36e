"""Tests that table commits are atomic and that intermediate results are written to the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from postings_mart.schemas import Table, ddl
from postings_mart.sources import warehouse as storage
from postings_mart.sources.inputs import create_local_dataframe
from postings_mart.sources.scratch import (
    checkpointed,
    materialize,
    materialize_and_clean_up,
    get_scratch_root,
)
from postings_mart.sources.warehouse import DELETED, Warehouse

COLUMNS = {"key": "string", "value": "int"}


def make_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, ddl(COLUMNS))


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    with warehouse.commit() as commit:
        commit.replace("first", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(SparkRuntimeException), warehouse.commit() as commit:
        commit.replace("first", make_key_value_df(spark, ("a", 2)))
        commit.replace(
            "second",
            spark.range(1).select(
                F.raise_error(F.lit("stop")).cast("int").alias("value")
            ),
        )

    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert reader.read("first").collect() == [("a", 1)]
        assert "second" not in reader


def test_reader_has_snapshot_isolation(spark, warehouse):
    with warehouse.commit() as commit:
        commit.replace("table", make_key_value_df(spark, ("a", 1)))
    reader = reopen_warehouse(warehouse)
    with warehouse.commit() as commit:
        commit.replace("table", make_key_value_df(spark, ("a", 2)))
    assert reader.read("table").collect() == [("a", 1)]
    assert reopen_warehouse(warehouse).read("table").collect() == [("a", 2)]


def test_stale_writer_cannot_commit(spark, warehouse):
    stale_writer = reopen_warehouse(warehouse)
    with warehouse.commit() as commit:
        commit.replace("table", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(
        RuntimeError, match="another job"
    ), stale_writer.commit() as commit:
        commit.replace("table", make_key_value_df(spark, ("a", 2)))
    assert reopen_warehouse(warehouse).read("table").collect() == [("a", 1)]


def test_missing_columns_are_added_without_rewriting_rows(spark, warehouse):
    evolved_table = Table("table", COLUMNS | {"flag": "boolean"})
    with warehouse.commit() as commit:
        commit.replace("table", make_key_value_df(spark, ("a", 1)))
    original_files = warehouse.read("table").inputFiles()
    for _ in range(2):
        with warehouse.commit() as commit:
            commit.ensure(evolved_table)
    assert (
        warehouse.version == 2
        and warehouse.read("table").inputFiles() == original_files
    )

    with warehouse.commit() as commit:
        commit.append(
            "table",
            create_local_dataframe(spark, [("b", 2, True)], ddl(evolved_table.columns)),
        )
    assert sorted(reopen_warehouse(warehouse).read("table").collect()) == [
        ("a", 1, None),
        ("b", 2, True),
    ]


def test_partition_read_prunes_other_partitions(spark, warehouse, tmp_path):
    keys = ["board_a", "BOARD_A", " board_a ", "", None, "b/c=d", "é" * 300]
    with warehouse.commit() as commit:
        commit.replace(
            "table",
            make_key_value_df(spark, *((key, n) for n, key in enumerate(keys))),
            partition_by="key",
        )
    assert [warehouse.read("table", key=key).collect() for key in keys] == [
        [(key, n)] for n, key in enumerate(keys)
    ]

    for path in tmp_path.rglob("*.parquet"):
        if not path.parent.name.startswith("part=board_a-"):
            path.write_text("made unreadable for the test")
    assert warehouse.read("table", key="board_a").collect() == [("board_a", 0)]


def test_change_sets_are_merged_on_read_and_eventually_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_CHANGE_SETS", 2)
    # The first compaction has 9 changed rows and the second 13: below and above the threshold of 25% of the table.
    expected = {f"k{n}": n for n in range(40)}
    with warehouse.commit() as commit:
        commit.replace(
            "table", make_key_value_df(spark, *expected.items()), key=["key"]
        )
    original_parts = warehouse.tables["table"]["parts"]

    rewritten = []
    for step in range(5):
        changes = [
            ("k0", -step, False),
            (f"k{step + 1}", 0, True),
            (f"new{step}", step, False),
        ]
        expected |= {"k0": -step, f"new{step}": step}
        del expected[f"k{step + 1}"]
        with warehouse.commit() as commit:
            commit.merge(
                "table",
                create_local_dataframe(
                    spark, changes, ddl(COLUMNS | {DELETED: "boolean"})
                ),
                ["key"],
            )
        assert sorted(reopen_warehouse(warehouse).read("table").collect()) == sorted(
            expected.items()
        )
        assert len(warehouse.tables["table"]["changes"]) <= 2
        rewritten.append(warehouse.tables["table"]["parts"] != original_parts)
    assert rewritten == [False, False, False, False, True]


def test_unused_folders_are_listed_but_not_deleted(spark, warehouse):
    folders = []
    for value in range(3):
        with warehouse.commit() as commit:
            folders.append(
                commit.replace("table", make_key_value_df(spark, ("a", value)))
                .rows.inputFiles()[0]
                .split("/")[-2]
            )
    assert [
        path.split("/")[-1] for path in warehouse.unused_folders(keep_versions=2)
    ] == folders[:1]
    assert len(warehouse.unused_folders(keep_versions=0)) == 2


def test_merge_rejects_table_without_known_unique_key(spark, warehouse):
    with pytest.raises(
        ValueError, match="not known to be unique"
    ), warehouse.commit() as commit:
        commit.append("table", make_key_value_df(spark, ("a", 1), ("a", 2)))
        commit.merge("table", make_key_value_df(spark, ("a", 3)), ["key"])


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert (
        checkpointed(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_computation_cleans_up_only_its_own_scratch_files(spark):
    scratch_root = Path(get_scratch_root(spark))
    existing_df = materialize(spark.range(3))
    existing_paths = set(scratch_root.glob("rows-*")) | set(
        scratch_root.glob("*/rdd-*")
    )
    result_df = materialize_and_clean_up(
        spark, lambda: checkpointed(materialize(existing_df))
    )
    assert (
        len(
            (set(scratch_root.glob("rows-*")) | set(scratch_root.glob("*/rdd-*")))
            - existing_paths
        )
        == 1
    )
    assert result_df.count() == existing_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_scratch_dir(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(unconfigured_spark)
