"""Tests that table writes are atomic and rewrite only the affected data."""

from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from punctual import session
from punctual.schemas import INT, STRING, schema_of
from punctual.sources import tables
from punctual.sources.tables import AppendTable, KeyedTable, ReplacedTable
from tests.compare import assert_rows
from tests.samples import list_files_recursive

SCHEMA = schema_of(part=INT, key=STRING, value=INT)


@pytest.fixture
def rows(spark):
    return lambda *tuples: session.create_local_df(spark, tuples, SCHEMA)


@pytest.fixture
def keyed(folder, rows):
    table = KeyedTable(folder / "a [table]", SCHEMA, ["part", "key"], "part")
    table.rebuild(rows((1, "a", 1), (1, "b", 1), (2, "a", 1)))
    return table


def test_replace_keys_rewrites_only_affected_partitions(keyed, rows):
    unaffected_files = keyed.read([2]).inputFiles()
    snapshot_df = keyed.read()
    updates_df = rows((1, "a", 5), (3, "c", 5))
    keyed.replace_keys(updates_df.select("part", "key"), updates_df)
    assert_rows(keyed.read(), [(1, "a", 5), (1, "b", 1), (2, "a", 1), (3, "c", 5)])
    assert keyed.read([2]).inputFiles() == unaffected_files
    assert_rows(snapshot_df, [(1, "a", 1), (1, "b", 1), (2, "a", 1)])
    assert [Path(path).name for path in keyed.superseded_paths()] == ["part=1"]


def test_emptying_partition_and_rebuilding_do_not_delete_files(keyed, rows):
    original_files = list_files_recursive(keyed.folder.path)
    keyed.replace_keys(rows((2, "a", 0)).select("part", "key"), rows())
    assert_rows(keyed.read(), [(1, "a", 1), (1, "b", 1)])
    keyed.rebuild(rows((7, "z", 1)))
    assert_rows(keyed.read(), [(7, "z", 1)])
    assert original_files <= list_files_recursive(keyed.folder.path)


def test_failed_write_leaves_table_unchanged(keyed):
    failing_df = keyed.read().withColumn(
        "value", F.expr("if(part = 2, raise_error('stop'), 9)")
    )
    with pytest.raises(Exception, match="stop"):
        keyed.rebuild(failing_df)
    assert_rows(keyed.read(), [(1, "a", 1), (1, "b", 1), (2, "a", 1)])


def test_merge_is_idempotent_for_replayed_batch(keyed, rows):
    def sum_by_key(df):
        return df.groupBy("part", "key").agg(F.expr("int(sum(value)) AS value"))

    for batch_id in (4, 4, 5):
        keyed.merge(rows((2, "a", 10)), sum_by_key, batch_id)
    assert_rows(keyed.read([2]), [(2, "a", 21)])


def test_append_is_idempotent_for_replayed_batch(folder, rows):
    table = AppendTable(folder, SCHEMA)
    assert table.read().isEmpty()
    table.append(rows((1, "a", 1)), 0)
    assert_rows(table.append(rows((9, "z", 9)), 0), [(1, "a", 1)])
    table.append(rows((2, "b", 2)), 1)
    assert_rows(table.read(), [(1, "a", 1), (2, "b", 2)])


def test_append_table_compaction_limits_folders_scanned(folder, rows, monkeypatch):
    monkeypatch.setattr(tables, "APPEND_ROLL_UP", 3)
    table = AppendTable(folder, SCHEMA)
    folder_counts = []
    for i in range(8):
        table.append(rows((1, "a", i)), 5 * i)
        folder_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert folder_counts == [1, 2, 1, 2, 3, 1, 2, 3]
    assert_rows(table.append(rows((9, "z", 9)), 5), [(1, "a", 1)])
    assert_rows(table.read(), [(1, "a", i) for i in range(8)])


def test_upsert_resolves_conflicts_only_for_incoming_keys(keyed, rows):
    def get_max_per_key(candidates_df):
        assert_rows(candidates_df, [(1, "a", 1), (1, "a", 5), (3, "c", 5)])
        return candidates_df.groupBy("part", "key").agg(F.max("value").alias("value"))

    keyed.upsert(rows((1, "a", 5), (3, "c", 5)), get_max_per_key)
    assert_rows(keyed.read(), [(1, "a", 5), (1, "b", 1), (2, "a", 1), (3, "c", 5)])


def test_replace_overwrites_previous_table_contents(folder, rows):
    table = ReplacedTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, "a", 1)))
    table.replace(rows((2, "b", 2)))
    assert_rows(table.read(), [(2, "b", 2)])


def test_scratch_space_and_checkpoints_use_shared_folder(spark):
    shared_path = session.get_shared_folder(spark).removeprefix("file:")
    assert shared_path in session.create_scratch_folder(spark, "test")
    assert session.checkpoint_df(spark.range(3)).count() == 3
    assert shared_path in spark.sparkContext.getCheckpointDir()


def test_default_settings_preserve_user_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with session.default_settings(spark, {configured_key: 99, unset_key: 99}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "3",
            "99",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "3",
        None,
    )


def test_default_setting_persists_until_last_context_exits(spark):
    key = "spark.sql.files.openCostInBytes"
    with ExitStack() as stack:
        with session.default_settings(spark, {key: 99}):
            stack.enter_context(session.default_settings(spark, {key: 99}))
        assert spark.conf.get(key) == "99"
    assert spark.conf.get(key, None) is None
