"""Tests for table I/O, scratch directories, and ``Store`` commits."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyvault.plans import loads
from tallyvault.sources import store as store_module
from tallyvault.sources.folders import Scratch, get_shared_folder
from tallyvault.sources.schemas import LEDGER, SchemaError
from tallyvault.sources.store import Store
from tallyvault.sources.tables import create_table, read_ledger
from tests.compare import sort_rows
from tests.executed import executions, count_scanned_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value string")


def test_schema_error_lists_all_missing_and_mistyped_columns(
    spark, small_dir, tmp_path
):
    ledger = read_ledger(spark, small_dir).drop("txn_type")
    create_table(ledger.withColumn("txn_amount", F.lit("1")), tmp_path, LEDGER)
    error_pattern = "txn_type .* is missing; .*txn_amount is string, not bigint"
    with pytest.raises(SchemaError, match=error_pattern):
        loads.ledger_audit(spark, tmp_path)


def test_columns_are_matched_by_name_and_extra_ones_ignored(spark, ledger_of, tmp_path):
    ledger = ledger_of([(1, "2024-01-01", "deposit", 2)])
    create_table(
        ledger.select(F.lit(0).alias("extra"), *ledger.columns[::-1]), tmp_path, LEDGER
    )
    assert read_ledger(spark, tmp_path).collect() == ledger.collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=LEDGER):
        read_ledger(spark, tmp_path)


def test_cluster_session_requires_checkpoint_dir():
    def make_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_session({"spark.checkpoint.dir": "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session({}))


def test_local_session_creates_default_checkpoint_dir_once():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert Path(get_shared_folder(session)).is_dir()
    assert checkpoint_dirs == [None, get_shared_folder(session)]


def test_scratch_uses_shared_folder_and_removes_only_its_own_directory(spark, pairs):
    with Scratch(spark) as scratch:
        staged_df = scratch.stage(pairs((1, "a")))
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_df.collect() == [(1, "a")] and file.exists()
    assert not file.parents[1].exists()
    assert (
        get_shared_folder(spark).endswith(str(file.parents[2]))
        and file.parents[2].exists()
    )


def test_failed_commit_leaves_no_visible_writes(spark, pairs, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.append("first", pairs((1, "a")))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.replace("first", pairs((2, "b")))
        commit.append("second", pairs((3, "c")))
        commit.progress["step"] = 1
        raise InterruptedError
    for reader in (store, Store(spark, tmp_path)):
        assert reader.read("first").collect() == [(1, "a")]
        assert not reader.has("second") and reader.progress("step") == -1
    assert len(store.unused_folders()) == 1


def test_upserts_keep_latest_row_per_key_across_compactions(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FOLDERS", 2)
    store, expected = Store(spark, tmp_path), {}
    for step, keys in enumerate([(1, None), (1, 2), (None, 3), (2,), (4,)]):
        updates = dict.fromkeys(keys, str(step))
        with store.commit() as commit:
            commit.upsert("table", pairs(*updates.items()), ["key"])
        expected |= updates
        assert sort_rows(store.read("table")) == sort_rows(expected.items())
        assert len(store.folders("table")) <= 2
    lookup_keys = pairs((2, ""), (2, ""), (9, "")).select("key")
    assert store.read("table", matching=lookup_keys).collect() == [(2, "3")]


@pytest.mark.parametrize("keys", [None, ["key"]], ids=["appends", "upserts"])
def test_small_writes_are_compacted_without_full_rewrite(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(store_module, "MERGE_FOLDERS", 3)
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.replace("table", spark.range(100_000).toDF("key"))
    (base_folder,) = store.folders("table")
    for step in range(1, 9):
        row_df = spark.range(-step, 1 - step, numPartitions=1).toDF("key")
        with store.commit() as commit:
            (
                commit.upsert("table", row_df, keys)
                if keys
                else commit.append("table", row_df)
            )
        assert store.folders("table")[0] == base_folder
        assert len(store.folders("table")) <= 1 + step.bit_length()
    assert store.read("table").count() == 100_008


def test_lookup_prunes_pages_despite_key_type_mismatch(spark, pairs, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.replace("table", spark.range(50_000).toDF("key"), lookup="key")
    with executions(spark) as queries:
        actual = sort_rows(
            store.read("table", pairs((7, ""), (-1, ""), (None, "")).select("key"))
        )
    assert actual == [(7,)] and count_scanned_rows(spark, queries) < 5_000


def test_concurrent_writer_cannot_overwrite_commit(spark, pairs, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    with first_writer.commit() as commit:
        commit.append("table", pairs((1, "a")))
    with pytest.raises(FileExistsError), second_writer.commit() as commit:
        commit.append("table", pairs((2, "b")))
    assert Store(spark, tmp_path).read("table").collect() == [(1, "a")]
