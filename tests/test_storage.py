"""Tests for atomic, idempotent writes and cleanup of obsolete files."""

from types import SimpleNamespace

import pytest

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_column
from txrisk.jobs.repair import TableRepair
from txrisk.schemas import LONG_TYPE, STRING_TYPE, schema
from txrisk.sinks.batches import BatchFolders, KeyedTable
from txrisk.sources.tables import read_landed, read_table
from txrisk.storage import SharedPath, all_or_nothing, materialize, new_scratch_path

_SCHEMA = schema(key=STRING_TYPE, value=LONG_TYPE)


def rows(spark, *pairs: tuple):
    return create_df(
        spark, [{"key": key, "value": value} for key, value in pairs], _SCHEMA
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_failed_atomic_write_leaves_no_files(spark, tmp_path):
    with pytest.raises(KeyError), all_or_nothing(
        SharedPath(spark, str(tmp_path / "table"))
    ) as staging:
        spark.range(3).write.parquet(staging.path)
        raise KeyError
    assert list(tmp_path.iterdir()) == []


def test_atomic_write_fails_fast_if_target_exists(spark, tmp_path):
    with pytest.raises(FileExistsError), all_or_nothing(
        SharedPath(spark, str(tmp_path))
    ):
        pytest.fail("the block must not run")


def test_batch_sink_is_idempotent_and_deletes_only_its_own_batches(spark, tmp_path):
    first_sink, second_sink = (
        BatchFolders(spark, str(tmp_path), _SCHEMA) for _ in range(2)
    )
    assert first_sink.write(0, rows(spark, ("first", 0)))
    assert [
        second_sink.write(batch_id, rows(spark, ("again", batch_id)))
        for batch_id in range(3)
    ] == [False, True, True]
    second_sink.drop_own(before=2)
    assert_rows_equal(second_sink.read(), [("first", 0), ("again", 2)])


def test_keyed_table_upserts_latest_rows_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), _SCHEMA, ["key"], fold_after=2)
    for version in range(7):
        assert table.upsert(
            version, rows(spark, (None, version), (f"k{version // 3}", version))
        )
        visible_on_retry_df = table.newest(table.written_rows(before=version)).filter(
            "key IS NULL"
        )
        assert collect_column(visible_on_retry_df, "value") == list(range(version))[-1:]

    reopened = KeyedTable(spark, str(tmp_path), _SCHEMA, ["key"], fold_after=2)
    assert not reopened.upsert(1, rows(spark, ("repeat", 1)))
    with pytest.raises(ValueError):
        reopened.upsert(8, rows(spark, ("after a gap", 8)))
    assert_rows_equal(reopened.read(), [(None, 6), ("k0", 2), ("k1", 5), ("k2", 6)])
    assert len(list(tmp_path.glob("snapshots/batch-*"))) == 2


def test_table_repair_is_idempotent(spark, awkward_dir, tmp_path):
    history_df, (valid_df, fraud_df) = read_table(
        spark, awkward_dir, "tx_history"
    ), read_landed(spark, awkward_dir)
    first_repair, second_repair = (
        TableRepair(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    first_repair.merge(history_df, valid_df, fraud_df)
    second_repair.merge(history_df, first_repair.table.read(), fraud_df)
    assert set(collect_column(first_repair.changes(), "action")) == {
        "inserted",
        "deleted",
    }
    assert second_repair.changes().isEmpty()
