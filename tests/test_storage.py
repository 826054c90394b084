"""Tests for atomic table writes and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from aislewise.errors import TableOwnershipError
from aislewise.storage.scratch import (
    materialize,
    new_folder,
    scratch_scope,
    shared_root,
)
from aislewise.storage.tables import Batch, KeyedTable, Table, publish
from tests.support import rows


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_publish_replaces_previous_result(spark, tmp_path):
    publish(spark.range(5), str(tmp_path))
    publish(spark.range(2), str(tmp_path))
    table = Table(spark, str(tmp_path))
    assert rows(table.read()) == [(0,), (1,)]
    assert spark.read.parquet(*table.unused_folders()).count() == 5


def test_failed_write_preserves_previous_result(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    failing_df = spark.range(100, numPartitions=4).where(
        "assert_true(id < 99, 'stop') is null"
    )
    with pytest.raises(Exception, match="stop"):
        publish(failing_df, str(tmp_path))
    assert rows(Table(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_reading_missing_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path / "missing"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_batch_append_is_idempotent_across_runs(spark, tmp_path):
    for batch in [
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("a", 2),
    ]:
        Table(spark, str(tmp_path)).append(spark.range(1), batch)
    table = Table(spark, str(tmp_path))
    assert table.read().count() == 3
    assert table.batches() == [Batch("a", 2)]


def test_append_rejects_source_or_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1), Batch("a", 3))
    with pytest.raises(TableOwnershipError, match="filled by a"):
        table.append(spark.range(1), Batch("b", 0))
    with pytest.raises(TableOwnershipError, match="other columns"):
        table.append(spark.range(1).toDF("other"))
    assert rows(table.read()) == [(0,)]


def test_upserts_are_aggregated_and_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["sum(n) as n"], max_parts=2)
    for batch_id in range(8):
        table.upsert(
            spark.range(batch_id + 1).selectExpr("id", "1L as n"), Batch("a", batch_id)
        )
    for reader in (table, Table(spark, str(tmp_path))):
        assert rows(reader.read()) == [(key, 8 - key) for key in range(8)]
    assert len(list((tmp_path / "data").iterdir())) <= 4


def test_replace_preserves_unrelated_files_and_output_of_previous_runs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    publish(spark.range(1), str(tmp_path))
    existing_paths = set(tmp_path.rglob("*"))
    table = Table(spark, str(tmp_path))
    for num_rows in range(5):
        table.replace(spark.range(num_rows))
    assert existing_paths <= set(tmp_path.rglob("*"))


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = to_local_path(new_folder(spark))
    with scratch_scope():
        scoped_file = to_local_path(materialize(spark.range(3)).inputFiles()[0])
        assert scoped_file.exists() and scoped_file.is_relative_to(
            to_local_path(shared_root(spark))
        )
    assert unscoped_dir.exists() and not scoped_file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=yarn_context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert shared_root(configured_session) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=yarn_context, conf={}))
