from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from mapflow.errors import ConcurrentModificationError
from mapflow.session import run_concurrently
from mapflow.sources.scratch import materialize, scratch_path, scratch_scope
from mapflow.sources.warehouse import Area, Warehouse
from tests.support import overwrite_table, collect_sorted_tuples


def prepare_part(table, *ids):
    return table.prepare_records(({"id": row_id} for row_id in ids), "id bigint")


@pytest.fixture
def table(warehouse):
    return warehouse.table(Area.PRODUCTION, "things")


def test_rows_are_invisible_until_published_and_old_versions_are_retained(table):
    first = prepare_part(table, 1)
    second = prepare_part(table, 2)
    third = prepare_part(table, 3)
    assert not table.exists()
    table.publish(first)
    table.publish(second)
    table.publish(third, replace=True)
    assert collect_sorted_tuples(table.read()) == [(3,)]
    assert collect_sorted_tuples(table.read(version=2)) == [(1,), (2,)]


def test_resolves_latest_version_and_rejects_future_version(table):
    for version in range(10):
        assert table.version() == version
        table.publish(prepare_part(table, version))
    with pytest.raises(FileNotFoundError):
        table.read(version=11)


def test_scratch_scope_deletes_only_unpublished_parts(spark, table):
    with scratch_scope(spark):
        published = table.prepare(spark.range(1))
        unpublished = table.prepare(spark.range(2))
        table.publish(published)
    assert not table.fs.exists(unpublished.path)
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_publish_rejects_stale_base_version(table):
    table.publish(prepare_part(table, 1), based_on=0)
    with pytest.raises(ConcurrentModificationError):
        table.publish(prepare_part(table, 2), based_on=0)
    assert collect_sorted_tuples(table.read()) == [(1,)]


def test_concurrent_appends_are_all_committed(spark, table):
    run_concurrently(
        spark,
        (
            lambda row_id=row_id: table.publish(prepare_part(table, row_id))
            for row_id in range(8)
        ),
    )
    assert collect_sorted_tuples(table.read()) == [(row_id,) for row_id in range(8)]


def test_sandbox_append_leaves_source_parquet_files_unchanged(spark, tmp_path):
    root = tmp_path / "odd [folder] name"
    spark.range(2).write.parquet(str(root / "things.parquet"))
    original_paths = sorted(root.rglob("*"))
    sandbox = Warehouse(spark, str(root)).sandbox()
    sandbox.locate("things").append(spark.range(2, 3))
    assert collect_sorted_tuples(sandbox.read("things")) == [(0,), (1,), (2,)]
    assert sorted(root.rglob("*")) == original_paths


def test_branch_isolates_writes_and_can_exclude_tables(warehouse):
    overwrite_table(warehouse, "kept", "id bigint", [(1,)])
    overwrite_table(warehouse, "hidden", "id bigint", [(1,)], Area.PRODUCTION)
    branch = warehouse.branch("trial", without=["hidden"])
    branch.locate("kept").append(warehouse.spark.range(2, 3))
    assert branch.table_names() == ["kept"]
    assert (branch.read("kept").count(), warehouse.read("kept").count()) == (2, 1)


def test_warehouse_is_relocatable(spark, warehouse, tmp_path):
    overwrite_table(warehouse, "things", "id bigint", [(1,)])
    new_root = (tmp_path / "warehouse").rename(tmp_path / "elsewhere")
    assert collect_sorted_tuples(Warehouse(spark, str(new_root)).read("things")) == [
        (1,)
    ]


def test_table_names_do_not_allow_path_traversal(warehouse, tmp_path):
    overwrite_table(warehouse, "../../escaped", "id bigint", [(1,)])
    assert [entry.name for entry in tmp_path.iterdir()] == ["warehouse"]
    assert warehouse.table_names() == ["../../escaped"]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped = materialize(spark.range(3), total=F.sum("id"))
    with scratch_scope(spark):
        scoped = materialize(spark.range(3))
    assert not Path(scoped.path.removeprefix("file:")).exists()
    assert (unscoped.rows.count(), unscoped.metrics["total"]) == (3, 3)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir", "/"))
