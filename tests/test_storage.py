"""Test scratch storage and marker files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hirelens.primitives.components import connected_components
from hirelens.storage import scratch
from hirelens.storage.files import Location
from tests.support import settings


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            scratch_dirs = {
                Path(scratch.create_scratch_dir(spark, "work")) for _ in range(2)
            }
    assert scratch_dirs == set(tmp_path.iterdir())
    assert len(scratch_dirs) == 2


def test_scratch_root_requires_shared_storage_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    local_fs_session, hdfs_session = (
        SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=spark_context
        )
        for warehouse in ("file:/warehouse", "hdfs:/warehouse")
    )
    assert scratch.get_scratch_root(hdfs_session) == "hdfs:/warehouse"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(local_fs_session)


def test_release_deletes_only_materialised_results(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    materialised_dfs = [
        scratch.materialise_as_parquet(source_df),
        scratch.materialise(source_df),
    ]
    scratch_dirs = [
        Location(spark, scratch._scratch_dirs[df]) for df in materialised_dfs
    ]
    assert [df.count() for df in materialised_dfs] == [3, 3]
    scratch.release(source_df, *materialised_dfs, *materialised_dfs)
    assert source_df.count() == 3
    assert not any(scratch_dir.exists() for scratch_dir in scratch_dirs)


def test_connected_components_retains_only_last_checkpoint(spark):
    edges_df = scratch.materialise(
        spark.range(40).select("id", (F.col("id") + 1).alias("next"))
    )
    checkpoint_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.names("rdd-*"))
    components_df = connected_components(edges_df)
    assert len(set(checkpoint_dir.names("rdd-*")) - existing_checkpoints) == 1
    assert components_df.filter("component = 0").count() == 41


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    marker = Location(spark, tmp_path / "new" / "marker")
    marker.publish_text("déjà")
    with pytest.raises(FileExistsError):
        marker.publish_text("other")
    assert marker.read_text() == "déjà"
