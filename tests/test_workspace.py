"""Tests that intermediate data is always stored in the shared directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from bannerlake.files import HadoopFileSystem
from bannerlake.workspace import (
    checkpoint_with_metrics,
    run_concurrently,
    new_folder,
    shared_folder,
)


def test_checkpoints_and_intermediate_tables_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df, metrics = checkpoint_with_metrics(
        spark.range(10), total=F.sum("id")
    )
    assert metrics == {"total": 45} and checkpointed_df.count() == 10
    assert list(Path(checkpoint_dir).glob("*/rdd-*")) and new_folder(
        spark, "any"
    ).startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [300, 2, 10]
    ) == [300, 2, 10]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_metadata_file_is_not_overwritten(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    assert fs.read_last_note(str(tmp_path)) is None
    for name, value in (("2", "первый"), ("2", "ignored"), ("1", "earlier")):
        fs.write_note(f"{tmp_path}/{name}.json", value)
    assert fs.read_last_note(str(tmp_path)) == "первый"
