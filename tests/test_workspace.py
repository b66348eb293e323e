"""Tests for storing intermediate results in the shared checkpoint directory, required on a cluster."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from postlens import workspace


def session_without_folder(master: str) -> MagicMock:
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_folder_path(spark, "x").startswith(f"{checkpoint_dir}/x-")
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert workspace.materialize(spark.range(5)).count() == 5
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > before


def test_falls_back_to_temp_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(session_without_folder("yarn"))
    local_session = session_without_folder("local[2]")
    workspace.shared_root(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_temp_dir_is_removed_on_process_exit():
    script = f"""
from {__name__} import session_without_folder, workspace
workspace.shared_root(session := session_without_folder("local"))
print(session.sparkContext.setCheckpointDir.call_args.args[0])"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    temp_dir = Path(stdout.decode().strip())
    assert temp_dir.name.startswith("postlens-") and not temp_dir.exists()


def test_store_writes_to_checkpoint_dir(spark):
    stored_df = workspace.store(spark.range(5), "numbers")
    assert stored_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored_df.inputFiles()
    )


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    counts = workspace.map_concurrently(
        spark, lambda n: spark.range(n).count(), [9, 1, 5]
    )
    assert counts == [9, 1, 5]
    with pytest.raises(ZeroDivisionError):
        workspace.map_concurrently(spark, lambda n: 1 / n, [1, 0])
