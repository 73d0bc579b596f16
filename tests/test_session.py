from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from quotemill.session import (
    materialize,
    get_checkpoint_root,
    run_concurrently,
    new_scratch_path,
)


def mock_session_without_setting(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(root.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(root.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert Path(new_scratch_path(spark, "job")).parent == root
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_session_without_setting(master))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    session = mock_session_without_setting("local[2]")
    root = get_checkpoint_root(session)
    assert Path(root).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(root)


def test_run_concurrently_preserves_result_order_and_completes_other_steps_on_failure(
    spark,
):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
