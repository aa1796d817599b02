import time
from unittest import mock

import pytest

from cabledger.parallel import run_concurrently
from cabledger.scratch import CHECKPOINT_DIR_SETTING, materialize, create_scratch_folder


def test_scratch_files_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    with mock.patch.object(type(session.conf), "get", return_value=str(tmp_path)):
        assert materialize(session.range(5)).count() == 5
        assert str(tmp_path) in create_scratch_folder(session, "example")
    assert list(tmp_path.glob("*/rdd-*"))


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_folder(cluster_session, "example")


def test_run_concurrently_raises_only_after_all_steps_finish(spark):
    completed_steps = []

    def run_slow_step():
        time.sleep(0.2)
        completed_steps.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed_steps == ["slow"]
