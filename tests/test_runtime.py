"""Tests for checkpoint directories, concurrent tasks and executor dependencies."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

import luresift
from luresift.errors import JobError
from luresift.runtime import run_concurrently, materialize, new_work_dir, get_shared_dir


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_intermediate_data_is_stored_in_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert Path(new_work_dir(spark, "test")).is_relative_to(checkpoint_dir)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_checkpoint_dir(master))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_python_workers_do_not_need_package_installed(odd_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(luresift.__file__).parents[1])!r})
from luresift.plans.catalogue import run_query
from luresift.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": {str(tmp_path)!r}}})
for name in ("scam_sender_rings", "explain_by_word_removal", "term_contributions", "stream_analyze_inbox"):
    assert run_query(spark, name, {odd_dir!r}).collect()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=600,
    )
