"""Tests for checkpoint and output directory resolution and the command-line interface."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from pluvion import cli
from pluvion.session import (
    CHECKPOINT_DIR_SETTING,
    resolve_output_dir,
    ensure_checkpoint_dir,
)


def test_default_output_dir_is_unique_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_SETTING) in resolve_output_dir(spark, None)
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = _make_mock_session("yarn", folder=None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        ensure_checkpoint_dir(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = _make_mock_session("yarn", folder="hdfs:///shared/work")
    ensure_checkpoint_dir(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/work"
    )


def test_cli_runs_job_with_options(spark, small_dir, tmp_path):
    cli.main(
        [
            "wettest_stations",
            small_dir,
            "--top",
            "3",
            "--result-dir",
            f"{tmp_path}/result",
        ]
    )
    assert sorted(
        row.rank_no for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ) == [1, 2, 3]


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def _make_mock_session(master: str, folder: str | None) -> Mock:
    mock_attrs = {
        "sparkContext.getCheckpointDir.return_value": None,
        "conf.get.return_value": folder,
    }
    return Mock(**mock_attrs, **{"sparkContext.master": master})
