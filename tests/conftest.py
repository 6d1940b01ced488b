"""Shared fixtures: one local Spark session and the sample-table folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from dockstat.session import build_session

    s = build_session("local[4]", app_name="dockstat-tests", shuffle_partitions=4)
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield s


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(_data_root() / "odd")
