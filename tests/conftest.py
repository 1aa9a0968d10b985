"""Shared fixtures: one local session and a scratch folder."""

from __future__ import annotations

import tempfile

import pytest

from martlane.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.driver.memory": "4g"}
    session = build_session("local[4]", "martlane-tests", shuffle_partitions=8, conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martlane-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
