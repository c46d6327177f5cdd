"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample folder comes from ``TEST_DATA_DIR``; it holds ``sf0.001``,
``sf0.01`` and ``sf0.1`` sub-folders of feed tables.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from marginlane.session import build_session, ensure_checkpoint_dir

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session(
        "local[*]",
        app_name="marginlane-tests",
        shuffle_partitions=8,
        extra={"spark.local.dir": os.path.join(scratch, "local"), "spark.driver.memory": "6g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
