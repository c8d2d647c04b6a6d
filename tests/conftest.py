import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from flagrun.session import build_session

    scratch = tempfile.mkdtemp(prefix="flagrun-test-")
    session = build_session("flagrun-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch,
    })
    session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    odd = data_root() / "odd"
    if not odd.exists():
        odd = data_root().parent / "odd"
    return str(odd)
