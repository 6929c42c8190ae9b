import os
import tempfile

import pytest

from sellerlens.session import ensure_checkpoint_dir, local_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, shuffle_partitions=8, app="sellerlens-tests")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="sellerlens-ckpt-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sellerlens-test-", dir="/tmp")
