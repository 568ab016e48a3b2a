import os
import tempfile

import pytest

from wearspark.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(
        cores=4, shuffle_partitions=4, app="wearspark-tests", checkpoint_dir=tempfile.mkdtemp(prefix="wearspark-test-")
    )
    yield s


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def sf001(root) -> str:
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def odd(root) -> str:
    return os.path.join(root, "odd")
