import os

import pytest

from tilecast.config import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("tilecast-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
