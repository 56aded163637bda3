import os
import tempfile

import pytest

from inkwell.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.executorEnv.OPENBLAS_NUM_THREADS": "1"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="inkwell-ck-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="inkwell-test-")
