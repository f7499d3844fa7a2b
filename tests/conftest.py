import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="tidewater-tests",
                            extra_conf={"spark.ui.showConsoleProgress": "false"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def rows(df):
    """Rows of a DataFrame as plain tuples."""
    return [tuple(r) for r in df.collect()]
