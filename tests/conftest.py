import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers import the package from the source tree.
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1) under TEST_DATA_DIR; odd sits beside them."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    from ticksift.session import build_session
    ckpt = tempfile.mkdtemp(prefix="ticksift-test-")
    s = build_session("local[4]", app_name="ticksift-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    from ticksift.session import use_utc
    use_utc(s)
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ticksift-case-")
