import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark import Broadcast, SparkContext

from quillprint.runtime.session import local_session
from quillprint.runtime.sizing import BROADCAST_SETTING
from tests import folders

# Each Hypothesis example runs a Spark job, so use only a few and make each one a whole table.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = local_session(3, "4g", {"spark.driver.extraJavaOptions": java_options})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return folders.write(tmp_path_factory.mktemp("awkward"), folders.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return folders.write(tmp_path_factory.mktemp("empty"), folders.EMPTY_TABLES)


@pytest.fixture
def configure(spark):
    """Return a function that sets a Spark config value for the rest of the current test."""
    changed_keys = []

    def set_conf(name: str, value: object) -> None:
        changed_keys.append(name)
        spark.conf.set(name, str(value))

    yield set_conf
    for name in changed_keys:
        spark.conf.unset(name)


@pytest.fixture
def forbid_broadcasts(configure):
    """Return a function that disables broadcasts, as if all lookup tables were too large."""
    return lambda: configure(BROADCAST_SETTING, 0)


@pytest.fixture
def live_matrices(monkeypatch) -> list[Broadcast]:
    """Track the matrix broadcasts that the current test has created and not yet destroyed."""
    active = []
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy

    def tracked_broadcast(sc, value):
        broadcast_var = original_broadcast(sc, value)
        if isinstance(value, tuple) and any(getattr(x, "ndim", 0) == 2 for x in value):
            active.append(broadcast_var)
        return broadcast_var

    def tracked_destroy(broadcast_var):
        active[:] = [other for other in active if other is not broadcast_var]
        original_destroy(broadcast_var)

    monkeypatch.setattr(SparkContext, "broadcast", tracked_broadcast)
    monkeypatch.setattr(Broadcast, "destroy", tracked_destroy)
    return active
