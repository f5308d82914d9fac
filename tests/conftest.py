"""Shared fixtures for the Spark session and sample tables."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from personmonth.operators.joins import BROADCAST_LIMIT_SETTING
from personmonth.session import build_session
from personmonth.sources.storage import Folder
from tests.odd_tables import EdgeCaseTables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return EdgeCaseTables(int(os.environ.get("ODD_SEED", "1"))).write(
        tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure):
    """Run a test with and without broadcasts and AQE coalescing to mimic small and large tables."""
    if request.param == "shuffled":
        configure(
            {
                BROADCAST_LIMIT_SETTING: "0",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that fails a job just before it commits to a matching folder."""
    original_create_text = Folder.create_text

    @contextmanager
    def fail_before_commit(path_suffix: str):
        def create_text_or_fail(target: Folder, name: str, text: str) -> None:
            if target.path.endswith(path_suffix):
                raise InterruptedError("stopped for the test")
            original_create_text(target, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return fail_before_commit
