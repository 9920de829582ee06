"""Shared pytest fixtures for the Spark session and input datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from roadrhythm import filesystem
from roadrhythm.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # The test data covers this time zone's DST gap, 02:00 to 03:00 on 2024-03-10.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("roadrhythm tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails a job just before (or ``after``) its n-th commit."""

    @contextmanager
    def inject_failure(commit_number: int, after: bool = False) -> Iterator[None]:
        commit = filesystem.create_text
        attempts = count(1)

        def commit_or_fail(*args) -> None:
            should_fail = next(attempts) == commit_number
            if after or not should_fail:
                commit(*args)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(filesystem, "create_text", commit_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
