from __future__ import annotations

import itertools
import os
from contextlib import contextmanager

import pytest

from kentro.session import get_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # As on a cluster, Python workers cannot import the package from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), models_only=True)


@pytest.fixture(params=["small_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


class Stop(Exception):
    pass


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that injects and expects `Stop` on a function's nth call (0-based)."""

    @contextmanager
    def inject_failure(target, name, call_index=0):
        original = getattr(target, name)
        call_counter = itertools.count()

        def fail_once(*args, **kwargs):
            if next(call_counter) == call_index:
                raise Stop
            return original(*args, **kwargs)

        with monkeypatch.context() as patcher, pytest.raises(Stop):
            patcher.setattr(target, name, fail_once)
            yield

    return inject_failure
