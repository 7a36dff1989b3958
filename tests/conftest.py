from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from lootsmith.session import build_session
from tests.helpers import plans_for_large_tables
from tests.worlds import make_edge_case_world, write_world


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def world():
    """Return a small game dataset with skewed keys and dirty data. Tests must not mutate it."""
    return make_edge_case_world()


@pytest.fixture(scope="session")
def world_tables(world, tmp_path_factory) -> str:
    return write_world(tmp_path_factory.mktemp("world"), world)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def database() -> str:
    return f"realm_{uuid.uuid4().hex}"


@pytest.fixture
def at_scale(spark):
    with plans_for_large_tables(spark):
        yield
