import os

import pytest

from matchmart.session import create_local_session
from matchmart.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_extracts, generate_skewed_extracts
from tests.support import write_extracts


def sample_data(scale: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{data_dir}/{scale}"


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(partitions=8, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to sample extracts with about 70,000 deliveries."""
    return sample_data("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    """Return the path to extracts with enough matches and reviewed names to evaluate a model."""
    return sample_data("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_extracts(seed=1)
    )


@pytest.fixture(scope="session")
def skewed_folder(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("skewed"), generate_skewed_extracts(seed=2)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
