import itertools
import os
from pathlib import Path

import pytest

from martwright.session import create_local_session
from tests.support.extracts import write_extract
from tests.support.odd_rows import make_edge_case_tables
from tests.support.plans import as_if_data_were_large


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(8, {"spark.driver.memory": "3g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def given(data_dir) -> str:
    """Path to an extract with a few thousand sales."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def given_large(data_dir) -> str:
    """Path to an extract large enough for testing approximations and trained models."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def extract(tmp_path):
    """Factory that writes rows to a new extract and returns its path. Omitted tables are empty."""
    counter = itertools.count()
    return lambda **tables: write_extract(
        tmp_path / f"extract-{next(counter)}", **tables
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def plans_for_large_data(spark):
    with as_if_data_were_large(spark):
        yield
