import os

import pytest

from tests.oracle import duck_rows, spark_rows


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from tracklens.session import local_session

    session = local_session(cores=4, app_name="tracklens-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture
def same_as_sql():
    """Compare a DataFrame with a DuckDB query over the same folder, as multisets."""

    def check(df, sql, base, digits=6):
        got = spark_rows(df, digits)
        want = duck_rows(sql, base, digits)
        assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
        assert got == want

    return check
