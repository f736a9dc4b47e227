from __future__ import annotations

from collections import Counter

import pytest

from duebell import build_session
from duebell.storage.scratch import clear_scratch
from tests.datasets import WORKED_EXAMPLE, generate_messy_tables, write_tables
from tests.helpers import row_counts, sample_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset with DST, since results must not depend on the session time zone
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_source("sf0.001")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def worked(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that asserts a query's exact rows. Tables that are not given are empty."""

    def assert_query_rows(query, expected_rows, **tables) -> None:
        assert row_counts(query(spark, write_tables(tmp_path, **tables))) == Counter(
            expected_rows
        )

    return assert_query_rows
