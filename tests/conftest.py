import os
from pathlib import Path

import pytest

from starsift.session import build_session
from starsift.sources import files
from tests.awkward import generate_edge_case_tables, build_static_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A large, fractional-hour UTC offset exposes any dependency on the session time zone.
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Root directory of the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Directory of small edge-case tables with duplicates, ties, nulls and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """Directory in which only the static tables have rows."""
    return write_tables(tmp_path_factory.mktemp("empty"), build_static_tables())


@pytest.fixture(scope="session")
def sample(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force the large-table code paths by setting the small-table threshold to zero."""
    monkeypatch.setattr(files, "SMALL_BYTES", 0)
