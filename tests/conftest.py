"""Shared fixtures for the Spark session and source tables."""

import os
from pathlib import Path

import pytest

from feetrace.operators import skew
from feetrace.session import build_session
from tests.messy import generate_messy_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -Dderby.system.home={base_dir}"
            " -XX:ReservedCodeCacheSize=512m -Duser.timezone=UTC",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the folder containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return a folder of small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["messy", "sample"])
def any_tables(request, samples, tmp_path_factory):
    """Parametrize a test over sample data and messy tables with several subscribers per service."""
    if request.param == "sample":
        return str(samples / "sf0.01")
    rows_by_table = generate_messy_tables(seed=2)
    rows_by_table["a_account"] = [
        row | {"accountid": 1000 * copy_index + row["accountid"]}
        for row in rows_by_table["a_account"]
        for copy_index in range(row["accountid"] % 8)
    ]
    return write_tables(tmp_path_factory.mktemp("messy"), **rows_by_table)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows as source tables and returns their folder."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def small_hot_keys(monkeypatch):
    """Lower the hot-key threshold to 20 rows and sample every row."""
    monkeypatch.setattr(skew, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "_HOT_ROWS", 20)


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
