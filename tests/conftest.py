"""Shared fixtures for the Spark session and the input tables."""

from __future__ import annotations

import os

import pytest

from gatehold.runtime import session_builder
from tests.support.brute_force import Sample, load_samples
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables

# Hundreds of tiny jobs finish sooner without the optimising JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    builder = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST, because results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Chicago")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    previous_settings = []

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            previous_settings.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, value)

    yield set_conf
    for name, previous_value in reversed(previous_settings):
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-table code paths by disabling broadcasts and partition coalescing."""
    configure(
        {
            "spark.gatehold.broadcastLimitBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic tables with 30,000 flights."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Realistic tables with 3,000 flights."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Small tables with many invalid records, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def no_flights_dir(tmp_path_factory) -> str:
    """The messy tables with no flight records."""
    tables = generate_messy_tables() | {"flights": [], "flight_lines": []}
    return write_tables(tmp_path_factory.mktemp("no_flights"), **tables)


@pytest.fixture(scope="session")
def samples(sample_dir) -> dict[str, Sample]:
    """The examples from ``sample_dir`` loaded into memory, keyed by run."""
    return load_samples(sample_dir)
