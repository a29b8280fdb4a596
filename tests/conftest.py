"""Spark session and data fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from duebook import Books, build_session
from tests import unruly, worked_example
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """A session with a time zone far from UTC and no coalescing, so tiny data spans several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Australia/Adelaide")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder containing the sample ledgers at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    """A folder of small ledgers that cover edge cases."""
    return unruly.write(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    """A folder containing the example ledger, whose expected reports are calculated by hand."""
    return write_tables(
        tmp_path_factory.mktemp("example"), **worked_example.build_tables()
    )


@pytest.fixture(scope="session")
def example(spark, example_dir) -> Books:
    return Books.from_folder(spark, example_dir)
