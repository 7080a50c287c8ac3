import os
import sys
from pathlib import Path

import pytest

from caretrail.operators.skew import MIN_HOT_ROWS_SETTING
from caretrail.session import start_session
from caretrail.sources.folder import InputFolder
from caretrail.store import Store
from tests import datasets
from tests.support import settings, write_tables

# On a local filesystem Hadoop spawns a process for every file it creates; vfork makes that cheaper on Linux.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK"
    if sys.platform == "linux"
    else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        # Retry failed tasks, as on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # Tiny tasks need neither large memory pages nor one shuffle file per reducer.
            "spark.buffer.pageSize": "1m",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Daylight saving time exposes any expression that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def boundary_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("boundary"), datasets.make_boundary_dataset()
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), datasets.make_messy_dataset())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def boundary(spark, boundary_dir):
    return InputFolder(spark, boundary_dir)


@pytest.fixture
def messy(spark, messy_dir):
    return InputFolder(spark, messy_dir)


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """Return a factory that builds input tables from lists of rows; omitted tables are empty."""
    return lambda **rows_by_table: InputFolder(
        spark, write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths by disabling auto-broadcast and lowering the hot key threshold."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_HOT_ROWS_SETTING: "4"}
    ):
        yield


@pytest.fixture
def as_if_many_keys(monkeypatch):
    """Force the code path for large change sets, which joins on the keys instead of using an IN filter."""
    monkeypatch.setattr("caretrail.operators.keys._MOST_LISTED", 3)
