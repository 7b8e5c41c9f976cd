import os
from pathlib import Path

import pytest

from tickerloom.operators import joins
from tickerloom.session import build_session
from tickerloom.sources.files import Folder
from tickerloom.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The jobs are too short for the optimising JIT compiler to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure, monkeypatch):
    """Simulate cluster-scale execution: many partitions, shuffle joins and hot-key handling."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Make one future table write fail after writing its data files but before committing."""
    original_create_text = Folder.create_text

    def inject_failure(table_name: str, after_commits: int = 0) -> None:
        remaining_commits = [after_commits]

        def create_text_or_fail(folder, name, text):
            if folder.uri.endswith(f"/{table_name}"):
                remaining_commits[0] -= 1
                if remaining_commits[0] == -1:
                    raise OSError("staged crash")
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", create_text_or_fail)

    return inject_failure
