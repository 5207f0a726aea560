import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ringbook import staging
from ringbook.session import CHECKPOINT_DIR_KEY, build_session
from ringbook.sources.inputs import InputTables
from ringbook.sources.store import Store
from tests.odd_tables import generate_edge_case_tables
from tests.support import Tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        CHECKPOINT_DIR_KEY: str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one far from the programme's.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("ringbook tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def odd() -> Tables:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd: Tables, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture
def odd_inputs(spark: SparkSession, odd_dir: str) -> InputTables:
    return InputTables(spark, odd_dir)


@pytest.fixture
def no_broadcast(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Treat every table as too large to broadcast, to simulate cluster-scale data."""
    monkeypatch.setattr(staging, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
