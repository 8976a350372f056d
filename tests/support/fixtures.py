"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import awkward
from windrow.runtime.broadcast import BROADCAST_BUDGET_KEY

NON_EMPTY_DATASETS = ["small", "awkward", "awkward beyond the budget"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session with a half-hour-offset time zone to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.default.parallelism", "4")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_budget(configure: Callable[[str, object], None]) -> None:
    """Limit the broadcast budget to a few vectors to force the large-data code paths."""
    configure(BROADCAST_BUDGET_KEY, 4096)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)


@pytest.fixture
def fetched(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the size in bytes of each Arrow table collected to the driver during the test."""
    df_class, sizes = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df: DataFrame) -> pa.Table:
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return sizes


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest generated dataset (about 2,000 examples)."""
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of a generated dataset large enough to train on."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with the edge-case tables from `awkward.tables`."""
    path = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        awkward.write_table(path, name, rows)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table except ``model_params`` is empty."""
    path = tmp_path_factory.mktemp("empty")
    for name, rows in awkward.tables().items():
        awkward.write_table(path, name, rows if name == "model_params" else [])
    return str(path)


@pytest.fixture(params=NON_EMPTY_DATASETS)
def filled_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the non-empty data directories."""
    return _resolve_data_dir(request)


@pytest.fixture(params=[*NON_EMPTY_DATASETS, "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the data directories, including the empty one."""
    return _resolve_data_dir(request)


def _generated_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _resolve_data_dir(request: pytest.FixtureRequest) -> str:
    if request.param.endswith("beyond the budget"):
        request.getfixturevalue("tiny_budget")
    return request.getfixturevalue(f"{request.param.split()[0]}_dir")
