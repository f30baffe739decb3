import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.operators.joins import BROADCAST_CONFIG_KEY, HOT_KEY_ROWS_CONFIG_KEY
from shoptrail.runtime import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler, whose overhead outweighs its benefit on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Neither UTC nor the shop's time zone, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.log.level": "FATAL",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(data_root) -> str:
    """A dataset large enough to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """The smallest dataset, extended with edge cases and a hot user key."""
    data_dir = tmp_path_factory.mktemp("awkward")
    datasets.write_tables(
        data_dir, datasets.make_edge_case_rows(), on_top_of=data_root / "sf0.001"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    datasets.write_tables(data_dir, {})
    return str(data_dir)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-input code paths: lower the hot-key threshold and disable broadcast joins."""
    overrides = {
        BROADCAST_CONFIG_KEY: "0",
        HOT_KEY_ROWS_CONFIG_KEY: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)
